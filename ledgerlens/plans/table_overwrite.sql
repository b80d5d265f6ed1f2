-- The income-statement table after replacing the catalog table with it.
SELECT * FROM dfp_dre
