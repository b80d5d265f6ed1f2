-- The income-statement table as stored.
SELECT * FROM dfp_dre
