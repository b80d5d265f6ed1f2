-- Rows and first and last reference date per statement and company.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
)
SELECT statement, cd_cvm, COUNT(*) AS linhas, MIN(dt_refer) AS min_dt_refer, MAX(dt_refer) AS max_dt_refer
FROM ledger GROUP BY statement, cd_cvm
