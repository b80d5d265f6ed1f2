-- Only the latest version of each company's statement per date, exact repeats removed.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), latest AS (
    SELECT statement, cd_cvm, dt_refer, MAX(versao) AS v FROM ledger GROUP BY 1, 2, 3
)
SELECT DISTINCT l.*
FROM ledger l
JOIN latest t ON t.statement = l.statement AND t.cd_cvm = l.cd_cvm AND t.dt_refer = l.dt_refer
             AND t.v = l.versao
