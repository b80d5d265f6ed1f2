-- Rows per listed company in each statement and year, zeros included.
WITH ledger AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer FROM dfp_dre
    UNION ALL SELECT 'BPP', cd_cvm, dt_refer FROM dfp_bpp
    UNION ALL SELECT 'BPA', cd_cvm, dt_refer FROM dfp_bpa
), y AS (
    SELECT statement, CAST(year(TRY_CAST(dt_refer AS DATE)) AS INTEGER) AS ano, cd_cvm FROM ledger
), periods AS (
    SELECT DISTINCT statement, ano FROM y
), counts AS (
    SELECT statement, ano, cd_cvm, COUNT(*) AS n FROM y GROUP BY 1, 2, 3
)
SELECT p.statement, p.ano, e.cd_cvm, e.name, COALESCE(c.n, 0) AS linhas
FROM periods p
CROSS JOIN entities e
LEFT JOIN counts c ON c.statement = p.statement AND c.ano = p.ano AND c.cd_cvm = e.cd_cvm
