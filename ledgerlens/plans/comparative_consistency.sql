-- Prior-year comparatives that disagree with the amount reported for that year itself.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), latest AS (
    SELECT statement, cd_cvm, dt_refer, MAX(versao) AS v FROM ledger GROUP BY 1, 2, 3
), kept AS (
    SELECT DISTINCT l.*
    FROM ledger l
    JOIN latest t ON t.statement = l.statement AND t.cd_cvm = l.cd_cvm AND t.dt_refer = l.dt_refer
                 AND t.v = l.versao
    WHERE l.dt_refer LIKE '%-12-31'
), reported AS (
    SELECT statement, cd_cvm, cd_conta, CAST(year(TRY_CAST(dt_refer AS DATE)) AS INTEGER) AS ano,
           vl_conta AS reportado
    FROM kept WHERE ordem_exerc = 'ÚLTIMO'
), comparative AS (
    SELECT statement, cd_cvm, cd_conta, CAST(year(TRY_CAST(dt_refer AS DATE)) AS INTEGER) - 1 AS ano,
           vl_conta AS comparativo
    FROM kept WHERE ordem_exerc = 'PENÚLTIMO'
)
SELECT r.statement, r.cd_cvm, r.cd_conta, r.ano, r.reportado, c.comparativo,
       c.comparativo - r.reportado AS diferenca
FROM reported r
JOIN comparative c ON c.statement = r.statement AND c.cd_cvm = r.cd_cvm AND c.cd_conta = r.cd_conta
                  AND c.ano = r.ano
WHERE r.reportado IS DISTINCT FROM c.comparativo
