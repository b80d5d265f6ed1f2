-- Year-over-year change of every concept per company, in percent.
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPA', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpa WHERE ordem_exerc = 'ÚLTIMO'
), a AS (
    SELECT r.cd_cvm, c.concept, CAST(year(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano,
           SUM(r.vl_conta) AS valor
    FROM cur r
    JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
    GROUP BY 1, 2, 3
    HAVING SUM(r.vl_conta) IS NOT NULL
)
SELECT a.cd_cvm, a.concept, a.ano, a.valor, p.valor AS anterior,
       ROUND((a.valor - p.valor) / NULLIF(p.valor, 0) * 100, 2) + 0.0 AS yoy
FROM a
LEFT JOIN a p ON p.cd_cvm = a.cd_cvm AND p.concept = a.concept AND p.ano = a.ano - 1
