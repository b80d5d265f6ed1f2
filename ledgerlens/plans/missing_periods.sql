-- Listed company, year and concept cells (2010-2024; net income, equity) with no current row.
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, ds_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, ds_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
), present AS (
    SELECT DISTINCT r.cd_cvm, CAST(year(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano, c.concept
    FROM cur r JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
), grid AS (
    SELECT e.cd_cvm, CAST(y.range AS INTEGER) AS ano, k.concept
    FROM entities e
    CROSS JOIN range(2010, 2025) y
    CROSS JOIN (VALUES ('lucro_liquido'), ('patrimonio_liquido')) k(concept)
)
SELECT g.cd_cvm, g.ano, g.concept
FROM grid g
WHERE NOT EXISTS (
    SELECT 1 FROM present p WHERE p.cd_cvm = g.cd_cvm AND p.ano = g.ano AND p.concept = g.concept
)
