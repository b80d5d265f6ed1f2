-- Top 10 return on equity per year; ties share a place.
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
), p AS (
    SELECT r.cd_cvm, CAST(year(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano,
           SUM(CASE WHEN c.concept = 'lucro_liquido' THEN r.vl_conta END)
             / NULLIF(SUM(CASE WHEN c.concept = 'patrimonio_liquido' THEN r.vl_conta END), 0) * 100 AS roe
    FROM cur r
    JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
    GROUP BY 1, 2
), ranked AS (
    SELECT ano, CAST(rank() OVER (PARTITION BY ano ORDER BY roe DESC) AS INTEGER) AS posicao, cd_cvm, roe
    FROM p
    WHERE roe IS NOT NULL
)
SELECT ano, posicao, cd_cvm, ROUND(roe, 2) + 0.0 AS roe
FROM ranked
WHERE posicao <= 10
