-- Companies ranked within each year by efficiency ratio, lowest first.
WITH cur AS (
    SELECT d.cd_cvm, CAST(year(TRY_CAST(d.dt_refer AS DATE)) AS INTEGER) AS ano, d.vl_conta, c.concept
    FROM dfp_dre d
    LEFT JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE'
    WHERE d.ordem_exerc = 'ÚLTIMO'
), p AS (
    SELECT cd_cvm, ano,
           abs(SUM(CASE WHEN concept = 'despesas_adm' THEN vl_conta END))
             / NULLIF(SUM(CASE WHEN concept = 'receitas_operacionais' THEN vl_conta END), 0) * 100 AS ratio
    FROM cur
    GROUP BY cd_cvm, ano
)
SELECT ano, cd_cvm, ROUND(ratio, 2) + 0.0 AS eficiencia,
       CAST(rank() OVER (PARTITION BY ano ORDER BY ratio) AS INTEGER) AS posicao
FROM p
WHERE ratio IS NOT NULL
