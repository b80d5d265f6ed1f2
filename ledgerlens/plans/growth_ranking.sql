-- Top 10 companies by compound growth of net income, 2016 to 2024.
WITH cur AS (
    SELECT d.cd_cvm, CAST(year(TRY_CAST(d.dt_refer AS DATE)) AS INTEGER) AS ano, d.vl_conta, c.concept
    FROM dfp_dre d
    LEFT JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE'
    WHERE d.ordem_exerc = 'ÚLTIMO'
), p AS (
    SELECT cd_cvm,
           SUM(CASE WHEN concept = 'lucro_liquido' AND ano = 2016 THEN vl_conta END) AS s,
           SUM(CASE WHEN concept = 'lucro_liquido' AND ano = 2024 THEN vl_conta END) AS e
    FROM cur
    GROUP BY cd_cvm
), g AS (
    SELECT cd_cvm, (power(e / s, 1.0::DOUBLE / 8) - 1) * 100 AS cagr
    FROM p
    WHERE s > 0 AND e >= 0
)
SELECT CAST(row_number() OVER (ORDER BY cagr DESC, cd_cvm) AS INTEGER) AS posicao, cd_cvm,
       ROUND(cagr, 2) + 0.0 AS cagr
FROM g
ORDER BY cagr DESC, cd_cvm
LIMIT 10
