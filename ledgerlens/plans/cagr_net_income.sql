-- Compound annual growth of lucro_liquido between 2016 and 2024 per company, in percent.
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
)
SELECT cd_cvm, s AS lucro_inicial, e AS lucro_final,
       CASE WHEN s > 0 AND e >= 0
            THEN ROUND((power(e / s, 1.0::DOUBLE / 8) - 1) * 100, 2) + 0.0 END AS cagr_lucro
FROM p
