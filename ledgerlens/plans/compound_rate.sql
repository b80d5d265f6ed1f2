-- Compound annual growth of total assets between 2016 and 2024 per company, in percent.
WITH cur AS (
    SELECT b.cd_cvm, CAST(year(TRY_CAST(b.dt_refer AS DATE)) AS INTEGER) AS ano, b.vl_conta, c.concept
    FROM dfp_bpa b
    LEFT JOIN concepts c ON c.ds_conta = b.ds_conta AND c.statement = 'BPA'
    WHERE b.ordem_exerc = 'ÚLTIMO'
), p AS (
    SELECT cd_cvm,
           SUM(CASE WHEN concept = 'ativo_total' AND ano = 2016 THEN vl_conta END) AS s,
           SUM(CASE WHEN concept = 'ativo_total' AND ano = 2024 THEN vl_conta END) AS e
    FROM cur GROUP BY cd_cvm
)
SELECT cd_cvm, s AS inicial, e AS final,
       CASE WHEN s > 0 AND e >= 0 THEN ROUND((power(e / s, 1.0::DOUBLE / 8) - 1) * 100, 2) + 0.0 END AS cagr
FROM p
