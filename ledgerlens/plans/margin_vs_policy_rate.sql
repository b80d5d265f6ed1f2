-- Yearly sector financial margin of listed companies beside the policy rate.
WITH cur AS (
    SELECT d.cd_cvm, CAST(year(TRY_CAST(d.dt_refer AS DATE)) AS INTEGER) AS ano, d.vl_conta, c.concept
    FROM dfp_dre d
    LEFT JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE'
    WHERE d.ordem_exerc = 'ÚLTIMO' AND d.cd_cvm IN (SELECT cd_cvm FROM entities)
), p AS (
    SELECT cd_cvm, ano,
           SUM(CASE WHEN concept = 'receita_financeira' THEN vl_conta END) AS rf,
           SUM(CASE WHEN concept = 'resultado_bruto' THEN vl_conta END) AS rb
    FROM cur
    GROUP BY cd_cvm, ano
), y AS (
    SELECT ano,
           CASE WHEN COUNT(CASE WHEN rf IS NOT NULL AND rf <> 0 THEN 1 END) > 0
                THEN COALESCE(SUM(CASE WHEN rf IS NOT NULL AND rf <> 0 THEN rb END), 0)
                     / NULLIF(SUM(CASE WHEN rf IS NOT NULL AND rf <> 0 THEN rf END), 0) * 100
           END AS margem
    FROM p
    GROUP BY ano
), j AS (
    SELECT y.ano, y.margem, r.rate, r0.rate AS rate_prev
    FROM y
    LEFT JOIN rates r ON r.ano = y.ano
    LEFT JOIN rates r0 ON r0.ano = y.ano - 1
)
SELECT a.ano, ROUND(a.margem, 2) + 0.0 AS margem_setor, a.rate,
       ROUND(a.margem - b.margem, 2) + 0.0 AS margem_variacao,
       ROUND(a.rate - a.rate_prev, 2) + 0.0 AS rate_variacao
FROM j a
LEFT JOIN j b ON b.ano = a.ano - 1
