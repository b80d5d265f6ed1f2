-- Gross intermediation result over intermediation revenue per company and date.
WITH cur AS (
    SELECT d.dt_refer, d.cd_cvm, d.denom_cia, d.vl_conta, c.concept
    FROM dfp_dre d
    LEFT JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE'
    WHERE d.ordem_exerc = 'ÚLTIMO'
), g AS (
    SELECT dt_refer, cd_cvm, denom_cia,
           COALESCE(SUM(CASE WHEN concept = 'receita_financeira' THEN vl_conta END), 0) AS rf,
           COALESCE(SUM(CASE WHEN concept = 'resultado_bruto' THEN vl_conta END), 0) AS rb
    FROM cur
    GROUP BY dt_refer, cd_cvm, denom_cia
)
SELECT dt_refer, denom_cia, rf AS receita_financeira, rb AS resultado_bruto,
       ROUND(rb / NULLIF(rf, 0) * 100, 2) + 0.0 AS margem_financeira
FROM g
ORDER BY denom_cia NULLS FIRST, dt_refer
