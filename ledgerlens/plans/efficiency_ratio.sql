-- Administrative expenses over operating revenue per company and year.
WITH cur AS (
    SELECT d.cd_cvm, CAST(year(TRY_CAST(d.dt_refer AS DATE)) AS INTEGER) AS ano, d.vl_conta, c.concept
    FROM dfp_dre d
    LEFT JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE'
    WHERE d.ordem_exerc = 'ÚLTIMO'
), p AS (
    SELECT cd_cvm, ano,
           SUM(CASE WHEN concept = 'despesas_adm' THEN vl_conta END) AS despesas_adm,
           SUM(CASE WHEN concept = 'receitas_operacionais' THEN vl_conta END) AS receitas_operacionais
    FROM cur
    GROUP BY cd_cvm, ano
)
SELECT cd_cvm, ano, despesas_adm, receitas_operacionais,
       ROUND(abs(despesas_adm) / NULLIF(receitas_operacionais, 0) * 100, 2) + 0.0 AS eficiencia
FROM p
