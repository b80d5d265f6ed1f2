-- Current income-statement rows pivoted to one column per concept (absent = 0).
WITH cur AS (
    SELECT d.dt_refer, d.cd_cvm, d.denom_cia, d.vl_conta, c.concept
    FROM dfp_dre d
    LEFT JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE'
    WHERE d.ordem_exerc = 'ÚLTIMO'
)
SELECT dt_refer, cd_cvm, denom_cia,
       COALESCE(SUM(CASE WHEN concept = 'despesas_adm' THEN vl_conta END), 0) AS despesas_adm,
       COALESCE(SUM(CASE WHEN concept = 'lucro_liquido' THEN vl_conta END), 0) AS lucro_liquido,
       COALESCE(SUM(CASE WHEN concept = 'receita_financeira' THEN vl_conta END), 0) AS receita_financeira,
       COALESCE(SUM(CASE WHEN concept = 'receitas_operacionais' THEN vl_conta END), 0) AS receitas_operacionais,
       COALESCE(SUM(CASE WHEN concept = 'resultado_bruto' THEN vl_conta END), 0) AS resultado_bruto
FROM cur
GROUP BY dt_refer, cd_cvm, denom_cia
