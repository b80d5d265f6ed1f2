-- Wide panel: one row per company and date with a current row in any table.
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPA', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpa WHERE ordem_exerc = 'ÚLTIMO'
), tagged AS (
    SELECT r.*, c.concept
    FROM cur r
    LEFT JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
)
SELECT cd_cvm, dt_refer,
       SUM(CASE WHEN concept = 'lucro_liquido' THEN vl_conta END) AS lucro_liquido,
       SUM(CASE WHEN concept = 'patrimonio_liquido' THEN vl_conta END) AS patrimonio_liquido,
       SUM(CASE WHEN concept = 'receita_financeira' THEN vl_conta END) AS receita_financeira,
       SUM(CASE WHEN concept = 'resultado_bruto' THEN vl_conta END) AS resultado_bruto,
       SUM(CASE WHEN concept = 'receitas_operacionais' THEN vl_conta END) AS receitas_operacionais,
       SUM(CASE WHEN concept = 'despesas_adm' THEN vl_conta END) AS despesas_adm,
       SUM(CASE WHEN concept = 'ativo_total' THEN vl_conta END) AS ativo_total
FROM tagged
GROUP BY cd_cvm, dt_refer
