-- Wide panel from the latest filing version of each statement, exact repeats once.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), latest AS (
    SELECT statement, cd_cvm, dt_refer, MAX(versao) AS v FROM ledger GROUP BY 1, 2, 3
), rows AS (
    SELECT DISTINCT l.*, c.concept
    FROM ledger l
    JOIN latest t ON t.statement = l.statement AND t.cd_cvm = l.cd_cvm AND t.dt_refer = l.dt_refer
                 AND t.v = l.versao
    LEFT JOIN concepts c ON c.ds_conta = l.ds_conta AND c.statement = l.statement
    WHERE l.ordem_exerc = 'ÚLTIMO'
)
SELECT cd_cvm, dt_refer,
       SUM(CASE WHEN concept = 'lucro_liquido' THEN vl_conta END) AS lucro_liquido,
       SUM(CASE WHEN concept = 'patrimonio_liquido' THEN vl_conta END) AS patrimonio_liquido,
       SUM(CASE WHEN concept = 'receita_financeira' THEN vl_conta END) AS receita_financeira,
       SUM(CASE WHEN concept = 'resultado_bruto' THEN vl_conta END) AS resultado_bruto,
       SUM(CASE WHEN concept = 'receitas_operacionais' THEN vl_conta END) AS receitas_operacionais,
       SUM(CASE WHEN concept = 'despesas_adm' THEN vl_conta END) AS despesas_adm,
       SUM(CASE WHEN concept = 'ativo_total' THEN vl_conta END) AS ativo_total
FROM rows
GROUP BY cd_cvm, dt_refer
