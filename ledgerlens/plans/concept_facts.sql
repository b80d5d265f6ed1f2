-- One amount per company, reference date and concept over all three statements.
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, versao, ds_conta, vl_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, versao, ds_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPA', cd_cvm, dt_refer, versao, ds_conta, vl_conta FROM dfp_bpa WHERE ordem_exerc = 'ÚLTIMO'
)
SELECT r.cd_cvm, r.dt_refer, c.concept, SUM(r.vl_conta) AS valor,
       COUNT(*) AS linhas, COUNT(DISTINCT r.versao) AS versoes
FROM cur r
JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
GROUP BY r.cd_cvm, r.dt_refer, c.concept
