-- Each current account against its filing's total and its own prior-year amount.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL
    SELECT 'BPP', * FROM dfp_bpp
    UNION ALL
    SELECT 'BPA', * FROM dfp_bpa
), rows AS (
    SELECT DISTINCT statement, cd_cvm, dt_refer, cd_conta, versao, ordem_exerc, ds_conta, vl_conta
    FROM ledger
    QUALIFY versao = MAX(versao) OVER (PARTITION BY statement, cd_cvm, dt_refer)
), present AS (
    SELECT * FROM rows WHERE ordem_exerc = 'ÚLTIMO'
)
SELECT p.statement, p.cd_cvm, p.dt_refer, p.cd_conta, p.versao, p.ds_conta, p.vl_conta AS valor,
       ROUND(p.vl_conta / NULLIF(t.vl_conta, 0) * 100, 2) + 0.0 AS participacao,
       b.vl_conta AS anterior,
       ROUND((p.vl_conta - b.vl_conta) / NULLIF(b.vl_conta, 0) * 100, 2) + 0.0 AS variacao
FROM present p
LEFT JOIN present t ON t.statement = p.statement AND t.cd_cvm = p.cd_cvm AND t.dt_refer = p.dt_refer
    AND t.cd_conta = CASE p.statement WHEN 'BPA' THEN '1' WHEN 'BPP' THEN '2' ELSE '3.01' END
LEFT JOIN rows b ON b.statement = p.statement AND b.cd_cvm = p.cd_cvm AND b.dt_refer = p.dt_refer
    AND b.cd_conta = p.cd_conta AND b.ordem_exerc = 'PENÚLTIMO'
