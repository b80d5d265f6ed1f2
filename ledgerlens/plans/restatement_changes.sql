-- Account amounts a restated version changed relative to the version before it.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), cur AS (
    SELECT DISTINCT ON (statement, cd_cvm, dt_refer, versao, cd_conta)
           statement, cd_cvm, dt_refer, versao, cd_conta, vl_conta
    FROM ledger
    WHERE ordem_exerc = 'ÚLTIMO'
), steps AS (
    SELECT statement, cd_cvm, dt_refer, versao,
           lag(versao) OVER (PARTITION BY statement, cd_cvm, dt_refer ORDER BY versao) AS versao_anterior
    FROM (SELECT DISTINCT statement, cd_cvm, dt_refer, versao FROM ledger) v
)
SELECT n.statement, n.cd_cvm, n.dt_refer, n.cd_conta, n.versao, s.versao_anterior,
       o.vl_conta AS valor_anterior, n.vl_conta AS valor, n.vl_conta - o.vl_conta AS variacao
FROM cur n
JOIN steps s ON s.statement = n.statement AND s.cd_cvm = n.cd_cvm AND s.dt_refer = n.dt_refer
            AND s.versao = n.versao
JOIN cur o ON o.statement = n.statement AND o.cd_cvm = n.cd_cvm AND o.dt_refer = n.dt_refer
          AND o.versao = s.versao_anterior AND o.cd_conta = n.cd_conta
WHERE n.vl_conta IS DISTINCT FROM o.vl_conta
