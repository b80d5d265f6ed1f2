-- Each parent account's amount against the sum of its direct sub-accounts.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), cur AS (
    SELECT * FROM ledger WHERE ordem_exerc = 'ÚLTIMO'
), parents AS (
    SELECT statement, cd_cvm, dt_refer, versao, cd_conta, SUM(vl_conta) AS valor
    FROM cur GROUP BY 1, 2, 3, 4, 5
), children AS (
    SELECT statement, cd_cvm, dt_refer, versao,
           regexp_extract(cd_conta, '^(.*)\.[^.]+$', 1) AS parent,
           COUNT(DISTINCT cd_conta) AS filhos, SUM(vl_conta) AS soma_filhos
    FROM cur
    WHERE contains(cd_conta, '.')
    GROUP BY 1, 2, 3, 4, 5
)
SELECT p.statement, p.cd_cvm, p.dt_refer, p.versao, p.cd_conta, p.valor, c.filhos, c.soma_filhos,
       p.valor - c.soma_filhos AS diferenca
FROM parents p
JOIN children c ON c.statement = p.statement AND c.cd_cvm = p.cd_cvm AND c.dt_refer = p.dt_refer
               AND c.versao = p.versao AND c.parent = p.cd_conta
