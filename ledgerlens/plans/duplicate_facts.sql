-- Company, date and concept cells holding more than one current row.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
)
SELECT l.cd_cvm, l.dt_refer, c.concept, COUNT(*) AS linhas, COUNT(DISTINCT l.versao) AS versoes
FROM ledger l
JOIN concepts c ON c.ds_conta = l.ds_conta AND c.statement = l.statement
WHERE l.ordem_exerc = 'ÚLTIMO'
GROUP BY 1, 2, 3
HAVING COUNT(*) > 1
