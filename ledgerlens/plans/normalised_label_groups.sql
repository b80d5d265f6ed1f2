-- Labels differing only in case, accents, Unicode form or spacing.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), usage AS (
    SELECT DISTINCT statement, ds_conta, cd_cvm FROM ledger WHERE ds_conta IS NOT NULL
), normal AS (
    SELECT DISTINCT statement, ds_conta,
           regexp_replace(regexp_replace(lower(strip_accents(ds_conta)), '\s+', ' ', 'g'), '^ | $', '', 'g') AS label_norm
    FROM usage
), groups AS (
    SELECT statement, label_norm, list(ds_conta ORDER BY ds_conta) AS variantes, COUNT(*) AS n_variantes
    FROM normal
    GROUP BY 1, 2
    HAVING COUNT(*) >= 2
)
SELECT g.statement, g.label_norm, g.variantes, g.n_variantes, COUNT(DISTINCT u.cd_cvm) AS empresas
FROM groups g
JOIN normal n ON n.statement = g.statement AND n.label_norm = g.label_norm
JOIN usage u ON u.statement = n.statement AND u.ds_conta = n.ds_conta
GROUP BY 1, 2, 3, 4
