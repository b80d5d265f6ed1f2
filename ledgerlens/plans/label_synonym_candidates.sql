-- Unmapped labels at account codes where others file a concept's known spelling.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), cur AS (
    SELECT * FROM ledger WHERE ordem_exerc = 'ÚLTIMO'
), anchors AS (
    SELECT DISTINCT r.statement, c.concept, r.cd_conta
    FROM cur r JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
), unmapped AS (
    SELECT r.statement, r.cd_conta, r.ds_conta, r.cd_cvm
    FROM cur r
    WHERE r.ds_conta IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM concepts c WHERE c.ds_conta = r.ds_conta AND c.statement = r.statement)
)
SELECT a.statement, a.concept, a.cd_conta, u.ds_conta, COUNT(DISTINCT u.cd_cvm) AS empresas
FROM unmapped u
JOIN anchors a ON a.statement = u.statement AND a.cd_conta = u.cd_conta
GROUP BY 1, 2, 3, 4
