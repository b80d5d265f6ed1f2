-- Every current label with its concept, its users and its date span.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), per_label AS (
    SELECT statement, ds_conta, COUNT(DISTINCT cd_cvm) AS empresas,
           MIN(dt_refer) AS primeiro, MAX(dt_refer) AS ultimo
    FROM ledger
    WHERE ordem_exerc = 'ÚLTIMO' AND ds_conta IS NOT NULL
    GROUP BY 1, 2
)
SELECT p.statement, p.ds_conta, c.concept, p.empresas, p.primeiro, p.ultimo
FROM per_label p
LEFT JOIN concepts c ON c.ds_conta = p.ds_conta AND c.statement = p.statement
