-- Per concept and year: filers of its statement, those using a known spelling, and the share.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), cur AS (
    SELECT l.statement, CAST(year(TRY_CAST(l.dt_refer AS DATE)) AS INTEGER) AS ano, l.cd_cvm, c.concept
    FROM ledger l
    LEFT JOIN concepts c ON c.ds_conta = l.ds_conta AND c.statement = l.statement
    WHERE l.ordem_exerc = 'ÚLTIMO'
), filers AS (
    SELECT statement, ano, COUNT(DISTINCT cd_cvm) AS empresas FROM cur GROUP BY 1, 2
), users AS (
    SELECT statement, concept, ano, COUNT(DISTINCT cd_cvm) AS n FROM cur WHERE concept IS NOT NULL GROUP BY 1, 2, 3
), per_statement AS (
    SELECT DISTINCT statement, concept FROM concepts
)
SELECT s.concept, f.ano, f.empresas, COALESCE(u.n, 0) AS com_conceito,
       ROUND(COALESCE(u.n, 0) / f.empresas * 100, 2) + 0.0 AS cobertura
FROM filers f
JOIN per_statement s ON s.statement = f.statement
LEFT JOIN users u ON u.statement = f.statement AND u.concept = s.concept AND u.ano = f.ano
