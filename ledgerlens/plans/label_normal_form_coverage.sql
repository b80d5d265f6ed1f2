-- Concept coverage by exact spelling against coverage by label normal form.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), usage AS (
    SELECT DISTINCT statement, CAST(year(TRY_CAST(dt_refer AS DATE)) AS INTEGER) AS ano, cd_cvm, ds_conta,
           regexp_replace(regexp_replace(lower(strip_accents(ds_conta)), '\s+', ' ', 'g'), '^ | $', '', 'g') AS label_norm
    FROM ledger WHERE ordem_exerc = 'ÚLTIMO'
), spellings AS (
    SELECT statement, concept, ds_conta,
           regexp_replace(regexp_replace(lower(strip_accents(ds_conta)), '\s+', ' ', 'g'), '^ | $', '', 'g') AS label_norm
    FROM concepts
), filers AS (
    SELECT statement, ano, COUNT(DISTINCT cd_cvm) AS empresas FROM usage GROUP BY 1, 2
), by_exact AS (
    SELECT u.statement, s.concept, u.ano, COUNT(DISTINCT u.cd_cvm) AS n
    FROM usage u JOIN spellings s ON s.statement = u.statement AND s.ds_conta = u.ds_conta
    GROUP BY 1, 2, 3
), by_form AS (
    SELECT u.statement, s.concept, u.ano, COUNT(DISTINCT u.cd_cvm) AS n
    FROM usage u JOIN spellings s ON s.statement = u.statement AND s.label_norm = u.label_norm
    GROUP BY 1, 2, 3
), grid AS (
    SELECT f.statement, c.concept, f.ano, f.empresas
    FROM filers f JOIN (SELECT DISTINCT statement, concept FROM concepts) c ON c.statement = f.statement
)
SELECT g.concept, g.ano, g.empresas, COALESCE(e.n, 0) AS com_conceito, COALESCE(b.n, 0) AS com_forma_normal
FROM grid g
LEFT JOIN by_exact e ON e.statement = g.statement AND e.concept = g.concept AND e.ano = g.ano
LEFT JOIN by_form b ON b.statement = g.statement AND b.concept = g.concept AND b.ano = g.ano
