-- Own amount of each concept and year, else the next filing's comparative.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL
    SELECT 'BPP', * FROM dfp_bpp
    UNION ALL
    SELECT 'BPA', * FROM dfp_bpa
), rows AS (
    SELECT DISTINCT *
    FROM ledger
    QUALIFY versao = MAX(versao) OVER (PARTITION BY statement, cd_cvm, dt_refer)
), amounts AS (
    SELECT r.cd_cvm, c.concept,
           YEAR(TRY_CAST(r.dt_refer AS DATE)) - CASE r.ordem_exerc WHEN 'ÚLTIMO' THEN 0 ELSE 1 END AS ano,
           SUM(CASE WHEN r.ordem_exerc = 'ÚLTIMO' THEN r.vl_conta END) AS own,
           SUM(CASE WHEN r.ordem_exerc = 'PENÚLTIMO' THEN r.vl_conta END) AS prior
    FROM rows r
    JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
    WHERE r.ordem_exerc IN ('ÚLTIMO', 'PENÚLTIMO') AND TRY_CAST(r.dt_refer AS DATE) IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT cd_cvm, concept, CAST(ano AS INTEGER) AS ano, COALESCE(own, prior) AS valor,
       CASE WHEN own IS NULL THEN 'comparativo' ELSE 'proprio' END AS origem
FROM amounts
WHERE COALESCE(own, prior) IS NOT NULL
