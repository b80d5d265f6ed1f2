-- Indexed filings without ledger lines, and filings with lines but no index entry.
WITH idx AS (
    SELECT cd_cvm, dt_refer, versao, COUNT(*) AS index_rows FROM dfp_filings GROUP BY 1, 2, 3
), lines AS (
    SELECT cd_cvm, dt_refer, versao, list(DISTINCT statement ORDER BY statement) AS statements
    FROM (
        SELECT 'DRE' AS statement, cd_cvm, dt_refer, versao FROM dfp_dre
        UNION ALL SELECT 'BPP', cd_cvm, dt_refer, versao FROM dfp_bpp
        UNION ALL SELECT 'BPA', cd_cvm, dt_refer, versao FROM dfp_bpa
    ) t
    GROUP BY 1, 2, 3
)
SELECT COALESCE(i.cd_cvm, l.cd_cvm) AS cd_cvm, COALESCE(i.dt_refer, l.dt_refer) AS dt_refer,
       COALESCE(i.versao, l.versao) AS versao,
       CASE WHEN l.statements IS NULL THEN 'no_lines' ELSE 'no_index' END AS issue,
       COALESCE(l.statements, CAST([] AS VARCHAR[])) AS statements,
       COALESCE(i.index_rows, 0) AS index_rows
FROM idx i
FULL OUTER JOIN lines l ON l.cd_cvm = i.cd_cvm AND l.dt_refer = i.dt_refer AND l.versao = i.versao
WHERE l.statements IS NULL OR i.index_rows IS NULL
