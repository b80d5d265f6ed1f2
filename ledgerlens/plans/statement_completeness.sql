-- Filings that lack one or more of the three statements.
WITH f AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, versao FROM dfp_dre
    UNION ALL SELECT 'BPP', cd_cvm, dt_refer, versao FROM dfp_bpp
    UNION ALL SELECT 'BPA', cd_cvm, dt_refer, versao FROM dfp_bpa
), g AS (
    SELECT cd_cvm, dt_refer, versao,
           bool_or(statement = 'DRE') AS has_dre,
           bool_or(statement = 'BPP') AS has_bpp,
           bool_or(statement = 'BPA') AS has_bpa
    FROM f
    GROUP BY 1, 2, 3
)
SELECT * FROM g WHERE NOT (has_dre AND has_bpp AND has_bpa)
