-- Every name a company filed under, with first and last date and filings.
WITH ledger AS (
    SELECT cd_cvm, denom_cia, dt_refer, versao FROM dfp_dre
    UNION ALL SELECT cd_cvm, denom_cia, dt_refer, versao FROM dfp_bpp
    UNION ALL SELECT cd_cvm, denom_cia, dt_refer, versao FROM dfp_bpa
)
SELECT cd_cvm, denom_cia, MIN(dt_refer) AS primeira, MAX(dt_refer) AS ultima,
       COUNT(DISTINCT dt_refer || '|' || CAST(versao AS VARCHAR)) AS filings
FROM ledger
WHERE denom_cia IS NOT NULL
GROUP BY cd_cvm, denom_cia
