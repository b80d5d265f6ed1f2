-- Per company and date: deliveries, versions, latest version and arrival span.
SELECT cd_cvm, dt_refer, COUNT(*) AS entregas, COUNT(DISTINCT versao) AS versoes,
       MAX(versao) AS ultima_versao, MIN(dt_receb) AS primeira_entrega, MAX(dt_receb) AS ultima_entrega
FROM dfp_filings
GROUP BY cd_cvm, dt_refer
