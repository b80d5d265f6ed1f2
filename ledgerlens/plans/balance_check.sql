-- Per filing: total assets against total liabilities and equity.
WITH cur AS (
    SELECT 'BPA' AS statement, cd_cvm, dt_refer, versao, cd_conta, vl_conta FROM dfp_bpa WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, versao, cd_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
), g AS (
    SELECT cd_cvm, dt_refer, versao,
           SUM(CASE WHEN statement = 'BPA' AND cd_conta = '1' THEN vl_conta END) AS ativo_total,
           SUM(CASE WHEN statement = 'BPP' AND cd_conta = '2' THEN vl_conta END) AS passivo_total
    FROM cur
    GROUP BY 1, 2, 3
)
SELECT cd_cvm, dt_refer, versao, ativo_total, passivo_total, ativo_total - passivo_total AS diferenca,
       COALESCE(abs(ativo_total - passivo_total) <= 1.0, false) AS balanced
FROM g
