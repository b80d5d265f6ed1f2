-- Companies whose set of currency scales differs from the previous filed year's.
WITH ledger AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, escala_moeda FROM dfp_dre
    UNION ALL SELECT 'BPP', cd_cvm, dt_refer, escala_moeda FROM dfp_bpp
    UNION ALL SELECT 'BPA', cd_cvm, dt_refer, escala_moeda FROM dfp_bpa
), yearly AS (
    SELECT statement, cd_cvm, CAST(year(TRY_CAST(dt_refer AS DATE)) AS INTEGER) AS ano,
           list(DISTINCT upper(trim(escala_moeda)) ORDER BY upper(trim(escala_moeda))) AS escalas
    FROM ledger GROUP BY 1, 2, 3
), steps AS (
    SELECT statement, cd_cvm, ano,
           lag(ano) OVER w AS ano_anterior, lag(escalas) OVER w AS antes, escalas AS depois
    FROM yearly
    WINDOW w AS (PARTITION BY statement, cd_cvm ORDER BY ano)
)
SELECT * FROM steps WHERE ano_anterior IS NOT NULL AND antes <> depois
