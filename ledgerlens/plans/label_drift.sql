-- Accounts whose label set changed from one labelled year to the next.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), yearly AS (
    SELECT statement, cd_cvm, cd_conta, CAST(year(TRY_CAST(dt_refer AS DATE)) AS INTEGER) AS ano,
           list(DISTINCT ds_conta ORDER BY ds_conta) AS labels
    FROM ledger
    WHERE ordem_exerc = 'ÚLTIMO' AND ds_conta IS NOT NULL
    GROUP BY 1, 2, 3, 4
), steps AS (
    SELECT statement, cd_cvm, cd_conta, ano,
           lag(ano) OVER w AS ano_anterior, lag(labels) OVER w AS antes, labels AS depois
    FROM yearly
    WINDOW w AS (PARTITION BY statement, cd_cvm, cd_conta ORDER BY ano)
)
SELECT statement, cd_cvm, cd_conta, ano, ano_anterior, antes, depois
FROM steps
WHERE ano_anterior IS NOT NULL AND antes <> depois
