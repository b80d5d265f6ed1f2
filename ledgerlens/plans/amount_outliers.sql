-- Amounts far from the company's own median for the account, and from what is usual there.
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
    SELECT statement, cd_cvm, dt_refer, cd_conta, versao, vl_conta,
           ABS(CASE UPPER(TRIM(escala_moeda)) WHEN 'UNIDADE' THEN vl_conta / 1000 WHEN 'MIL' THEN vl_conta END) AS valor_mil
    FROM rows
    WHERE ordem_exerc = 'ÚLTIMO'
), usual AS (
    SELECT statement, cd_cvm, cd_conta, QUANTILE_DISC(valor_mil, 0.5) AS usual
    FROM amounts
    WHERE valor_mil > 0
    GROUP BY 1, 2, 3
), apart AS (
    SELECT a.*, u.usual, LOG10(a.valor_mil / u.usual) AS desvio
    FROM amounts a
    JOIN usual u ON u.statement = a.statement AND u.cd_cvm = a.cd_cvm AND u.cd_conta = a.cd_conta
    WHERE a.valor_mil > 0
), spread AS (
    SELECT statement, cd_conta, QUANTILE_DISC(ABS(desvio), 0.5) AS oscilacao
    FROM apart
    GROUP BY 1, 2
)
SELECT a.*, s.oscilacao
FROM apart a
JOIN spread s ON s.statement = a.statement AND s.cd_conta = a.cd_conta
WHERE ABS(desvio) >= 1.5 AND ABS(desvio) > 10 * oscilacao
