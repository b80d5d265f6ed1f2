-- Per quarter's end, the newest filing received by then and its own ROE.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL
    SELECT 'BPP', * FROM dfp_bpp
), known AS (
    SELECT f.cd_cvm, f.dt_refer, f.versao, MIN(f.dt_receb) AS recebido_em
    FROM dfp_filings f
    WHERE TRY_CAST(f.dt_refer AS DATE) IS NOT NULL
      AND EXISTS (SELECT 1 FROM ledger l
                  WHERE l.cd_cvm = f.cd_cvm AND l.dt_refer = f.dt_refer AND l.versao = f.versao)
    GROUP BY 1, 2, 3
), cutoffs AS (
    SELECT CAST(LAST_DAY(d) AS DATE) AS corte
    FROM generate_series(TIMESTAMP '2011-03-01', TIMESTAMP '2025-12-01', INTERVAL 3 MONTH) AS t(d)
), shown AS (
    SELECT corte, k.*
    FROM cutoffs
    JOIN known k ON CAST(k.recebido_em AS TIMESTAMP) < corte + INTERVAL 1 DAY
    QUALIFY ROW_NUMBER() OVER (PARTITION BY corte, cd_cvm ORDER BY dt_refer DESC, versao DESC) = 1
), lines AS (
    SELECT DISTINCT l.*, c.concept
    FROM ledger l
    JOIN concepts c ON c.ds_conta = l.ds_conta AND c.statement = l.statement
    WHERE l.ordem_exerc = 'ÚLTIMO' AND c.concept IN ('lucro_liquido', 'patrimonio_liquido')
), amounts AS (
    SELECT cd_cvm, dt_refer, versao,
           SUM(CASE WHEN concept = 'lucro_liquido' THEN vl_conta END) AS lucro_liquido,
           SUM(CASE WHEN concept = 'patrimonio_liquido' THEN vl_conta END) AS patrimonio_liquido
    FROM lines
    GROUP BY 1, 2, 3
)
SELECT s.corte, s.cd_cvm, s.dt_refer, s.versao, s.recebido_em, lucro_liquido, patrimonio_liquido,
       ROUND(lucro_liquido / NULLIF(patrimonio_liquido, 0) * 100, 2) + 0.0 AS roe
FROM shown s
LEFT JOIN amounts a ON a.cd_cvm = s.cd_cvm AND a.dt_refer = s.dt_refer AND a.versao = s.versao
