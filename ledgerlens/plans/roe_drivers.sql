-- Yearly change of ROE split into return on assets and leverage.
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
    SELECT r.cd_cvm, CAST(YEAR(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano,
           SUM(CASE WHEN c.concept = 'lucro_liquido' THEN vl_conta END) AS income,
           SUM(CASE WHEN c.concept = 'patrimonio_liquido' THEN vl_conta END) AS equity,
           SUM(CASE WHEN c.concept = 'ativo_total' THEN vl_conta END) AS assets
    FROM rows r
    JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
    WHERE r.ordem_exerc = 'ÚLTIMO' AND TRY_CAST(r.dt_refer AS DATE) IS NOT NULL
    GROUP BY 1, 2
), factors AS (
    SELECT cd_cvm, ano, income / assets * 100 AS roa, assets / equity AS leverage
    FROM amounts
    WHERE income IS NOT NULL AND equity <> 0 AND assets <> 0
)
SELECT f.cd_cvm, f.ano,
       ROUND(f.roa, 2) AS roa,
       ROUND(f.leverage, 2) AS alavancagem,
       ROUND(f.roa * f.leverage, 2) AS roe,
       ROUND(f.roa * f.leverage - p.roa * p.leverage, 2) AS variacao,
       ROUND((f.roa - p.roa) * (f.leverage + p.leverage) / 2, 2) AS efeito_rentabilidade,
       ROUND((f.leverage - p.leverage) * (f.roa + p.roa) / 2, 2) AS efeito_alavancagem
FROM factors f
LEFT JOIN factors p ON p.cd_cvm = f.cd_cvm AND p.ano = f.ano - 1
