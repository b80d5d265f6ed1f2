-- The deepest fall between any two years of each listed company, from all pairs of years.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL
    SELECT 'BPP', * FROM dfp_bpp
), rows AS (
    SELECT DISTINCT *
    FROM ledger
    QUALIFY versao = MAX(versao) OVER (PARTITION BY statement, cd_cvm, dt_refer)
), amounts AS (
    SELECT r.cd_cvm, e.name, CAST(YEAR(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano,
           SUM(CASE WHEN c.concept = 'lucro_liquido' THEN vl_conta END) AS income,
           SUM(CASE WHEN c.concept = 'patrimonio_liquido' THEN vl_conta END) AS equity
    FROM rows r
    JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
    JOIN entities e ON e.cd_cvm = r.cd_cvm
    WHERE r.ordem_exerc = 'ÚLTIMO' AND TRY_CAST(r.dt_refer AS DATE) IS NOT NULL
    GROUP BY 1, 2, 3
), years AS (
    SELECT cd_cvm, name, ano, income / equity * 100 AS roe FROM amounts WHERE equity > 0 AND income IS NOT NULL
), worst AS (
    SELECT a.cd_cvm, a.name, a.ano AS y0, a.roe AS r0, b.ano AS y1, b.roe AS r1, a.roe - b.roe AS fall
    FROM years a
    JOIN years b ON b.cd_cvm = a.cd_cvm AND b.ano > a.ano AND a.roe > b.roe
    QUALIFY ROW_NUMBER() OVER (PARTITION BY a.cd_cvm ORDER BY a.roe - b.roe DESC, b.ano, a.ano DESC) = 1
)
SELECT CAST(RANK() OVER (ORDER BY fall DESC) AS INTEGER) AS posicao, cd_cvm, name, y0 AS ano_inicial,
       ROUND(r0, 2) AS roe_inicial, y1 AS ano_final, ROUND(r1, 2) AS roe_final, ROUND(fall, 2) AS queda,
       (SELECT MIN(y.ano) FROM years y WHERE y.cd_cvm = w.cd_cvm AND y.ano > w.y1 AND y.roe >= w.r0) AS recuperado_em
FROM worst w
