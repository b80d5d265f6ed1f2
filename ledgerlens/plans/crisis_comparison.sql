-- Mean ROE during each crisis period against the year before it, per company.
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
), roe AS (
    SELECT r.cd_cvm, CAST(year(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano,
           SUM(CASE WHEN c.concept = 'lucro_liquido' THEN r.vl_conta END)
             / NULLIF(SUM(CASE WHEN c.concept = 'patrimonio_liquido' THEN r.vl_conta END), 0) * 100 AS roe
    FROM cur r
    JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
    GROUP BY 1, 2
), years AS (
    SELECT DISTINCT cd_cvm, CAST(year(TRY_CAST(dt_refer AS DATE)) AS INTEGER) AS ano
    FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
), t AS (
    SELECT e.episode, e.start_year, y.cd_cvm, y.ano, roe.roe
    FROM years y
    LEFT JOIN roe ON roe.cd_cvm = y.cd_cvm AND roe.ano = y.ano
    JOIN episodes e ON y.ano BETWEEN e.start_year - 1 AND e.end_year
), g AS (
    SELECT episode, cd_cvm,
           MAX(CASE WHEN ano = start_year - 1 THEN roe END) AS antes,
           AVG(CASE WHEN ano >= start_year THEN roe END) AS durante
    FROM t
    GROUP BY episode, cd_cvm
)
SELECT episode, cd_cvm, ROUND(antes, 2) + 0.0 AS roe_antes, ROUND(durante, 2) + 0.0 AS roe_durante,
       ROUND(durante - antes, 2) + 0.0 AS variacao
FROM g
