-- Net income over equity per company and year, in percent.
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
), p AS (
    SELECT r.cd_cvm, CAST(year(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano,
           SUM(CASE WHEN c.concept = 'lucro_liquido' THEN r.vl_conta END) AS ll,
           SUM(CASE WHEN c.concept = 'patrimonio_liquido' THEN r.vl_conta END) AS pl
    FROM cur r
    LEFT JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
    GROUP BY 1, 2
    HAVING MAX(CASE WHEN r.statement = 'DRE' THEN 1 ELSE 0 END) = 1
)
SELECT cd_cvm, ano, ll AS lucro_liquido, pl AS patrimonio_liquido, ll / NULLIF(pl, 0) * 100 AS percentual
FROM p
