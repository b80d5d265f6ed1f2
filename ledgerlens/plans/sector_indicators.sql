-- Sector totals of net income and equity per year for the listed companies.
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
), p AS (
    SELECT r.cd_cvm, CAST(year(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano,
           SUM(CASE WHEN c.concept = 'lucro_liquido' THEN r.vl_conta END) AS ll,
           SUM(CASE WHEN c.concept = 'patrimonio_liquido' THEN r.vl_conta END) AS pl
    FROM cur r
    JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
    GROUP BY 1, 2
), s AS (
    SELECT e.sector, p.ano, COUNT(*) AS empresas, SUM(p.ll) AS lucro_total, SUM(p.pl) AS patrimonio_total
    FROM p
    JOIN entities e ON e.cd_cvm = p.cd_cvm
    WHERE p.ll IS NOT NULL AND p.pl IS NOT NULL
    GROUP BY e.sector, p.ano
)
SELECT sector, ano, empresas, lucro_total, patrimonio_total,
       ROUND(lucro_total / NULLIF(patrimonio_total, 0) * 100, 2) + 0.0 AS roe_setor
FROM s
