-- ROE and margin per filed version of restated filings, with the change from the version before.
WITH cur AS (
    SELECT DISTINCT 'DRE' AS statement, * FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT DISTINCT 'BPP', * FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
), per AS (
    SELECT r.cd_cvm, r.dt_refer, r.versao,
           SUM(CASE WHEN c.concept = 'lucro_liquido' THEN r.vl_conta END)
             / NULLIF(SUM(CASE WHEN c.concept = 'patrimonio_liquido' THEN r.vl_conta END), 0) * 100 AS roe,
           SUM(CASE WHEN c.concept = 'resultado_bruto' THEN r.vl_conta END)
             / NULLIF(SUM(CASE WHEN c.concept = 'receita_financeira' THEN r.vl_conta END), 0) * 100 AS margem
    FROM cur r
    JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
     AND c.concept IN ('lucro_liquido', 'patrimonio_liquido', 'receita_financeira', 'resultado_bruto')
    GROUP BY 1, 2, 3
), w AS (
    SELECT *, COUNT(*) OVER (PARTITION BY cd_cvm, dt_refer) AS n,
           lag(versao) OVER v AS versao_anterior,
           roe - lag(roe) OVER v AS roe_change,
           margem - lag(margem) OVER v AS margem_change
    FROM per
    WINDOW v AS (PARTITION BY cd_cvm, dt_refer ORDER BY versao)
)
SELECT cd_cvm, dt_refer, versao, versao_anterior,
       ROUND(roe, 2) + 0.0 AS roe, ROUND(margem, 2) + 0.0 AS margem,
       ROUND(roe_change, 2) + 0.0 AS roe_variacao, ROUND(margem_change, 2) + 0.0 AS margem_variacao
FROM w WHERE n > 1
