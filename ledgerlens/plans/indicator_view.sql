-- Every indicator per company and year with a current income-statement row.
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
), tagged AS (
    SELECT r.statement, r.cd_cvm, CAST(year(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano,
           r.vl_conta, c.concept
    FROM cur r
    LEFT JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
), p AS (
    SELECT cd_cvm, ano,
           SUM(CASE WHEN concept = 'lucro_liquido' THEN vl_conta END) AS ll,
           SUM(CASE WHEN concept = 'patrimonio_liquido' THEN vl_conta END) AS pl,
           SUM(CASE WHEN concept = 'receita_financeira' THEN vl_conta END) AS rf,
           SUM(CASE WHEN concept = 'resultado_bruto' THEN vl_conta END) AS rb,
           SUM(CASE WHEN concept = 'receitas_operacionais' THEN vl_conta END) AS ro,
           SUM(CASE WHEN concept = 'despesas_adm' THEN vl_conta END) AS da
    FROM tagged
    GROUP BY cd_cvm, ano
    HAVING MAX(CASE WHEN statement = 'DRE' THEN 1 ELSE 0 END) = 1
), w AS (
    SELECT a.*, b.ll AS ll_prev, b.rf AS rf_prev,
           MAX(CASE WHEN a.ano = 2016 THEN a.ll END) OVER (PARTITION BY a.cd_cvm) AS ll_s,
           MAX(CASE WHEN a.ano = 2024 THEN a.ll END) OVER (PARTITION BY a.cd_cvm) AS ll_e,
           MAX(CASE WHEN a.ano = 2016 THEN a.rf END) OVER (PARTITION BY a.cd_cvm) AS rf_s,
           MAX(CASE WHEN a.ano = 2024 THEN a.rf END) OVER (PARTITION BY a.cd_cvm) AS rf_e
    FROM p a
    LEFT JOIN p b ON b.cd_cvm = a.cd_cvm AND b.ano = a.ano - 1
)
SELECT cd_cvm, ano,
       ROUND(ll / NULLIF(pl, 0) * 100, 2) + 0.0 AS roe,
       ROUND(rb / NULLIF(rf, 0) * 100, 2) + 0.0 AS margem,
       ROUND(abs(da) / NULLIF(ro, 0) * 100, 2) + 0.0 AS eficiencia,
       ROUND((ll - ll_prev) / NULLIF(ll_prev, 0) * 100, 2) + 0.0 AS yoy_lucro,
       ROUND((rf - rf_prev) / NULLIF(rf_prev, 0) * 100, 2) + 0.0 AS yoy_receita,
       CASE WHEN ll_s > 0 AND ll_e >= 0
            THEN ROUND((power(ll_e / ll_s, 1.0::DOUBLE / 8) - 1) * 100, 2) + 0.0 END AS cagr_lucro,
       CASE WHEN rf_s > 0 AND rf_e >= 0
            THEN ROUND((power(rf_e / rf_s, 1.0::DOUBLE / 8) - 1) * 100, 2) + 0.0 END AS cagr_receita
FROM w
