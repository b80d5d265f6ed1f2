-- Year-over-year change of lucro_liquido per company, in percent; gaps are not bridged.
WITH cur AS (
    SELECT d.cd_cvm, CAST(year(TRY_CAST(d.dt_refer AS DATE)) AS INTEGER) AS ano, d.vl_conta, c.concept
    FROM dfp_dre d
    LEFT JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE'
    WHERE d.ordem_exerc = 'ÚLTIMO'
), p AS (
    SELECT cd_cvm, ano, SUM(CASE WHEN concept = 'lucro_liquido' THEN vl_conta END) AS v
    FROM cur
    GROUP BY cd_cvm, ano
)
SELECT a.cd_cvm, a.ano, a.v AS lucro_liquido, b.v AS lucro_anterior,
       ROUND((a.v - b.v) / NULLIF(b.v, 0) * 100, 2) + 0.0 AS yoy_lucro
FROM p a
LEFT JOIN p b ON b.cd_cvm = a.cd_cvm AND b.ano = a.ano - 1
