-- Net income per company and year beside the previous filed year's (plain lag).
WITH cur AS (
    SELECT d.cd_cvm, CAST(year(TRY_CAST(d.dt_refer AS DATE)) AS INTEGER) AS ano, d.vl_conta, c.concept
    FROM dfp_dre d
    LEFT JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE'
    WHERE d.ordem_exerc = 'ÚLTIMO'
), p AS (
    SELECT cd_cvm, ano, SUM(CASE WHEN concept = 'lucro_liquido' THEN vl_conta END) AS lucro_liquido
    FROM cur GROUP BY cd_cvm, ano
)
SELECT cd_cvm, ano, lucro_liquido,
       lag(lucro_liquido) OVER (PARTITION BY cd_cvm ORDER BY ano) AS lucro_liquido_anterior
FROM p
