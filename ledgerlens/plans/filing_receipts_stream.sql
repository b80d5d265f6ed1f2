-- Deliveries, companies and late deliveries per UTC month of receipt.
WITH f AS (
    SELECT cd_cvm,
           CAST(date_trunc('month', CAST(timezone('UTC', dt_receb) AS DATE)) AS DATE) AS mes,
           CAST(timezone('UTC', dt_receb) AS DATE)
             > last_day(CAST(date_trunc('month', TRY_CAST(dt_refer AS DATE)) + INTERVAL 3 MONTH AS DATE)) AS late
    FROM dfp_filings
)
SELECT mes, COUNT(*) AS entregas, COUNT(DISTINCT cd_cvm) AS empresas,
       CAST(SUM(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS atrasadas
FROM f
GROUP BY mes
