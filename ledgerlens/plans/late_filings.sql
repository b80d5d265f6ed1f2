-- Deliveries received after the last day of the third month after the reference month.
WITH f AS (
    SELECT *,
           last_day(CAST(date_trunc('month', TRY_CAST(dt_refer AS DATE)) + INTERVAL 3 MONTH AS DATE)) AS deadline,
           CAST(timezone('UTC', dt_receb) AS DATE) AS receipt_day
    FROM dfp_filings
)
SELECT id_doc, cd_cvm, dt_refer, versao, dt_receb,
       CAST(date_diff('day', deadline, receipt_day) AS INTEGER) AS dias_atraso
FROM f
WHERE deadline IS NOT NULL AND receipt_day > deadline
