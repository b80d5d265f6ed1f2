-- Total assets per company and year with growth over the exact previous year.
WITH a AS (
    SELECT b.cd_cvm, CAST(year(TRY_CAST(b.dt_refer AS DATE)) AS INTEGER) AS ano,
           SUM(b.vl_conta) AS ativo_total
    FROM dfp_bpa b
    JOIN concepts c ON c.ds_conta = b.ds_conta AND c.statement = 'BPA' AND c.concept = 'ativo_total'
    WHERE b.ordem_exerc = 'ÚLTIMO'
    GROUP BY 1, 2
    HAVING SUM(b.vl_conta) IS NOT NULL
)
SELECT a.cd_cvm, a.ano, a.ativo_total, p.ativo_total AS anterior,
       ROUND((a.ativo_total - p.ativo_total) / NULLIF(p.ativo_total, 0) * 100, 2) + 0.0 AS crescimento
FROM a
LEFT JOIN a p ON p.cd_cvm = a.cd_cvm AND p.ano = a.ano - 1
