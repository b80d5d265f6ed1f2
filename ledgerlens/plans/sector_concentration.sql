-- The four largest companies of each sector and year, and its concentration.
WITH rows AS (
    SELECT DISTINCT *
    FROM dfp_bpa
    QUALIFY versao = MAX(versao) OVER (PARTITION BY cd_cvm, dt_refer)
), assets AS (
    SELECT e.sector, CAST(YEAR(TRY_CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano, r.cd_cvm,
           SUM(CASE UPPER(TRIM(escala_moeda)) WHEN 'UNIDADE' THEN vl_conta / 1000 WHEN 'MIL' THEN vl_conta END) AS v
    FROM rows r
    JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = 'BPA' AND c.concept = 'ativo_total'
    JOIN entities e ON e.cd_cvm = r.cd_cvm
    WHERE r.ordem_exerc = 'ÚLTIMO' AND TRY_CAST(r.dt_refer AS DATE) IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING v > 0
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sector, ano ORDER BY v DESC, cd_cvm) AS place,
           SUM(v) OVER (PARTITION BY sector, ano) AS total
    FROM assets
)
SELECT sector, ano, COUNT(*) AS empresas, SUM(v) AS ativo_setor,
       LIST(cd_cvm ORDER BY place) FILTER (place <= 4) AS maiores,
       ROUND(SUM(v) FILTER (place <= 4) / SUM(v) * 100, 2) AS participacao,
       ROUND(SUM((v / total * 100) * (v / total * 100)), 2) AS hhi
FROM ranked
GROUP BY 1, 2
