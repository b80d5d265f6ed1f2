-- Restatements delivered after the next year's filing, and the comparatives there that they change.
WITH filings AS (
    SELECT DISTINCT id_doc, cd_cvm, dt_refer, versao, dt_receb, year(TRY_CAST(dt_refer AS DATE)) AS ano
    FROM dfp_filings
), published AS (
    SELECT r.*, p.id_doc AS id_publicado, p.dt_receb AS publicado_em, p.dt_refer AS refer_p, p.versao AS versao_p
    FROM filings r JOIN filings p ON p.cd_cvm = r.cd_cvm AND p.ano = r.ano + 1 AND p.dt_receb < r.dt_receb
    WHERE r.versao > 1
    QUALIFY row_number() OVER (PARTITION BY r.id_doc ORDER BY p.dt_receb DESC, p.versao DESC, p.id_doc DESC) = 1
), ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL BY NAME SELECT 'BPP' AS statement, * FROM dfp_bpp
    UNION ALL BY NAME SELECT 'BPA' AS statement, * FROM dfp_bpa
), pairs AS (
    SELECT f.id_doc, a.statement, a.cd_conta, bool_or(a.vl_conta IS DISTINCT FROM b.vl_conta) AS differs
    FROM published f
    JOIN ledger a ON a.cd_cvm = f.cd_cvm AND a.dt_refer = f.dt_refer AND a.versao = f.versao
        AND a.ordem_exerc = 'ÚLTIMO'
    JOIN ledger b ON b.cd_cvm = f.cd_cvm AND b.dt_refer = f.refer_p AND b.versao = f.versao_p
        AND b.ordem_exerc = 'PENÚLTIMO' AND b.statement = a.statement
        AND b.cd_conta IS NOT DISTINCT FROM a.cd_conta
    GROUP BY ALL
)
SELECT f.id_doc, f.cd_cvm, f.dt_refer, f.versao, f.dt_receb, f.id_publicado, f.publicado_em,
       COUNT(p.statement) AS comparativos,
       COUNT(p.statement) FILTER (WHERE p.differs) AS alterados
FROM published f LEFT JOIN pairs p USING (id_doc)
GROUP BY ALL
