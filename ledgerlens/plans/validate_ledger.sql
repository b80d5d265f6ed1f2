-- Ledger rows that break the filing format, with the sorted codes of the rules broken.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
), flags AS (
    SELECT l.*,
           COALESCE(l.ordem_exerc IN ('ÚLTIMO', 'PENÚLTIMO'), false) AS ordem_ok,
           COALESCE(regexp_full_match(l.dt_refer, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(l.dt_refer AS DATE) IS NOT NULL, false)
             AND COALESCE(regexp_full_match(l.dt_fim_exerc, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(l.dt_fim_exerc AS DATE) IS NOT NULL, false) AS dates_ok
    FROM ledger l
), reasons AS (
    SELECT statement, cnpj_cia, dt_refer, versao, denom_cia, cd_cvm, grupo_dfp, moeda, escala_moeda,
           ordem_exerc, dt_fim_exerc, cd_conta, ds_conta, vl_conta, st_conta_fixa,
           list_sort(list_filter([
               CASE WHEN NOT ordem_ok THEN 'bad_ordem' END,
               CASE WHEN NOT dates_ok THEN 'bad_date' END,
               CASE WHEN dates_ok AND ordem_ok AND TRY_CAST(dt_fim_exerc AS DATE) <> CASE
                        WHEN ordem_exerc = 'ÚLTIMO' THEN TRY_CAST(dt_refer AS DATE)
                        ELSE CAST(TRY_CAST(dt_refer AS DATE) - INTERVAL 1 YEAR AS DATE) END
                    THEN 'period_mismatch' END,
               CASE WHEN versao IS NULL OR versao < 1 THEN 'bad_version' END,
               CASE WHEN cd_cvm IS NULL THEN 'no_company' END,
               CASE WHEN ds_conta IS NULL OR regexp_full_match(ds_conta, '\s*') THEN 'no_label' END,
               CASE WHEN vl_conta IS NULL THEN 'no_amount' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM flags
)
SELECT * FROM reasons WHERE len(reasons) > 0
