-- Rows identical in all 14 columns that occur more than once.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
)
SELECT statement, cnpj_cia, dt_refer, versao, denom_cia, cd_cvm, grupo_dfp, moeda, escala_moeda,
       ordem_exerc, dt_fim_exerc, cd_conta, ds_conta, vl_conta, st_conta_fixa, COUNT(*) AS copies
FROM ledger
GROUP BY ALL
HAVING COUNT(*) > 1
