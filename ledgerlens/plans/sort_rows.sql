-- Current income-statement lines sorted by company code and label.
SELECT 'DRE' AS statement, * FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
ORDER BY cd_cvm, ds_conta NULLS FIRST
