-- Current income-statement lines with renamed columns.
SELECT dt_refer AS data, cd_cvm, denom_cia AS empresa, ds_conta AS conta, vl_conta AS valor
FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
