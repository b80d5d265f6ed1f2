-- Current equity rows with zero or negative amounts.
SELECT b.cd_cvm, b.denom_cia, b.dt_refer, b.versao, b.vl_conta AS patrimonio_liquido
FROM dfp_bpp b
JOIN concepts c ON c.ds_conta = b.ds_conta AND c.statement = 'BPP' AND c.concept = 'patrimonio_liquido'
WHERE b.ordem_exerc = 'ÚLTIMO' AND b.vl_conta <= 0
