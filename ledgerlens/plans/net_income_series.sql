-- Every current net-income line per company and reference date.
SELECT d.dt_refer, d.cd_cvm, d.denom_cia, d.vl_conta AS lucro_liquido
FROM dfp_dre d
JOIN concepts c
  ON c.ds_conta = d.ds_conta AND c.statement = 'DRE' AND c.concept = 'lucro_liquido'
WHERE d.ordem_exerc = 'ÚLTIMO'
ORDER BY d.denom_cia NULLS FIRST, d.dt_refer
