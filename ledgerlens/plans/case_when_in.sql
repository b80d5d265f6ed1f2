-- Current income-statement lines with the amount when the label is a revenue spelling, else 0.
SELECT d.dt_refer, d.cd_cvm, d.ds_conta,
       CASE WHEN c.concept = 'receita_financeira' THEN d.vl_conta ELSE 0.0 END AS receita_financeira
FROM dfp_dre d
LEFT JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE' AND c.concept = 'receita_financeira'
WHERE d.ordem_exerc = 'ÚLTIMO'
