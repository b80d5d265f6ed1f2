-- Current income-statement rows whose label mentions intermediation or gross result.
SELECT 'DRE' AS statement, *
FROM dfp_dre
WHERE ordem_exerc = 'ÚLTIMO'
  AND (contains(ds_conta, 'Intermediação') OR contains(ds_conta, 'Resultado Bruto'))
