-- Every ledger amount in thousands of currency units.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL
    SELECT 'BPP', * FROM dfp_bpp
    UNION ALL
    SELECT 'BPA', * FROM dfp_bpa
)
SELECT *,
       CASE upper(trim(escala_moeda))
            WHEN 'UNIDADE' THEN vl_conta / 1000.0
            WHEN 'MIL' THEN vl_conta
       END AS vl_mil
FROM ledger
