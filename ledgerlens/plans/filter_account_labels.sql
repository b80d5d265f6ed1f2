-- Current rows whose label is a spelling of net income, with the concept.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
)
SELECT l.*, c.concept
FROM ledger l
JOIN concepts c ON c.ds_conta = l.ds_conta AND c.statement = l.statement AND c.concept = 'lucro_liquido'
WHERE l.ordem_exerc = 'ÚLTIMO'
