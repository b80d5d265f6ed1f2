-- Current rows of every statement.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
)
SELECT * FROM ledger WHERE ordem_exerc = 'ÚLTIMO'
