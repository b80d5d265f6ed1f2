-- Distinct statement, company code and name tuples.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL SELECT 'BPP', * FROM dfp_bpp
    UNION ALL SELECT 'BPA', * FROM dfp_bpa
)
SELECT DISTINCT statement, cd_cvm, denom_cia FROM ledger
