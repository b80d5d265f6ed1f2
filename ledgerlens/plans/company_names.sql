-- Sorted distinct company names per statement table.
SELECT DISTINCT statement, denom_cia FROM (
    SELECT 'DRE' AS statement, denom_cia FROM dfp_dre
    UNION ALL SELECT 'BPP', denom_cia FROM dfp_bpp
    UNION ALL SELECT 'BPA', denom_cia FROM dfp_bpa
) t
WHERE denom_cia IS NOT NULL
ORDER BY statement, denom_cia
