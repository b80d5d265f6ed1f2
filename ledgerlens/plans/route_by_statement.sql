-- Rows of each statement table after routing them to their own folders.
SELECT 'DRE' AS statement, COUNT(*) AS rows FROM dfp_dre
UNION ALL SELECT 'BPP', COUNT(*) FROM dfp_bpp
UNION ALL SELECT 'BPA', COUNT(*) FROM dfp_bpa
