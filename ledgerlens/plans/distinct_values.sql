-- Sorted distinct company names of the income statement.
SELECT DISTINCT denom_cia FROM dfp_dre ORDER BY denom_cia NULLS FIRST
