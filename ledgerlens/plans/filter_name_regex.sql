-- Income-statement rows whose company name matches 'velmora|banco', ignoring case.
SELECT 'DRE' AS statement, * FROM dfp_dre WHERE regexp_matches(denom_cia, 'velmora|banco', 'i')
