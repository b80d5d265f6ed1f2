-- Codes and names matching 'velmora|banco' anywhere in the name, ignoring case.
SELECT DISTINCT cd_cvm, denom_cia
FROM dfp_dre
WHERE regexp_matches(denom_cia, 'velmora|banco', 'i')
ORDER BY denom_cia
