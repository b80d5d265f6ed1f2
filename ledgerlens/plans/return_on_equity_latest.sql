-- ROE per company and date from the latest filing version, repeats counted once.
WITH ledger AS (
    SELECT 'DRE' AS statement, * FROM dfp_dre
    UNION ALL
    SELECT 'BPP', * FROM dfp_bpp
), latest AS (
    SELECT statement, cd_cvm, dt_refer, MAX(versao) AS v
    FROM ledger
    GROUP BY 1, 2, 3
), rows AS (
    SELECT DISTINCT l.*, c.concept
    FROM ledger l
    JOIN latest t ON t.statement = l.statement AND t.cd_cvm = l.cd_cvm
                 AND t.dt_refer = l.dt_refer AND t.v = l.versao
    JOIN concepts c ON c.ds_conta = l.ds_conta AND c.statement = l.statement
                   AND c.concept IN ('lucro_liquido', 'patrimonio_liquido')
    WHERE l.ordem_exerc = 'ÚLTIMO'
), per AS (
    SELECT cd_cvm, dt_refer,
           MAX(CASE WHEN statement = 'DRE' THEN versao END) AS versao_dre,
           MAX(CASE WHEN statement = 'BPP' THEN versao END) AS versao_bpp,
           SUM(CASE WHEN concept = 'lucro_liquido' THEN vl_conta END) AS lucro_liquido,
           SUM(CASE WHEN concept = 'patrimonio_liquido' THEN vl_conta END) AS patrimonio_liquido
    FROM rows
    GROUP BY cd_cvm, dt_refer
)
SELECT cd_cvm, dt_refer, versao_dre, versao_bpp, lucro_liquido, patrimonio_liquido,
       ROUND(lucro_liquido / NULLIF(patrimonio_liquido, 0) * 100, 2) + 0.0 AS roe
FROM per
WHERE versao_dre IS NOT NULL AND versao_bpp IS NOT NULL
