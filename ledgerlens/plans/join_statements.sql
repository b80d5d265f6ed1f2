-- Current net-income rows joined to same-date equity rows.
WITH income AS (
    SELECT d.dt_refer, d.cd_cvm, d.denom_cia, d.vl_conta AS lucro_liquido
    FROM dfp_dre d
    JOIN concepts c ON c.ds_conta = d.ds_conta AND c.statement = 'DRE' AND c.concept = 'lucro_liquido'
    WHERE d.ordem_exerc = 'ÚLTIMO'
), equity AS (
    SELECT b.dt_refer, b.cd_cvm, b.vl_conta AS patrimonio_liquido
    FROM dfp_bpp b
    JOIN concepts c ON c.ds_conta = b.ds_conta AND c.statement = 'BPP' AND c.concept = 'patrimonio_liquido'
    WHERE b.ordem_exerc = 'ÚLTIMO'
)
SELECT i.dt_refer, i.cd_cvm, i.denom_cia, i.lucro_liquido, e.patrimonio_liquido
FROM income i JOIN equity e ON e.dt_refer = i.dt_refer AND e.cd_cvm = i.cd_cvm
