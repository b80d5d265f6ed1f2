"""Ledger data model: column names, statement types and fixed vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

# ordem_exerc values: the filing's own year and its prior-year comparative.
CURRENT = "ÚLTIMO"
PRIOR = "PENÚLTIMO"

# Statement type -> ledger table name (income statement; liabilities and
# equity; assets).
STATEMENT_TABLES = {"DRE": "dfp_dre", "BPP": "dfp_bpp", "BPA": "dfp_bpa"}
STATEMENTS = tuple(STATEMENT_TABLES)

# The 14 ledger columns, in the order the regulator publishes them.
LEDGER_COLUMNS = (
    "cnpj_cia",
    "dt_refer",
    "versao",
    "denom_cia",
    "cd_cvm",
    "grupo_dfp",
    "moeda",
    "escala_moeda",
    "ordem_exerc",
    "dt_fim_exerc",
    "cd_conta",
    "ds_conta",
    "vl_conta",
    "st_conta_fixa",
)

# Typed columns of a stored ledger table; every other column is text.
LEDGER_TYPES = {"versao": "int", "cd_cvm": "bigint", "vl_conta": "double"}

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType()}.get(
                LEDGER_TYPES.get(name, ""), T.StringType()
            ),
            True,
        )
        for name in LEDGER_COLUMNS
    ]
)

# Harmonised concepts in panel column order.
CONCEPTS = (
    "lucro_liquido",
    "patrimonio_liquido",
    "receita_financeira",
    "resultado_bruto",
    "receitas_operacionais",
    "despesas_adm",
    "ativo_total",
)

# Archive members that hold consolidated statements.
MEMBER_PATTERN = r"^dfp_cia_aberta_(BPA|BPP|DRE)_con_(\d{4})\.csv$"

# Largest dimension table (entities, concepts, rates, episodes) that is
# broadcast to every task; larger ones fall back to a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000
