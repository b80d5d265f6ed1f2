"""A small hand-built ledger with known indicator values.

Three listed banks over 2021-2023 with a loss, a gap (bank 3 skips 2022),
zero equity and missing accounts, plus a look-alike company (9) that only a
name search would catch. All names and amounts are made up for the tests.
"""

from __future__ import annotations

import os

import pandas as pd

# (concept, statement, account code) of each panel column.
ACCOUNTS = {
    "receita_financeira": ("DRE", "3.01"),
    "resultado_bruto": ("DRE", "3.03"),
    "despesas_adm": ("DRE", "3.04.02"),
    "receitas_operacionais": ("DRE", "3.04.01"),
    "lucro_liquido": ("DRE", "3.10"),
    "patrimonio_liquido": ("BPP", "2.08"),
    "ativo_total": ("BPA", "1"),
}

# Accepted spellings: variant A for odd codes, variant B for even codes.
SPELLINGS = {
    "receita_financeira": ("Receitas de Intermediação Financeira", "Receitas da Intermediação Financeira"),
    "resultado_bruto": ("Resultado Bruto de Intermediação Financeira", "Resultado Bruto Intermediação Financeira"),
    "receitas_operacionais": ("Receitas Operacionais", "Receitas de Prestação de Serviços"),
    "despesas_adm": ("Despesas Administrativas", "Despesas Gerais e Administrativas"),
    "lucro_liquido": ("Lucro ou Prejuízo Líquido Consolidado do Período", "Lucro/Prejuízo Consolidado do Período"),
    "patrimonio_liquido": ("Patrimônio Líquido Consolidado", "Patrimônio Líquido Consolidado"),
    "ativo_total": ("Ativo Total", "Ativo Total"),
}

NAMES = {1: "BANCO ALFA S.A.", 2: "BANCO ÁGUIA S.A.", 3: "BANCO ZETA S.A.", 9: "ÁGUIASA PARTICIPAÇÕES S.A."}

# code, year, revenue, gross, admin, op. revenue, net income, equity, assets (None: absent)
PANEL = [
    (1, 2021, 1000, 400, -150, 500, 100, 800, 8000),
    (1, 2022, 1200, 420, -180, 540, 110, 1000, 9000),
    (1, 2023, 1440, 360, -200, 500, 121, 1100, 9900),
    (2, 2021, 2000, 900, -400, 1000, -50, 1000, 12000),
    (2, 2022, 1500, 500, -300, 800, 100, 1250, 13000),
    (2, 2023, 2420, 1210, -350, 1400, 300, 1500, 15000),
    (3, 2021, 500, 100, -60, 120, 20, 0, 3000),
    (3, 2023, None, 80, -50, None, 45, None, 3500),
    (9, 2023, 10, 5, -1, 5, 3, 30, 60),
]
COLUMNS = [
    "receita_financeira",
    "resultado_bruto",
    "despesas_adm",
    "receitas_operacionais",
    "lucro_liquido",
    "patrimonio_liquido",
    "ativo_total",
]
GROUP = {
    "DRE": "DF Consolidado - Demonstração do Resultado",
    "BPP": "DF Consolidado - Balanço Patrimonial Passivo",
    "BPA": "DF Consolidado - Balanço Patrimonial Ativo",
}


def ledger_rows(codes=(1, 2, 3, 9)) -> dict[str, list[dict]]:
    """Ledger rows per statement: current rows, and comparatives in next year's filing."""
    years = {(c, y) for c, y, *_ in PANEL}
    out = {"DRE": [], "BPP": [], "BPA": []}
    for code, year, *values in PANEL:
        if code not in codes:
            continue
        for concept, value in zip(COLUMNS, values):
            if value is None:
                continue
            statement, account = ACCOUNTS[concept]
            label = SPELLINGS[concept][0 if code % 2 else 1]
            base = {
                "cnpj_cia": f"{code:014d}",
                "versao": 1,
                "denom_cia": NAMES[code],
                "cd_cvm": code,
                "grupo_dfp": GROUP[statement],
                "moeda": "REAL",
                "escala_moeda": "MIL",
                "cd_conta": account,
                "ds_conta": label,
                "vl_conta": float(value),
                "st_conta_fixa": "S",
                "dt_fim_exerc": f"{year}-12-31",
            }
            out[statement].append(
                {**base, "dt_refer": f"{year}-12-31", "ordem_exerc": "ÚLTIMO"}
            )
            if (code, year + 1) in years:
                out[statement].append(
                    {**base, "dt_refer": f"{year + 1}-12-31", "ordem_exerc": "PENÚLTIMO"}
                )
    return out


LEDGER_ORDER = [
    "cnpj_cia", "dt_refer", "versao", "denom_cia", "cd_cvm", "grupo_dfp", "moeda",
    "escala_moeda", "ordem_exerc", "dt_fim_exerc", "cd_conta", "ds_conta", "vl_conta",
    "st_conta_fixa",
]


def write_tables(folder: str, codes=(1, 2, 3)) -> str:
    """Write the golden tables as Parquet files below ``folder``; returns it."""
    os.makedirs(folder, exist_ok=True)
    tables = {"DRE": "dfp_dre", "BPP": "dfp_bpp", "BPA": "dfp_bpa"}
    for statement, rows in ledger_rows(codes).items():
        frame = pd.DataFrame(rows, columns=LEDGER_ORDER).astype(
            {"versao": "int32", "cd_cvm": "int64", "vl_conta": "float64"}
        )
        frame.to_parquet(os.path.join(folder, f"{tables[statement]}.parquet"), index=False)
    concepts = sorted(
        {(c, s, ACCOUNTS[c][0]) for c, pair in SPELLINGS.items() for s in pair}
    )
    pd.DataFrame(concepts, columns=["concept", "ds_conta", "statement"]).to_parquet(
        os.path.join(folder, "concepts.parquet"), index=False
    )
    pd.DataFrame(
        {"cd_cvm": pd.Series([1, 2, 3], dtype="int64"), "name": ["Alfa", "Águia", "Zeta"],
         "sector": ["banco"] * 3}
    ).to_parquet(os.path.join(folder, "entities.parquet"), index=False)
    pd.DataFrame(
        {"ano": pd.Series(range(2019, 2026), dtype="int32"),
         "rate": [2 + 1.25 * (a % 5) for a in range(2019, 2026)]}
    ).to_parquet(os.path.join(folder, "rates.parquet"), index=False)
    pd.DataFrame(
        {"episode": ["crise"], "start_year": pd.Series([2022], dtype="int32"),
         "end_year": pd.Series([2023], dtype="int32")}
    ).to_parquet(os.path.join(folder, "episodes.parquet"), index=False)
    return folder
