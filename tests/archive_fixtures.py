"""Generated landing-zone archives with awkward contents.

Every archive, company and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

HEADER = [
    "CNPJ_CIA", "DT_REFER", "VERSAO", "DENOM_CIA", "CD_CVM", "GRUPO_DFP", "MOEDA",
    "ESCALA_MOEDA", "ORDEM_EXERC", "DT_FIM_EXERC", "CD_CONTA", "DS_CONTA", "VL_CONTA",
    "ST_CONTA_FIXA",
]


def quote(field: str) -> str:
    if any(ch in field for ch in ';"\r\n') or field != field.strip():
        return '"' + field.replace('"', '""') + '"'
    return field


def member_text(rows: list[dict], header: list[str] = HEADER) -> bytes:
    lines = [";".join(header)]
    for row in rows:
        lines.append(";".join(quote(str(row.get(h, ""))) for h in header))
    return ("\r\n".join(lines) + "\r\n").encode("latin-1", errors="replace")


def row(code: str, year: int, account: str, label: str, amount: str, ordem: str = "ÚLTIMO",
        versao: int = 1, statement: str = "DRE") -> dict:
    end = year if ordem == "ÚLTIMO" else year - 1
    return {
        "CNPJ_CIA": f"00.000.{int(code):03d}/0001-00",
        "DT_REFER": f"{year}-12-31",
        "VERSAO": str(versao),
        "DENOM_CIA": f"BANCO TESTE {int(code)} S.A.",
        "CD_CVM": code,
        "GRUPO_DFP": statement,
        "MOEDA": "REAL",
        "ESCALA_MOEDA": "MIL",
        "ORDEM_EXERC": ordem,
        "DT_FIM_EXERC": f"{end}-12-31",
        "CD_CONTA": account,
        "DS_CONTA": label,
        "VL_CONTA": amount,
        "ST_CONTA_FIXA": "S",
    }


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def protect_member(archive: bytes, name: str) -> bytes:
    """``archive`` with one member flagged as encrypted, in both of its headers."""
    data = bytearray(archive)
    with zipfile.ZipFile(io.BytesIO(archive)) as z:
        data[z.getinfo(name).header_offset + 6] |= 1
    at = data.index(name.encode(), data.index(b"PK\x01\x02"))  # in the central directory, 46 bytes after its entry's start
    data[at - 46 + 8] |= 1
    return bytes(data)


def standard_archive(year: int, code: str = "000001", versao: int = 1, skip=()) -> bytes:
    members = {}
    for s, account, label in (
        ("DRE", "3.10", "Lucro ou Prejuízo Líquido Consolidado do Período"),
        ("BPP", "2.08", "Patrimônio Líquido Consolidado"),
        ("BPA", "1", "Ativo Total"),
    ):
        if s in skip:
            continue
        rows = [row(code, year, account, label, "100.5000000000", versao=versao, statement=s)]
        members[f"dfp_cia_aberta_{s}_con_{year}.csv"] = member_text(rows)
    members[f"dfp_cia_aberta_{year}.csv"] = b"CNPJ_CIA;DT_REFER\r\n1;2\r\n"
    members[f"dfp_cia_aberta_DRE_ind_{year}.csv"] = member_text([row(code, year, "3.10", "x", "1")])
    return zip_bytes(members)


def awkward_archive(year: int) -> bytes:
    """A DRE member with reordered columns, an extra one and awkward text."""
    header = ["DENOM_CIA", "CD_CVM", "CNPJ_CIA", "DT_REFER", "VERSAO", "GRUPO_DFP", "MOEDA",
              "ESCALA_MOEDA", "ORDEM_EXERC", "DT_INI_EXERC", "DT_FIM_EXERC", "CD_CONTA",
              "DS_CONTA", "VL_CONTA", "ST_CONTA_FIXA"]
    rows = [
        {**row("000002", year, "3.10", 'Lucro; "ajustado"  ', ""), "DT_INI_EXERC": f"{year}-01-01"},
        {**row("2", year, "3.01", "  Receitas\r\nem duas linhas", "-12.3400000000"),
         "DT_INI_EXERC": f"{year}-01-01"},
        {**row("2", year, "3.01", "  Receitas\r\nem duas linhas", "-12.3400000000"),
         "DT_INI_EXERC": f"{year}-01-01"},
    ]
    members = {
        f"dfp_cia_aberta_DRE_con_{year}.csv": member_text(rows, header),
        f"dfp_cia_aberta_BPP_con_{year}.csv": member_text([]),
        "leiame.txt": b"not a statement",
    }
    return zip_bytes(members)


def landing_zone(archives: list[tuple[str, bytes]] | None = None) -> pd.DataFrame:
    """The given archives (path, content), a second apart, or by default a mixture.

    That has normal, awkward, missing BPP, truncated, empty and a duplicate.
    """
    t0 = dt.datetime(2026, 3, 31, 12, 0, tzinfo=dt.timezone.utc)
    good = standard_archive(2025)
    entries = [
        ("landing/dfp/2025/dfp_cia_aberta_2025_b1.zip", t0, good),
        ("landing/dfp/2024/dfp_cia_aberta_2024_b2.zip", t0 + dt.timedelta(seconds=1), awkward_archive(2024)),
        ("landing/dfp/2023/dfp_cia_aberta_2023_b3.zip", t0 + dt.timedelta(seconds=2),
         standard_archive(2023, code="3", skip=("BPP",))),
        ("landing/dfp/2025/dfp_cia_aberta_2025_b4.zip", t0 + dt.timedelta(seconds=3), good[: len(good) // 2]),
        ("landing/dfp/2025/dfp_cia_aberta_2025_b5.zip", t0 + dt.timedelta(seconds=4), b""),
        ("landing/dfp/2025/dfp_cia_aberta_2025_b6.zip", t0 + dt.timedelta(seconds=5), good),
    ]
    if archives is not None:
        entries = [(path, t0 + dt.timedelta(seconds=i), content) for i, (path, content) in enumerate(archives)]
    return pd.DataFrame(
        {
            "path": [e[0] for e in entries],
            "modified": pd.to_datetime([e[1] for e in entries], utc=True),
            "length": pd.Series([len(e[2]) for e in entries], dtype="int64"),
            "content": [e[2] for e in entries],
        }
    )


def write_landing_tables(folder: str, archives: list[tuple[str, bytes]] | None = None) -> str:
    """The archives table, an entity list (1, 2) and empty ledgers, below ``folder``."""
    os.makedirs(folder, exist_ok=True)
    landing_zone(archives).to_parquet(
        os.path.join(folder, "archives.parquet"), index=False, coerce_timestamps="us",
        allow_truncated_timestamps=True,
    )
    pd.DataFrame(
        {"cd_cvm": pd.Series([1, 2], dtype="int64"), "name": ["Um", "Dois"], "sector": ["banco"] * 2}
    ).to_parquet(os.path.join(folder, "entities.parquet"), index=False)
    types = {"versao": pa.int32(), "cd_cvm": pa.int64(), "vl_conta": pa.float64()}
    schema = pa.schema([(c.lower(), types.get(c.lower(), pa.string())) for c in HEADER])
    for table in ("dfp_dre", "dfp_bpp", "dfp_bpa"):
        pq.write_table(schema.empty_table(), os.path.join(folder, f"{table}.parquet"))
    return folder
