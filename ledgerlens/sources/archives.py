"""Landing-zone archives: yearly ZIP deliveries of statement CSV members.

Archives arrive as rows ``(path, modified, length, content)``: the shape of
``spark.read.format("binaryFile")`` (see :func:`read_landing_zone`) or of a
stored table of deliveries. Unzipping and CSV parsing run on executors in
``mapInPandas``: each task opens the archives of its partition and yields
Arrow batches of bounded size, so no archive passes through the driver.
Members are ``;``-separated Latin-1 text with a header; columns are matched
by name, ignoring case, order and extra columns.
"""

from __future__ import annotations

import csv
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import LEDGER_COLUMNS, MEMBER_PATTERN, STATEMENTS

# Executors receive these functions by value and need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_COLUMNS = ("path", "modified", "length", "content")

# Rows per Arrow batch handed back to the JVM.
BATCH_ROWS = 20_000

RAW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("statement", T.StringType()),
        T.StructField("ano", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in LEDGER_COLUMNS],
    ]
)

SCAN_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("problem", T.StringType())])

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("statement", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column", T.StringType()),
        T.StructField("values", T.LongType()),
        T.StructField("all_int", T.BooleanType()),
        T.StructField("all_int32", T.BooleanType()),
        T.StructField("all_number", T.BooleanType()),
        T.StructField("all_date", T.BooleanType()),
        T.StructField("all_timestamp", T.BooleanType()),
    ]
)

# Value shapes recognised by the member profile.
INT_TEXT = r"^[+-]?\d+$"
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"


def read_landing_zone(spark: SparkSession, location: str, years: Iterable[int] | None = None) -> DataFrame:
    """Archives below ``location`` (recursively) as ``(path, modified, length, content)``.

    Each file is one row; Spark packs files into tasks by size, so archives
    are spread over the cluster. Zero-byte files are not listed by the
    binary source: drive reports from expected years (see the manifest job).
    With ``years``, files of other years are not opened.
    """
    wanted = "*.zip" if years is None else "dfp_cia_aberta_{%s}*" % ",".join(map(str, years))
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", wanted)
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path", F.col("modificationTime").alias("modified"), "length", "content")
    )


def archive_year(path: str) -> int | None:
    """Year in an archive file name ``dfp_cia_aberta_YYYY...zip``."""
    m = re.match(r"dfp_cia_aberta_(\d{4})", path.rsplit("/", 1)[-1])
    return int(m.group(1)) if m else None


def consolidated_members(names: list[str]) -> list[tuple[str, str, int]]:
    """(member, statement, year) of the consolidated statement members."""
    out = []
    for name in names:
        m = re.match(MEMBER_PATTERN, name)
        if m:
            out.append((name, m.group(1), int(m.group(2))))
    return out


def _open(content) -> zipfile.ZipFile | None:
    if content is None or len(content) == 0:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(bytes(content)))
    except (zipfile.BadZipFile, ValueError, OSError, EOFError):
        return None


def _read_member(archive: zipfile.ZipFile, name: str) -> bytes | None:
    """Bytes of one member; None if it is missing, damaged, or can't be read without a password."""
    try:
        return archive.read(name)
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, ValueError, OSError, EOFError, KeyError, RuntimeError):
        return None


def parse_member(data: bytes, chunk_rows: int = BATCH_ROWS, skip: int = 0) -> Iterator[pd.DataFrame]:
    """Parse one member into frames of text fields with lower-case column names.

    ``;`` separates fields, ``"`` quotes them (doubled inside), a quoted
    field may span lines, and every field stays text exactly as written;
    an empty field becomes NULL. Fields belong to the header name in their
    place: a record's extra fields are ignored and missing ones are NULL.
    ``skip`` leaves out the first records.
    """
    lines = io.TextIOWrapper(io.BytesIO(data), encoding="latin-1", newline="")
    records = (r for r in csv.reader(lines, delimiter=";", quotechar='"') if r)
    names = [h.strip().lower() for h in next(records, [])]
    records = islice(records, skip, None)
    while chunk := list(islice(records, chunk_rows)):
        rows = [[f or None for f in r[: len(names)]] + [None] * (len(names) - len(r)) for r in chunk]
        yield pd.DataFrame(rows, columns=names, dtype=object)


def _header(data: bytes) -> list[str]:
    """Lower-cased column names of a member's header record."""
    first = data.split(b"\n", 1)[0].decode("latin-1").rstrip("\r")
    return [h.strip().lower() for h in next(csv.reader([first], delimiter=";", quotechar='"'), [])]


def parse_member_arrow(data: bytes, block_size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parse one member with Arrow's CSV reader into batches of text columns.

    Same rules as :func:`parse_member` (every field text, empty -> NULL,
    quoted fields may span lines); columns are named by the lower-cased
    header. Raises ``pyarrow.ArrowInvalid`` on a malformed record.
    """
    if not data.strip():
        return
    names = _header(data)
    if not names:
        return
    generated = [f"f{i}" for i in range(len(names))]
    reader = pa_csv.open_csv(
        io.BytesIO(data),
        read_options=pa_csv.ReadOptions(
            encoding="latin1", skip_rows=1, column_names=generated, block_size=block_size,
            use_threads=False,
        ),
        parse_options=pa_csv.ParseOptions(
            delimiter=";", quote_char='"', double_quote=True, escape_char=False,
            newlines_in_values=True, ignore_empty_lines=True,
        ),
        convert_options=pa_csv.ConvertOptions(
            column_types={g: pa.string() for g in generated},
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=True,
        ),
    )
    for batch in reader:
        yield pa.RecordBatch.from_arrays(batch.columns, names=names)


def _member_batches(data: bytes) -> Iterator[pa.RecordBatch]:
    """Arrow batches of one member; from a record that Arrow rejects on, the tolerant parser goes on."""
    done = 0
    try:
        for batch in parse_member_arrow(data):
            done += batch.num_rows
            yield batch
    except pa.ArrowInvalid:
        for chunk in parse_member(data, skip=done):
            columns = [pa.array(chunk.iloc[:, i], pa.string()) for i in range(chunk.shape[1])]
            yield pa.RecordBatch.from_arrays(columns, names=list(chunk.columns))


def _missing_or_corrupt(path: str, content, archive: zipfile.ZipFile | None, statements: Iterable[str]) -> list[tuple[str, str]]:
    """(statement, ``missing`` or ``corrupt``) of the members an archive should have but can't open."""
    if archive is None:
        return [(s, "corrupt" if content else "missing") for s in statements]
    year, names = archive_year(path), set(archive.namelist())
    return [(s, "missing") for s in statements if f"dfp_cia_aberta_{s}_con_{year}.csv" not in names]


def _scanned(path: str, modified: pa.Scalar, statement: str, year: int | None, part: pa.RecordBatch | None,
             problem: str | None = None) -> pa.RecordBatch:
    """Rows of one member, or, without any, a row that reports its problem."""
    n = 1 if part is None else part.num_rows
    present = {} if part is None else dict(zip(part.schema.names, part.columns))
    columns = [
        pa.array([path] * n, pa.string()),
        pa.repeat(modified, n).cast(modified.type),
        pa.array([statement] * n, pa.string()),
        pa.array([year] * n, pa.int32()),
        *[present[c].cast(pa.string()) if c in present else pa.nulls(n, pa.string()) for c in LEDGER_COLUMNS],
        pa.array([problem] * n, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=SCAN_SCHEMA.fieldNames())


def scan_members(archives: DataFrame, statements: Iterable[str] = STATEMENTS, own_year: bool = False) -> DataFrame:
    """Rows and problems of the consolidated members, from opening each archive once.

    Output: ``path, modified, statement, ano`` (year in the member name), the
    14 ledger columns as unconverted text, and ``problem``. This is null for
    data rows. A member that the archive's name promises but that isn't there
    (``missing``) or can't be read (``corrupt``) gives one row without data.
    Only members of ``statements`` are read and, with ``own_year``, only those
    of the year in the archive's name.
    """
    statements = tuple(statements)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            modified = batch.column("modified")
            for i, path in enumerate(batch.column("path").to_pylist()):
                content = batch.column("content")[i].as_py()
                archive = _open(content)
                for statement, problem in _missing_or_corrupt(path, content, archive, statements):
                    yield _scanned(path, modified[i], statement, None, None, problem)
                for name, statement, year in consolidated_members(archive.namelist() if archive else []):
                    if statement not in statements or own_year and year != archive_year(path):
                        continue
                    data = _read_member(archive, name)  # one member at a time
                    if data is None:
                        yield _scanned(path, modified[i], statement, year, None, "corrupt")
                        continue
                    for part in _member_batches(data):
                        if part.num_rows:
                            yield _scanned(path, modified[i], statement, year, part)

    return archives.select("path", "modified", "content").mapInArrow(scan, SCAN_SCHEMA)


def member_rows(archives: DataFrame) -> DataFrame:
    """Raw text rows of every consolidated member of every readable archive.

    Output: ``path, modified, statement, ano`` (year in the member name) and
    the 14 ledger columns as unconverted text. Unreadable archives (empty,
    truncated, damaged) and members give no rows. Members are parsed by Arrow's
    CSV reader on executors and returned as Arrow batches (``mapInArrow``).
    """
    return scan_members(archives).filter("problem IS NULL").drop("problem")


def _record_count(data: bytes) -> tuple[str, int]:
    """The member's first line (Latin-1, no line end) and its number of records.

    Records are counted with the same parser as the scan, so a quoted field
    spanning lines is one record and blank lines are none.
    """
    first = data.split(b"\n", 1)[0].decode("latin-1").rstrip("\r")
    return first, sum(batch.num_rows for batch in _member_batches(data))


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            year = archive_year(path)
            expected = {s: f"dfp_cia_aberta_{s}_con_{year}.csv" for s in STATEMENTS}
            empty = content is None or len(content) == 0
            archive = None if empty else _open(content)
            for s in STATEMENTS:
                if empty:
                    out.append((path, s, "missing", None, None))
                    continue
                if archive is None:
                    out.append((path, s, "corrupt", None, None))
                    continue
                if year is None or expected[s] not in archive.namelist():
                    out.append((path, s, "missing", None, None))
                    continue
                data = _read_member(archive, expected[s])
                if data is None:
                    out.append((path, s, "corrupt", None, None))
                    continue
                header, rows = _record_count(data)
                out.append((path, s, "ok", header, rows))
            if archive is not None:
                archive.close()
        yield pd.DataFrame(out, columns=["path", "statement", "status", "header", "rows"]).astype(
            {"rows": "Int64"}
        )


def member_audit(archives: DataFrame) -> DataFrame:
    """Three rows per archive (BPA, BPP, DRE): ``ok``, ``missing`` or ``corrupt``.

    ``header`` is the member's first line decoded as Latin-1; ``rows`` counts
    the records after it (a quoted field may span lines). The audit never
    fails on a bad archive.
    """
    return archives.select("path", "content").mapInPandas(_audit, AUDIT_SCHEMA)


def _column_profile(values: pd.Series) -> tuple:
    """Count and shape flags of one column's non-empty values (vectorised)."""
    text = values.dropna().astype("string[pyarrow]")
    n = len(text)
    if n == 0:
        return (0, True, True, True, True, True)
    is_int = text.str.fullmatch(INT_TEXT[1:-1])
    all_int = bool(is_int.all())
    all_int32 = False
    if all_int:
        numbers = pd.to_numeric(text, errors="coerce")
        all_int32 = bool(((numbers >= -(2**31)) & (numbers < 2**31)).all())
    all_number = bool(text.str.fullmatch(NUMBER_TEXT[1:-1]).all())
    all_date = bool(
        text.str.fullmatch(DATE_TEXT[1:-1]).all()
        and pd.to_datetime(text, format="%Y-%m-%d", errors="coerce").notna().all()
    )
    all_timestamp = bool(
        text.str.fullmatch(TIMESTAMP_TEXT[1:-1]).all()
        and pd.to_datetime(text, format="ISO8601", errors="coerce").notna().all()
    )
    return (n, all_int, all_int32, all_number, all_date, all_timestamp)


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive = _open(content)
            if archive is None:
                continue
            for name in (n for n in archive.namelist() if n.lower().endswith(".csv")):
                data = _read_member(archive, name)
                if data is None:
                    continue
                out = []
                for part in _member_batches(data):
                    for position, column in enumerate(part.schema.names if part.num_rows else []):
                        out.append((path, name, position, column, *_column_profile(part.column(position).to_pandas())))
                if out:
                    yield pd.DataFrame(out, columns=PROFILE_SCHEMA.fieldNames())


def member_profiles(archives: DataFrame) -> DataFrame:
    """Per CSV member, column and parsed chunk: value count and shape flags.

    Columns are profiled with vectorised pandas string kernels inside the
    task; only one summary row per chunk and column reaches the JVM, where
    an aggregation combines the chunks of a member.
    """
    return archives.select("path", "content").mapInPandas(_profiles, PROFILE_SCHEMA)
