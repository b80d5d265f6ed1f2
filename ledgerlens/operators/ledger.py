"""Row filters and projections over ledger tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import year_of
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.schema import CURRENT, LEDGER_COLUMNS


def current_rows(df: DataFrame) -> DataFrame:
    """Rows of the filing's own year: ``ordem_exerc`` exactly ``ÚLTIMO``.

    Equality, not a substring test: the prior-year value ``PENÚLTIMO``
    contains the word, and garbled spellings are not current.
    """
    return df.filter(F.col("ordem_exerc") == F.lit(CURRENT))


def with_year(df: DataFrame, source: str = "dt_refer", name: str = "ano") -> DataFrame:
    """Add the year of an ISO date text column."""
    return df.withColumn(name, year_of(source))


def filter_reference_date(df: DataFrame, date: str) -> DataFrame:
    """Keep one reference date, compared as text."""
    return df.filter(F.col("dt_refer") == F.lit(date))


def label_contains_any(fragments: Iterable[str], column: str = "ds_conta") -> Column:
    """Case-sensitive substring test on any of several fragments; NULL never matches."""
    cond = None
    for fragment in fragments:
        term = F.col(column).contains(F.lit(fragment))
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def filter_label_contains(df: DataFrame, fragments: Iterable[str]) -> DataFrame:
    """Keep rows whose label contains one of ``fragments`` exactly."""
    return df.filter(label_contains_any(fragments))


def name_matches(pattern: str, column: str = "denom_cia") -> Column:
    """Unanchored regular expression on a name, ignoring case for accented letters too."""
    return F.coalesce(F.col(column).rlike("(?iu)" + pattern), F.lit(False))


def filter_entities(df: DataFrame, entities: DataFrame, key: str = "cd_cvm") -> DataFrame:
    """Keep rows whose company code is listed in ``entities``."""
    keys = bounded_broadcast(entities.select(key))
    return df.join(keys, key, "left_semi").select(*df.columns)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values are untouched."""
    return df.toDF(*[c.lower() for c in df.columns])


def ledger_projection(df: DataFrame, leading: Iterable[str] = ("statement",)) -> DataFrame:
    """The ledger's 14 columns, preceded by ``leading`` ones."""
    return df.select(*leading, *LEDGER_COLUMNS)
