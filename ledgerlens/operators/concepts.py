"""Concept harmonisation: map account labels to concepts and build panels.

A concept (net income, equity, revenue, ...) is spelled differently by
different companies. The ``concepts`` dictionary lists every accepted
spelling with its statement; matching is exact text, so case, accents,
spaces and Unicode form all count. Tagging is a broadcast hash join against
that dictionary, which keeps the ledger scan streaming with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.operators.ledger import current_rows, with_year


def concept_dictionary(concepts: DataFrame, wanted: Iterable[str] | None = None) -> DataFrame:
    """The ``(statement, ds_conta, concept)`` dictionary, optionally narrowed."""
    out = concepts.select("statement", "ds_conta", "concept")
    if wanted is not None:
        out = out.filter(F.col("concept").isin(list(wanted)))
    return out


def tag_concepts(
    ledger: DataFrame,
    concepts: DataFrame,
    wanted: Iterable[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add the ``concept`` of each row whose label is a known spelling.

    ``ledger`` carries a ``statement`` column; a label only maps within its
    own statement. ``how="inner"`` keeps concept rows only, ``"left"`` keeps
    every row with a NULL concept where unmapped.
    """
    dictionary = bounded_broadcast(concept_dictionary(concepts, wanted))
    return ledger.join(dictionary, ["statement", "ds_conta"], how)


def current_concept_rows(
    ledger: DataFrame, concepts: DataFrame, wanted: Iterable[str] | None = None
) -> DataFrame:
    """Current rows of the wanted concepts, with ``ano`` and ``concept``."""
    return with_year(tag_concepts(current_rows(ledger), concepts, wanted))


def concept_sums(concepts: Sequence[str]) -> list:
    """One conditional sum per concept: NULL when the concept has no value."""
    return [
        F.sum(F.when(F.col("concept") == F.lit(c), F.col("vl_conta"))).alias(c)
        for c in concepts
    ]


def annual_panel(
    ledger: DataFrame,
    concepts: DataFrame,
    wanted: Sequence[str],
    base_statement: str = "DRE",
    keys: Sequence[str] = ("cd_cvm", "ano"),
) -> DataFrame:
    """Wide company-year amounts of ``wanted`` concepts.

    One row per key with at least one current row of ``base_statement``;
    each concept column is the sum of non-NULL amounts of its current rows
    (versions and repeats add up), NULL when there is none. One aggregation
    over the stacked statements builds it: no join between statements, and
    partial aggregation keeps a hot company from skewing the shuffle.
    """
    rows = with_year(tag_concepts(current_rows(ledger), concepts, wanted, how="left"))
    rows = rows.filter(
        (F.col("statement") == F.lit(base_statement)) | F.col("concept").isNotNull()
    )
    panel = rows.groupBy(*keys).agg(
        F.max((F.col("statement") == F.lit(base_statement)).cast("int")).alias("_base"),
        *concept_sums(wanted),
    )
    return panel.filter(F.col("_base") == 1).drop("_base")


def concept_amounts(
    ledger: DataFrame,
    concepts: DataFrame,
    wanted: Iterable[str] | None = None,
    keys: Sequence[str] = ("cd_cvm", "ano"),
) -> DataFrame:
    """Long amounts: one row per key and concept with at least one current row.

    ``valor`` is the sum of non-NULL amounts (NULL if none).
    """
    rows = current_concept_rows(ledger, concepts, wanted)
    return rows.groupBy(*keys, "concept").agg(F.sum("vl_conta").alias("valor"))
