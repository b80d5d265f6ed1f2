"""Column expressions shared by the jobs."""

from ledgerlens.functions.metrics import (
    compound_growth,
    growth_percent,
    percent_ratio,
    round_metric,
)
from ledgerlens.functions.dates import filing_deadline_end, year_of
from ledgerlens.functions.labels import normalise_label

__all__ = [
    "compound_growth",
    "filing_deadline_end",
    "growth_percent",
    "normalise_label",
    "percent_ratio",
    "round_metric",
    "year_of",
]
