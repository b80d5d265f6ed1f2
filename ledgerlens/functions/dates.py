"""Date expressions over the ledger's ISO date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def iso_date(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text; anything else (other forms, impossible days) becomes NULL.

    A pattern check followed by a cast is strict and much cheaper than a
    formatter-based parse.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(ISO_DATE_TEXT), col.try_cast("date"))


def year_of(c: Column | str = "dt_refer") -> Column:
    """Year of an ISO date text column, as int; NULL when the text is not a date."""
    return F.year(iso_date(c))


def filing_deadline_end(dt_refer: Column | str = "dt_refer", months: int = 3) -> Column:
    """Last day of the ``months``-th month after the reference date's month.

    For a fiscal year ending 31 December the annual filing is due by
    31 March; the deadline runs to the end of that day.
    """
    d = iso_date(dt_refer)
    return F.last_day(F.add_months(F.trunc(d, "month"), months))
