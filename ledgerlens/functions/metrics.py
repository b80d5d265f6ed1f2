"""Ratio, growth and rounding expressions.

Every ratio is a percentage. Division goes through ``try_divide`` so a zero
divisor gives NULL instead of failing under ANSI mode or yielding infinity.
Rounding happens once, at the end, so rankings and averages use unrounded
values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100``, dividing first; NULL when either is NULL or den is 0."""
    return F.try_divide(_col(num), _col(den)) * F.lit(100.0)


def round_metric(x: Column | str, places: int = 2) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(x), places)


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100``, dividing by the signed previous value.

    A change from -50 to 100 is -300%: the sign of the base is kept, as a
    plain year-over-year formula does. NULL when either side is NULL or the
    previous value is 0.
    """
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def compound_growth(first: Column | str, last: Column | str, years: Column | int) -> Column:
    """Compound annual growth ``((last / first) ^ (1 / n) - 1) * 100``.

    NULL unless both values exist, ``first > 0``, ``last >= 0`` and ``n > 0``;
    these guards keep a fractional power of a negative number (NaN) out.
    """
    a, b = _col(first), _col(last)
    n = F.lit(years) if isinstance(years, int) else years
    ok = a.isNotNull() & b.isNotNull() & (a > 0) & (b >= 0) & (n > 0)
    rate = (F.pow(b / a, F.lit(1.0) / n.cast("double")) - F.lit(1.0)) * F.lit(100.0)
    return F.when(ok, rate)
