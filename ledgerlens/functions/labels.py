"""Account-label normal form.

Companies spell one account in many ways: upper case, trailing spaces,
decomposed accents (NFD). The normal form folds these: decompose, drop
combining marks, lower-case, trim and collapse white space. Spark has no
Unicode decomposition built in, so the decomposition runs in a vectorised
pandas UDF; callers apply it to *distinct* labels, which are few compared
with ledger rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def _normalise(labels: pd.Series) -> pd.Series:
    return labels.map(_fold, na_action="ignore")


def normalise_label(c: Column | str) -> Column:
    """Normal form of an account label (NULL stays NULL)."""
    return _normalise(F.col(c) if isinstance(c, str) else c)


fold_label = _fold
