"""Text folding for near-miss matching.

Spark has no Unicode normalization function, so the fold is a vectorized
pandas UDF. It is applied only to distinct names (played pairs that missed
the exact lookup, and catalog keys), never per event row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold_one(x):
    if x is None:
        return None
    return unicodedata.normalize("NFC", x).strip().lower()


@F.pandas_udf(T.StringType())
def fold(s: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, then Unicode lower case."""
    return s.map(_fold_one, na_action="ignore")


def fold_col(c: str | Column) -> Column:
    return fold(F.col(c) if isinstance(c, str) else c)
