"""Text normalisation for matching and grouping."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """Accent-free, case-folded text with runs of white space collapsed."""
    return values.map(_fold)


def folded(c) -> Column:
    return fold_text(F.col(c) if isinstance(c, str) else c)
