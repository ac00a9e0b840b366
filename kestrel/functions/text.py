"""Text keys that treat spelling variants as one value."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc_strip_lower(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v).strip().lower()

    return s.map(one, na_action="ignore")


def normalized_key(c: Column | str) -> Column:
    """Unicode NFC form, surrounding white space removed, lower-cased; NULL stays NULL.

    Spark has no Unicode normalization function, so this runs as an
    Arrow-batched pandas UDF, one small string call per value.
    """
    return _nfc_strip_lower(F.col(c) if isinstance(c, str) else c)
