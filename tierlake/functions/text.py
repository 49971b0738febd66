"""Text normalization that Spark has no built-in for.

Unicode NFC normalization is the only step here; it runs as an Arrow-batched
pandas UDF over whole arrays of tags, one call per batch of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prefix of free-text notes; every note counts under this one tag.
NOTE_PREFIX = "note:"


def normalize_tag(raw: str | None) -> str | None:
    """NFC, surrounding white space removed, lower case; notes collapse to their prefix."""
    if raw is None:
        return None
    t = unicodedata.normalize("NFC", raw).strip().lower()
    if not t:
        return None
    return NOTE_PREFIX if t.startswith(NOTE_PREFIX) else t


@F.pandas_udf(T.ArrayType(T.StringType()))
def normalize_tags(tags: pd.Series) -> pd.Series:
    """Normalize every entry of each array; NULL and empty entries are dropped."""

    def one(arr):
        if arr is None:
            return None
        out = []
        for raw in arr:
            t = normalize_tag(raw)
            if t is not None:
                out.append(t)
        return out

    return tags.map(one)
