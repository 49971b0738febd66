"""Tag normalization and the tag frequency report on made-up rows."""

from __future__ import annotations

import unicodedata

from tierlake.functions.text import normalize_tag
from tierlake.plans.quality_reports import tag_frequency_of


def test_normalize_tag():
    decomposed = unicodedata.normalize("NFD", "Café")
    assert normalize_tag(f"  {decomposed}\t") == "café"
    assert normalize_tag(" SHARED ") == "shared"
    assert normalize_tag("note:Driver said hi") == "note:"
    assert normalize_tag("   ") is None
    assert normalize_tag(None) is None


def test_tag_frequency(spark):
    # Made-up dispatch tags.
    rows = [
        (["shared", " SHARED", "note: a", "Note: b"],),
        (["shared"],),
        ([],),
        (None,),
        (["", None, unicodedata.normalize("NFD", "café")],),
        (["café"],),
    ]
    df = spark.createDataFrame(rows, "tags array<string>")
    got = {r.tag: (r.trips, r.occurrences) for r in tag_frequency_of(df).collect()}
    assert got == {"shared": (2, 3), "note:": (1, 2), "café": (2, 2)}


def test_column_profile_numeric_semantics(spark):
    from tierlake.plans.quality_reports import column_profile_of

    # Made-up values: -0.0 equals 0.0, NaNs are one value, strings keep case and blanks.
    rows = [(0.0, "a", 1), (-0.0, "A", 1), (float("nan"), "a ", None), (float("nan"), None, 2), (None, "a", 2)]
    df = spark.createDataFrame(rows, "x double, s string, k bigint")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in column_profile_of("t", df).collect()}
    assert got == {"x": (5, 1, 2), "s": (5, 1, 3), "k": (5, 1, 2)}
