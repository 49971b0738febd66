"""Numbered trips against SQL, and the share of a clustered table that a question reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql, duck_for
from tierlake.plans import layout


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_numbers_follow_the_order(spark, sf_dir, folder):
    data = sf_dir.replace("sf0.01", folder)
    compare_with_sql(layout.number_trips(spark, data), duck_for(data), layout.NUMBER_TRIPS_SQL)


def test_equal_rows_are_spread(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 4 == 0, F.lit(float("nan"))).when(F.col("id") % 4 == 1, F.lit(1.0)).alias("x"))
    found = layout.number_rows(rows.repartition(6), ["x"], "n").groupBy("x").agg(F.min("n"), F.max("n"), F.count_distinct("n")).collect()
    assert {str(r[0]): tuple(r[1:]) for r in found} == {"1.0": (1, 5000, 5000), "nan": (5001, 10_000, 5000), "None": (10_001, 20_000, 10_000)}
