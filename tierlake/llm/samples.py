"""Bounded training samples, chosen without gathering a class in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def first_by_hash(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """The rows of each label whose ``key`` has one of the ``most`` smallest hashes; a repeated key counts once.

    Hashes are ranked within parts of a class and then across them.  The rows
    themselves stay where they are: each is compared with its class's last hash.
    """
    place = F.xxhash64(key)
    firsts = rows.select(label, place.alias("place")).distinct()
    for group in ([label, F.pmod(F.col("place"), F.lit(PARTS))], [label]):
        order = Window.partitionBy(*group).orderBy("place")
        firsts = firsts.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most).drop("n")
    last = F.broadcast(firsts.groupBy(label).agg(F.max("place").alias("last_place")))  # one row a class
    return rows.join(last, label).filter(place <= F.col("last_place")).drop("last_place").dropDuplicates([label, key])
