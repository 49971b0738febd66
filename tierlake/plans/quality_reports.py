"""Data-quality reports over the delivered files and the bronze rows.

These read every stored row of both layouts (superseded files included)
unless they say otherwise, and aggregate per file with map-side partial
aggregation, so a large or hot file costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.text import normalize_tags
from tierlake.functions.timekeys import duration_minutes, year_month
from tierlake.operators.conform import BRONZE_TYPES, TRIP_RENAMES, resolve_names
from tierlake.operators.joins import bounded_broadcast
from tierlake.operators.quality import (
    parts_sum,
    total_mismatch,
    unpivot_counts,
    validation_rules,
)
from tierlake.operators.refine import derive_month
from tierlake.plans.common_sql import (
    ALL_TRIP_ROWS_CTE,
    ANALYSED_TRIPS_CTE,
    DURATION_MINUTES_SQL,
)
from tierlake.plans.lake import shared_dir
from tierlake.sources.trips import (
    ANALYSED_MONTHS,
    TRIP_LAYOUTS,
    all_trip_rows,
    analysed_trips,
    current_bronze,
    read_manifest,
    read_table,
)

_PARTS_SQL = (
    "coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)"
    " + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)"
    " + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)"
    " + coalesce(airport_fee, 0)"
)


# ---------------------------------------------------------------- per-file rules


def validate_trip_rows_of(rows: DataFrame) -> DataFrame:
    rules = validation_rules(rows.columns)
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(cond).alias(f"r_{name}") for name, cond in rules],
    )
    return unpivot_counts(
        per_file, ["file_id", "row_count"], [(n, f"r_{n}") for n, _ in rules], "rule", "failing_rows"
    ).select("file_id", "rule", "row_count", "failing_rows")


def validate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and rule, how many rows break the rule (zero counts kept)."""
    return validate_trip_rows_of(all_trip_rows(spark, data_dir))


VALIDATE_TRIP_ROWS_SQL = ALL_TRIP_ROWS_CTE + f"""
, f AS (
  SELECT file_id, count(*) AS row_count,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS pickup_null,
    count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_not_after_pickup,
    count(*) FILTER (WHERE total_amount < 0) AS negative_total,
    count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
    count(*) FILTER (WHERE passenger_count IS NULL OR passenger_count = 0)
      AS passengers_missing_or_zero,
    count(*) FILTER (WHERE total_amount IS NOT NULL
                     AND abs(total_amount - ({_PARTS_SQL})) > 0.005) AS total_mismatch
  FROM all_rows GROUP BY file_id)
SELECT file_id, rule, row_count, failing_rows FROM f
UNPIVOT (failing_rows FOR rule IN (pickup_null, dropoff_not_after_pickup, negative_total,
                                   zero_distance, passengers_missing_or_zero, total_mismatch))
"""


def fare_component_mismatch_of(rows: DataFrame) -> DataFrame:
    diff = F.abs(F.col("total_amount") - parts_sum(rows.columns))
    bad = total_mismatch(rows.columns)
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(bad).alias("mismatched_rows"),
        F.round(F.coalesce(F.sum(F.when(bad, diff)), F.lit(0.0)), 2).alias("abs_diff_sum"),
    )


def fare_component_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, trips whose total disagrees with the sum of its parts, and by how much."""
    return fare_component_mismatch_of(all_trip_rows(spark, data_dir))


FARE_COMPONENT_MISMATCH_SQL = ALL_TRIP_ROWS_CTE + f"""
, d AS (SELECT file_id, total_amount, abs(total_amount - ({_PARTS_SQL})) AS diff FROM all_rows)
SELECT file_id, count(*) AS row_count,
       count(*) FILTER (WHERE total_amount IS NOT NULL AND diff > 0.005) AS mismatched_rows,
       round(coalesce(sum(diff) FILTER (WHERE total_amount IS NOT NULL AND diff > 0.005), 0), 2)
         AS abs_diff_sum
FROM d GROUP BY file_id
"""


def late_arrival_matrix_of(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    per = rows.select("file_id", year_month("tpep_pickup_datetime").alias("pickup_month")).groupBy(
        "file_id", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))
    files = bounded_broadcast(manifest.select("file_id", F.col("period").alias("file_period")))
    out = per.join(files, "file_id", "left")

    def month_index(c):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    lag = (month_index(F.col("file_period")) - month_index(F.col("pickup_month"))).cast("int")
    return out.select("file_id", "file_period", "pickup_month", "trips", lag.alias("lag_months"))


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, trips in each pickup month, with the lag in months."""
    rows = all_trip_rows(spark, data_dir, ["file_id", "tpep_pickup_datetime"])
    return late_arrival_matrix_of(rows, read_manifest(spark, data_dir))


LATE_ARRIVAL_MATRIX_SQL = ALL_TRIP_ROWS_CTE + """
, p AS (SELECT file_id, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips
        FROM all_rows GROUP BY 1, 2)
SELECT p.file_id, s.period AS file_period, p.pickup_month, p.trips,
       CAST((CAST(substr(s.period, 1, 4) AS INTEGER) * 12 + CAST(substr(s.period, 6, 2) AS INTEGER))
          - (CAST(substr(p.pickup_month, 1, 4) AS INTEGER) * 12
             + CAST(substr(p.pickup_month, 6, 2) AS INTEGER)) AS INTEGER) AS lag_months
FROM p LEFT JOIN source_files s ON s.file_id = p.file_id
"""


def duplicate_trip_report_of(layouts: list[DataFrame]) -> DataFrame:
    per_row = None
    for df in layouts:
        # Group on every stored column (file_id included): copies are equal rows of one file.
        counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
            F.count(F.lit(1)).alias("copies")).select("file_id", "copies")
        per_row = counted if per_row is None else per_row.unionByName(counted)
    return per_row.groupBy("file_id").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.max("copies").alias("max_copies"),
    )


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows within each file, counted but not removed."""
    return duplicate_trip_report_of([read_table(spark, data_dir, t) for t in TRIP_LAYOUTS])


_V1_COLUMNS_SQL = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,"
    " RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,"
    " extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,"
    " congestion_surcharge, Airport_fee, file_id"
)
_V2_COLUMNS_SQL = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,"
    " RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,"
    " extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,"
    " airport_fee, tags, file_id"
)

DUPLICATE_TRIP_REPORT_SQL = f"""
WITH c AS (SELECT file_id, count(*) AS copies FROM taxi_trips GROUP BY {_V1_COLUMNS_SQL}
           UNION ALL
           SELECT file_id, count(*) AS copies FROM taxi_trips_v2 GROUP BY {_V2_COLUMNS_SQL})
SELECT file_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows, max(copies) AS max_copies
FROM c GROUP BY file_id
"""


# ---------------------------------------------------------------- schemas


def schema_drift_of(tables: dict[str, T.StructType]) -> list[tuple]:
    """How each layout's stored columns map onto the bronze contract (metadata only)."""
    rows = []
    for table, schema in tables.items():
        fields = [f for f in schema.fields if f.name != "file_id"]
        names = resolve_names([f.name for f in fields], TRIP_RENAMES)
        by_target = {names[f.name].lower(): f for f in fields}
        for col, target in BRONZE_TYPES.items():
            f = by_target.get(col.lower())
            if f is None:
                rows.append((table, col, None, None, target.simpleString(), "absent"))
                continue
            renamed = f.name != col
            cast = f.dataType != target
            action = ("rename_cast" if renamed and cast else "rename" if renamed
                      else "cast" if cast else "keep")
            rows.append((table, col, f.name, f.dataType.simpleString(), target.simpleString(), action))
    return rows


SCHEMA_DRIFT_COLUMNS = (
    "table_name string, column_name string, source_name string, source_type string, "
    "target_type string, action string"
)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layout and bronze column: source name and type, target type, and the action taken."""
    schemas = {t: read_table(spark, data_dir, t).schema for t in TRIP_LAYOUTS}
    return spark.createDataFrame(schema_drift_of(schemas), SCHEMA_DRIFT_COLUMNS)


def column_profile_of(table_name: str, df: DataFrame) -> DataFrame:
    """Row count, NULL count and exact distinct count of each column (arrays excluded).

    NULL counts come from one plain aggregate.  For distinct counts, columns
    of one type are stacked as narrow (column, value) pairs, the pairs are
    deduplicated (partial aggregation per task first) and counted per column.
    Values keep their type, so doubles compare numerically (Spark normalizes
    -0.0 and NaN in grouping keys) and timestamps to the microsecond.
    """
    fields = [f for f in df.schema.fields if f.name.lower() != "tags"
              and not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    names = [f.name for f in fields]
    counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                    *[F.count(F.col(f"`{n}`")).alias(f"c{i}") for i, n in enumerate(names)]).first()
    by_type: dict[str, list[tuple[int, str]]] = {}
    for i, f in enumerate(fields):
        by_type.setdefault(f.dataType.simpleString(), []).append((i, f.name))
    distinct = None
    for cols in by_type.values():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.col(f"`{n}`").alias("v")) for i, n in cols
        ]))
        part = (df.select(pairs.alias("p")).select("p.i", "p.v").filter(F.col("v").isNotNull())
                .distinct().groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count")))
        distinct = part if distinct is None else distinct.unionByName(part)
    spark = df.sparkSession
    stats = spark.createDataFrame(
        [(i, n, counts["row_count"], counts["row_count"] - counts[f"c{i}"]) for i, n in enumerate(names)],
        "i int, column_name string, row_count bigint, null_count bigint")
    return stats.join(distinct, "i", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, NULL count and exact distinct count of every stored column of both layouts."""
    out = None
    for t in TRIP_LAYOUTS:
        p = column_profile_of(t, read_table(spark, data_dir, t))
        out = p if out is None else out.unionByName(p)
    return out


def _profile_sql(table: str, columns: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f'count(*) - count("{c}") AS null_count, count(DISTINCT "{c}") AS distinct_count FROM {table}'
        for c in (x.strip() for x in columns.split(","))
        if c != "tags"
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = (
    _profile_sql("taxi_trips", _V1_COLUMNS_SQL) + "\nUNION ALL\n" + _profile_sql("taxi_trips_v2", _V2_COLUMNS_SQL)
)


# ---------------------------------------------------------------- republication


def republished_pair(manifest: DataFrame, period: str) -> tuple[int, int]:
    """(old, new) file ids of a period published twice: earliest and latest publication."""
    files = (manifest.filter((F.col("period") == period) & F.col("published_at").isNotNull())
             .orderBy("published_at", "file_id").select("file_id").collect())
    if len(files) < 2:
        raise ValueError(f"period {period} was published {len(files)} time(s), not twice")
    return int(files[0].file_id), int(files[-1].file_id)


def republished_file_diff_of(rows: DataFrame, old_id: int, new_id: int) -> DataFrame:
    cols = [c for c in rows.columns if c != "file_id"]
    pair = rows.filter(F.col("file_id").isin(old_id, new_id))
    counted = pair.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.count_if(F.col("file_id") == old_id).alias("n_old"),
        F.count_if(F.col("file_id") == new_id).alias("n_new"),
    ).filter(F.col("n_old") != F.col("n_new"))
    change = F.when(F.col("n_old") > F.col("n_new"), "removed").otherwise("added")
    return counted.select(change.alias("change"), *cols,
                          F.abs(F.col("n_old") - F.col("n_new")).alias("copies"))


def republished_file_diff(spark: SparkSession, data_dir: str, period: str = "2023-03") -> DataFrame:
    """Rows a republished month removed and added, compared as multisets."""
    old_id, new_id = republished_pair(read_manifest(spark, data_dir), period)
    return republished_file_diff_of(read_table(spark, data_dir, "taxi_trips"), old_id, new_id)


REPUBLISHED_FILE_DIFF_SQL = """
WITH f AS (SELECT file_id, row_number() OVER (ORDER BY published_at, file_id) AS rn,
                  count(*) OVER () AS n
           FROM source_files WHERE period = '2023-03' AND published_at IS NOT NULL),
o AS (SELECT file_id FROM f WHERE rn = 1), nw AS (SELECT file_id FROM f WHERE rn = n),
c AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
             RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
             extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
             congestion_surcharge, Airport_fee,
             count(*) FILTER (WHERE file_id = (SELECT file_id FROM o)) AS n_old,
             count(*) FILTER (WHERE file_id = (SELECT file_id FROM nw)) AS n_new
      FROM taxi_trips
      WHERE file_id IN (SELECT file_id FROM o UNION ALL SELECT file_id FROM nw)
      GROUP BY ALL)
SELECT CASE WHEN n_old > n_new THEN 'removed' ELSE 'added' END AS change,
       VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee, abs(n_old - n_new) AS copies
FROM c WHERE n_old <> n_new
"""


# ---------------------------------------------------------------- bronze checks


def layer_reconciliation_of(bronze: DataFrame, months=ANALYSED_MONTHS) -> DataFrame:
    pickup = F.col("tpep_pickup_datetime")
    kept = year_month(pickup).isin(list(months))
    keyed = bronze.select("source_period", pickup.isNull().alias("null_pickup"),
                          F.coalesce(kept, F.lit(False)).alias("kept"))
    return keyed.groupBy("source_period").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if("kept").alias("silver_rows"),
        F.count_if("null_pickup").alias("null_pickup"),
        F.count_if(~F.col("null_pickup") & ~F.col("kept")).alias("outside_range"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source month, bronze rows kept in silver or dropped, with the reason."""
    return layer_reconciliation_of(current_bronze(spark, data_dir))


LAYER_RECONCILIATION_SQL = ANALYSED_TRIPS_CTE + """
SELECT source_period, count(*) AS bronze_rows,
       count(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m')
                        IN ('2023-01', '2023-02', '2023-03', '2023-04', '2023-05')) AS silver_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                        AND strftime(tpep_pickup_datetime, '%Y-%m')
                        NOT IN ('2023-01', '2023-02', '2023-03', '2023-04', '2023-05'))
         AS outside_range
FROM bronze GROUP BY source_period
"""


def derive_trip_measures_of(bronze: DataFrame) -> DataFrame:
    d = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    speed = F.when((F.col("d") > 0) & F.col("trip_distance").isNotNull(),
                   F.col("trip_distance") / (F.col("d") / 60.0))
    share = F.when((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull(),
                   F.col("tip_amount") / F.col("fare_amount"))
    base = bronze.select(
        "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id",
        "trip_distance", "fare_amount", "tip_amount", "source_period", d.alias("d"))
    return base.select(
        *[c for c in base.columns if c != "d"],
        F.col("d").alias("duration_minutes"), speed.alias("speed_mph"), share.alias("tip_share"))


def derive_trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with per-trip duration, speed and tip share."""
    return derive_trip_measures_of(current_bronze(spark, data_dir))


DERIVE_TRIP_MEASURES_SQL = ANALYSED_TRIPS_CTE + f"""
, d AS (SELECT *, {DURATION_MINUTES_SQL} AS dm FROM bronze)
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, trip_distance,
       fare_amount, tip_amount, source_period, dm AS duration_minutes,
       CASE WHEN dm > 0 AND trip_distance IS NOT NULL THEN trip_distance / (dm / 60.0) END
         AS speed_mph,
       CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL THEN tip_amount / fare_amount END
         AS tip_share
FROM d
"""


def scan_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older layout exactly as stored, plus the pickup-month key."""
    return derive_month(read_table(spark, data_dir, "taxi_trips"), "tpep_pickup_datetime", "year_month")


SCAN_WITH_MONTH_SQL = """
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month FROM taxi_trips
"""


# ---------------------------------------------------------------- tags


def tag_frequency_of(layout: DataFrame) -> DataFrame:
    tagged = layout.filter(F.size("tags") > 0).select(normalize_tags("tags").alias("n"))
    distinct = F.array_distinct("n")
    per_row = F.transform(distinct, lambda t: F.struct(
        t.alias("tag"), F.size(F.filter("n", lambda x: x == t)).alias("occ")))
    exploded = tagged.select(F.explode(per_row).alias("e")).select("e.tag", "e.occ")
    return exploded.groupBy("tag").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("occ").cast("bigint").alias("occurrences"))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch tags of newer-layout trips after normalizing spelling: rows and occurrences."""
    return tag_frequency_of(read_table(spark, data_dir, "taxi_trips_v2"))


TAG_FREQUENCY_SQL = r"""
WITH e AS (SELECT row_number() OVER () AS rid, tags FROM taxi_trips_v2 WHERE len(tags) > 0),
u AS (SELECT rid, lower(regexp_replace(nfc_normalize(t), '^\s+|\s+$', '', 'g')) AS t
      FROM (SELECT rid, unnest(tags) AS t FROM e)),
n AS (SELECT rid, CASE WHEN starts_with(t, 'note:') THEN 'note:' ELSE t END AS tag
      FROM u WHERE t IS NOT NULL AND t <> '')
SELECT tag, count(DISTINCT rid) AS trips, count(*) AS occurrences FROM n GROUP BY tag
"""


# ---------------------------------------------------------------- speed outliers


def trip_speed_outliers_of(trips: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Trips whose speed is at least ``threshold`` standard deviations from their zone-hour norm.

    Speed is distance over positive duration; the norm (mean and population
    standard deviation per pickup zone and hour of day) is an aggregate
    bounded by zones x 24, joined back through a size-checked broadcast.
    Trips without a pickup zone or a speed are not scored.
    """
    d = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    rows = trips.filter(F.col("pu_location_id").isNotNull()).select(
        "year_month", "pu_location_id", F.hour("tpep_pickup_datetime").alias("hour"),
        "tpep_pickup_datetime", "trip_distance", d.alias("duration_minutes"),
    ).withColumn("speed_mph", F.when(
        (F.col("duration_minutes") > 0) & F.col("trip_distance").isNotNull(),
        F.col("trip_distance") / (F.col("duration_minutes") / 60.0)))
    scored = rows.filter(F.col("speed_mph").isNotNull())
    norm = scored.groupBy("pu_location_id", "hour").agg(
        F.avg("speed_mph").alias("zone_hour_mean"), F.stddev_pop("speed_mph").alias("zone_hour_std"))
    # Stored, so that checking its size doesn't compute it twice.
    shared_dir(trips.sparkSession)
    joined = scored.join(bounded_broadcast(norm.checkpoint()), ["pu_location_id", "hour"])
    z = (F.col("speed_mph") - F.col("zone_hour_mean")) / F.col("zone_hour_std")
    return joined.filter(F.col("zone_hour_std") > 0).withColumn("z", z).filter(F.abs("z") >= threshold).select(
        "year_month", "pu_location_id", "hour", "tpep_pickup_datetime", "trip_distance",
        "duration_minutes", "speed_mph", "zone_hour_mean", "zone_hour_std", "z")


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed trips with implausible speeds for their pickup zone and hour."""
    return trip_speed_outliers_of(analysed_trips(spark, data_dir))


TRIP_SPEED_OUTLIERS_SQL = ANALYSED_TRIPS_CTE + f"""
, r AS (SELECT year_month, pu_location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
               tpep_pickup_datetime, trip_distance, {DURATION_MINUTES_SQL} AS duration_minutes
        FROM analysed WHERE pu_location_id IS NOT NULL),
s AS (SELECT *, CASE WHEN duration_minutes > 0 AND trip_distance IS NOT NULL
                     THEN trip_distance / (duration_minutes / 60.0) END AS speed_mph FROM r),
k AS (SELECT * FROM s WHERE speed_mph IS NOT NULL),
n AS (SELECT pu_location_id, hour, avg(speed_mph) AS zone_hour_mean,
             stddev_pop(speed_mph) AS zone_hour_std FROM k GROUP BY 1, 2),
j AS (SELECT k.*, n.zone_hour_mean, n.zone_hour_std,
             (k.speed_mph - n.zone_hour_mean) / n.zone_hour_std AS z
      FROM k JOIN n USING (pu_location_id, hour) WHERE n.zone_hour_std > 0)
SELECT year_month, pu_location_id, hour, tpep_pickup_datetime, trip_distance, duration_minutes,
       speed_mph, zone_hour_mean, zone_hour_std, z
FROM j WHERE abs(z) >= 3
"""
