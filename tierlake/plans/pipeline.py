"""Bronze, silver and gold jobs, and the registered queries built on them.

* Bronze: the current file of each month, conformed, partitioned by
  ``source_period``.  Each month is one dynamic-overwrite commit, then an
  entry in a load log, so a stopped load restarts where it stopped: months
  that are stored whole are skipped and any other month is replaced.
* Silver: bronze trips picked up in the analysed months, six columns,
  partitioned by ``year_month``.  A rebuild replaces the months it covers and
  empties a month that has no rows left.
* Gold: mean total amount per month and mean passengers per date and hour,
  each written whole beside the old table, whose name then leads to the new one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.timekeys import year_month
from tierlake.operators.metrics import mean_by_date_hour, mean_by_group
from tierlake.operators.quality import quarantine_reason
from tierlake.operators.refine import keep_months, ntz_literal
from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE, exact_mean_2dp_sql
from tierlake.plans.lake import Lake
from tierlake.sources.landing import PAUSE_SECONDS, Opener, land_files, open_source
from tierlake.sources.manifest import current_file_map, period_status
from tierlake.sources.trips import (
    ANALYSED_MONTHS,
    LOAD_FIRST,
    LOAD_LAST,
    bronze_of_files,
    read_layouts,
    read_manifest,
)

BRONZE = ("bronze", "trips")
SILVER = ("silver", "trips")
GOLD_MONTHLY = ("gold", "monthly_mean_amount")
GOLD_HOURLY = ("gold", "hourly_mean_passengers")
PARTITIONED = {BRONZE: True, SILVER: True, GOLD_MONTHLY: False, GOLD_HOURLY: False}

SILVER_COLUMNS = (
    "vendor_id", "passenger_count", "total_amount",
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "year_month",
)
HOURLY_MONTH = "2023-05"


def open_lake(spark: SparkSession, root: str, name: str = "tierlake") -> Lake:
    """Open an existing lake in a new application: complete what was stopped and register every layer table found."""
    lake = Lake(spark, root, name)
    lake.finish_rewrites()
    lake.register_all(PARTITIONED)
    lake.restore_release()
    return lake


@dataclass
class TripSource:
    """Where bronze reads from: the manifest and one DataFrame per stored layout.

    ``unavailable`` are periods whose current file could not be had this time.
    """

    manifest: DataFrame
    layouts: list[DataFrame]
    unavailable: frozenset[str] = field(default_factory=frozenset)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "TripSource":
        return cls(read_manifest(spark, data_dir), read_layouts(spark, data_dir))

    @classmethod
    def from_landing(cls, spark: SparkSession, manifest: DataFrame, landed: DataFrame) -> "TripSource":
        """Read back landed copies: one scan per landed file, each with its own schema.

        ``landed`` rows: period, file_id, landed_path and error (NULL unless the copy failed).
        The plan has one scan per loaded file, which is one per period.
        """
        copies = landed.collect()
        layouts = [
            spark.read.parquet(r.landed_path).withColumn("file_id", F.lit(r.file_id).cast("bigint"))
            for r in copies if r.landed_path is not None
        ]
        return cls(manifest, layouts, frozenset(r.period for r in copies if r.error is not None))

    def as_of(self, moment: dt.datetime, period: str | None = None) -> "TripSource":
        """The source as known at ``moment``: later publications, of ``period`` only if given, not yet seen."""
        seen = F.col("published_at") <= ntz_literal(moment)
        if period is not None:
            seen |= F.col("period") != period
        m = self.manifest.withColumn("published_at", F.when(seen, F.col("published_at")))
        return TripSource(m, self.layouts, self.unavailable)

    def file_row_counts(self, file_ids: Sequence[int]) -> DataFrame:
        """Rows per file among ``file_ids`` (reads only the ``file_id`` column)."""
        parts = [df.select("file_id").filter(F.col("file_id").isin(list(file_ids))) for df in self.layouts]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy("file_id").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- bronze


def bronze_counts(lake: Lake, periods: Sequence[str]) -> dict[str, int]:
    """Stored rows of the given source periods, whatever the load log says; reads no data columns."""
    if not lake.exists(*BRONZE):
        return {}
    rows = lake.read(*BRONZE).filter(F.col("source_period").isin(list(periods)))
    return {r.source_period: r["count"] for r in rows.groupBy("source_period").count().collect()}


def load_bronze(
    lake: Lake, source: TripSource, first: str = LOAD_FIRST, last: str = LOAD_LAST, resume: bool = True,
) -> DataFrame:
    """Load the current file of each period of ``first..last`` into bronze.

    Each period is one dynamic-overwrite commit that replaces its partition,
    then an entry in the load log.  With ``resume``, a period is skipped if
    its current file is logged and bronze holds as many rows of it as were
    logged, so a restart after a stop loads only what is not there.  A period
    without a current file that has rows keeps none in bronze, but one whose
    file is unavailable keeps what it has.

    Returns one row per period: period, file_id, status ('ok', 'empty',
    'missing' or 'unavailable') and rows_loaded (bronze rows of that period
    after the load).  Only other faults stop the load.
    """
    spark = lake.spark
    files = {f: p for f, p in current_file_map(source.manifest, first, last).items() if p not in source.unavailable}
    counts = source.file_row_counts(list(files)).collect() if files and source.layouts else []
    counts = spark.createDataFrame(counts, "file_id bigint, row_count bigint")
    status = sorted(period_status(spark, source.manifest, counts, first, last).collect(), key=lambda r: r.period)
    periods = [r.period for r in status]
    if lake.exists(*BRONZE):
        lake.register(*BRONZE, partitioned=True)
    stored = bronze_counts(lake, periods)
    done = lake.loads(*BRONZE) if resume else {}
    loaded = {}
    for r in status:
        if r.status != "ok" or done.get(r.period) == (r.file_id, r.row_count) and stored.get(r.period) == r.row_count:
            continue
        lake.write_partitions(bronze_of_files(source.layouts, {r.file_id: r.period}), *BRONZE, "source_period")
        lake.log_loads(*BRONZE, [(r.period, r.file_id, r.row_count)])
        loaded[r.file_id] = r.period
    if loaded:
        lake.register(*BRONZE, partitioned=True, written=bronze_of_files(source.layouts, loaded))
    gone = [r.period for r in status if r.status != "ok" and r.period not in source.unavailable and stored.get(r.period)]
    lake.clear_partitions(*BRONZE, "source_period", gone)
    stored = bronze_counts(lake, periods)
    report = [
        (r.period, r.file_id, "unavailable" if r.period in source.unavailable else r.status, int(stored.get(r.period, 0)))
        for r in status
    ]
    return spark.createDataFrame(
        report, "period string, file_id bigint, status string, rows_loaded bigint"
    ).orderBy("period")


def bronze_rows(lake: Lake) -> DataFrame:
    return lake.read(*BRONZE)


# ---------------------------------------------------------------- silver


def silver_rows_of(bronze: DataFrame, months: Sequence[str] = ANALYSED_MONTHS) -> DataFrame:
    """Bronze trips picked up in ``months``: six columns and the pickup-month key."""
    kept = keep_months(bronze, "tpep_pickup_datetime", "year_month", months)
    return kept.select(*SILVER_COLUMNS)


def refine_silver(
    lake: Lake, months: Sequence[str] = ANALYSED_MONTHS, rebuild: Sequence[str] | None = None
) -> list[str]:
    """Rebuild silver months from all of bronze; returns the rebuilt months.

    ``rebuild`` limits the rebuild to some of ``months``; the default is all.
    Months without rows are emptied rather than left with stale rows.
    """
    targets = sorted(set(rebuild if rebuild is not None else months) & set(months))
    if not targets:
        return []
    written = Observation()
    rows = silver_rows_of(bronze_rows(lake), targets).observe(written, F.collect_set("year_month").alias("months"))
    lake.write_partitions(rows, *SILVER, "year_month")
    present = set(written.get["months"] or ())
    if present:
        lake.register(*SILVER, partitioned=True, written=rows)
    lake.clear_partitions(*SILVER, "year_month", [m for m in targets if m not in present])
    return targets


def months_fed_by(lake: Lake, period: str, months: Sequence[str] = ANALYSED_MONTHS) -> set[str]:
    """Analysed pickup months that bronze rows of source ``period`` fall in."""
    if not lake.exists(*BRONZE):
        return set()
    b = bronze_rows(lake).filter(F.col("source_period") == period)
    fed = b.select(year_month("tpep_pickup_datetime").alias("m")).distinct().collect()
    return {r.m for r in fed if r.m in set(months)}


# ---------------------------------------------------------------- gold


def gold_candidates(lake: Lake, hourly_month: str = HOURLY_MONTH) -> dict[tuple[str, str], str]:
    """Compute both gold tables from silver, each into a folder that no reader sees yet."""
    silver = lake.read(*SILVER)
    return {
        GOLD_MONTHLY: lake.write_aside(mean_by_group(silver, "year_month", "total_amount", "avg_total_amount"), *GOLD_MONTHLY),
        GOLD_HOURLY: lake.write_aside(mean_by_date_hour(silver, month=hourly_month), *GOLD_HOURLY),
    }


def refresh_gold(lake: Lake, hourly_month: str = HOURLY_MONTH) -> None:
    """Replace both gold tables, computed from silver."""
    lake.release(gold_candidates(lake, hourly_month))


def serve_monthly(spark: SparkSession, lake: Lake) -> DataFrame:
    """The monthly question answered with SQL over the registered gold table."""
    return spark.sql(f"SELECT * FROM {lake.table_name(*GOLD_MONTHLY)} ORDER BY year_month")


def serve_hourly(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.sql(f"SELECT * FROM {lake.table_name(*GOLD_HOURLY)} ORDER BY date, hours")


def table_counts(lake: Lake) -> DataFrame:
    """The row count of every published table."""
    names = {"bronze": BRONZE, "silver": SILVER, "gold_monthly": GOLD_MONTHLY, "gold_hourly": GOLD_HOURLY}
    counts = [(name, lake.read(*table).count()) for name, table in names.items()]
    return lake.spark.createDataFrame(counts, "table_name string, row_count bigint")


def month_report(lake: Lake, loaded: DataFrame) -> DataFrame:
    """What a run left for each period that ``loaded`` reports: status, bronze and silver rows, and the gold mean."""
    silver = lake.read(*SILVER).groupBy(F.col("year_month").alias("period")).agg(F.count("*").alias("silver_rows"))
    gold = lake.read(*GOLD_MONTHLY).withColumnRenamed("year_month", "period")
    return loaded.join(silver, "period", "left").join(gold, "period", "left").select(
        "period", "status", F.col("rows_loaded").alias("bronze_rows"), F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"), "avg_total_amount")


def run_layers(lake: Lake, source: TripSource, first: str = LOAD_FIRST, last: str = LOAD_LAST) -> DataFrame:
    """Bronze, then silver, then gold; a failing layer raises and stops the run.  Returns the ``month_report``."""
    loaded = load_bronze(lake, source, first, last)
    refine_silver(lake)
    refresh_gold(lake)
    return month_report(lake, loaded)


def run_published(
    lake: Lake, manifest: DataFrame, first: str = LOAD_FIRST, last: str = LOAD_LAST,
    opener: Opener = open_source, pause: float = PAUSE_SECONDS,
) -> DataFrame:
    """The whole job: land the current files of a manifest, then run all layers from the landed copies.

    A month whose file can't be had whole keeps its landed copy and its bronze
    rows, and the returned ``month_report`` calls it 'unavailable'; all other
    months are refreshed.
    """
    _, landed = land_files(lake.spark, manifest, f"{lake.root}/landing", first, last, opener=opener, pause=pause)
    return run_layers(lake, TripSource.from_landing(lake.spark, manifest, landed), first, last)


def reload_period(lake: Lake, source: TripSource, period: str,
                  months: Sequence[str] = ANALYSED_MONTHS) -> list[str]:
    """Reload one period's current file into bronze and rebuild the silver months it feeds.

    The months fed before the reload are rebuilt too, so rows of a superseded
    file leave silver even where the new file has none.  They are recorded
    before bronze changes, so a reload that was stopped can be run again.
    """
    before = months_fed_by(lake, period, months) | lake.months_to_rebuild(period)
    lake.log_rebuild(period, sorted(before))
    load_bronze(lake, source, period, period)
    after = months_fed_by(lake, period, months)
    rebuilt = refine_silver(lake, months, sorted(before | after))
    lake.log_rebuild(period, [])
    return rebuilt


# ---------------------------------------------------------------- quality split


def split_quarantine(lake: Lake, bronze: DataFrame) -> tuple[str, str]:
    """Write clean bronze rows and quarantined rows (with their first broken rule).

    Each outcome is written by a scan of its own into a folder that is
    registered as its own table, so no task sorts its rows by outcome.
    """
    checked = bronze.withColumn("reason", quarantine_reason())
    spark = lake.spark
    lake.ensure_namespace("silver")
    names = []
    for outcome, rows in (("clean", checked.filter("reason is null")), ("quarantine", checked.filter("reason is not null"))):
        path = f"{lake.path('silver', 'checked')}/outcome={outcome}"
        rows.write.mode("overwrite").format(lake.fmt).save(path)
        name = lake.table_name("silver", f"trips_{outcome}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING {lake.fmt} LOCATION '{path}'")
        names.append(name)
    return names[0], names[1]


# ---------------------------------------------------------------- registered jobs


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load months 2023-01..2023-07 into bronze; returns the bronze table's rows."""
    lake = Lake.fresh(spark, "bronze_load")
    load_bronze(lake, TripSource.from_dir(spark, data_dir))
    return lake.read(*BRONZE)


BRONZE_LOAD_SQL = ANALYSED_TRIPS_CTE + "SELECT * FROM bronze"


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and refine it into silver; returns the silver table's rows."""
    lake = Lake.fresh(spark, "silver_refine")
    load_bronze(lake, TripSource.from_dir(spark, data_dir))
    refine_silver(lake)
    return lake.read(*SILVER).select(*SILVER_COLUMNS)


SILVER_REFINE_SQL = ANALYSED_TRIPS_CTE + """
SELECT vendor_id, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
       year_month
FROM analysed
"""


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold; returns the monthly gold table."""
    lake = Lake.fresh(spark, "gold_refresh")
    load_bronze(lake, TripSource.from_dir(spark, data_dir))
    refine_silver(lake)
    refresh_gold(lake)
    return lake.read(*GOLD_MONTHLY)


GOLD_REFRESH_SQL = ANALYSED_TRIPS_CTE + f"""
SELECT year_month, {exact_mean_2dp_sql('total_amount')} AS avg_total_amount
FROM analysed GROUP BY year_month
"""


def serve_gold_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, then answer the monthly question with SQL from a new session."""
    lake = Lake.fresh(spark, "serve_gold_sql")
    load_bronze(lake, TripSource.from_dir(spark, data_dir))
    refine_silver(lake)
    refresh_gold(lake)
    return serve_monthly(spark.newSession(), lake)


SERVE_GOLD_SQL_SQL = GOLD_REFRESH_SQL + " ORDER BY year_month"


END_TO_END_RUN_SQL = ANALYSED_TRIPS_CTE + """
SELECT 'bronze' AS table_name, (SELECT count(*) FROM bronze) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM analysed)
UNION ALL SELECT 'gold_monthly', (SELECT count(DISTINCT year_month) FROM analysed)
UNION ALL SELECT 'gold_hourly',
  (SELECT count(*) FROM (SELECT DISTINCT strftime(tpep_pickup_datetime, '%Y-%m-%d'),
                                         hour(tpep_pickup_datetime)
                         FROM analysed WHERE year_month = '2023-05'))
"""


def reload_republished_period(spark: SparkSession, data_dir: str, period: str = "2023-03") -> DataFrame:
    """Load as of before the period's republication, then reload the republished file.

    Returns silver per month after the reload: trips, passengers and amount.
    """
    source = TripSource.from_dir(spark, data_dir)
    pubs = (source.manifest.filter((F.col("period") == period) & F.col("published_at").isNotNull())
            .orderBy(F.desc("published_at")).select("published_at").collect())
    if len(pubs) < 2:
        raise ValueError(f"period {period} has no republication")
    before = pubs[0].published_at - dt.timedelta(microseconds=1)
    lake = Lake.fresh(spark, "reload_republished_period")
    load_bronze(lake, source.as_of(before, period))
    refine_silver(lake)
    reload_period(lake, source, period)
    silver = lake.read(*SILVER)
    return silver.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0.0)).alias("passengers"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("amount"),
    )


RELOAD_REPUBLISHED_PERIOD_SQL = ANALYSED_TRIPS_CTE + """
SELECT year_month, count(*) AS trips, coalesce(sum(passenger_count), 0) AS passengers,
       coalesce(sum(total_amount), 0) AS amount
FROM analysed GROUP BY year_month
"""


def backfill_bronze_range(
    spark: SparkSession, data_dir: str, first: str = "2022-11", last: str = "2023-09"
) -> DataFrame:
    """Load bronze for a month range; every month's status and loaded rows."""
    lake = Lake.fresh(spark, "backfill_bronze_range")
    report = load_bronze(lake, TripSource.from_dir(spark, data_dir), first, last)
    return report.select("period", "status", "rows_loaded")


BACKFILL_BRONZE_RANGE_SQL = """
WITH cur AS (
  SELECT file_id, period FROM (
    SELECT file_id, period,
           row_number() OVER (PARTITION BY period ORDER BY published_at DESC, file_id DESC) AS rn
    FROM source_files
    WHERE published_at IS NOT NULL AND byte_size IS DISTINCT FROM 0
      AND period BETWEEN '2022-11' AND '2023-09') WHERE rn = 1),
rows_per_file AS (SELECT file_id, count(*) AS n FROM
                  (SELECT file_id FROM taxi_trips UNION ALL SELECT file_id FROM taxi_trips_v2)
                  GROUP BY file_id),
periods AS (SELECT strftime(d, '%Y-%m') AS period
            FROM (SELECT unnest(generate_series(DATE '2022-11-01', DATE '2023-09-01',
                                                INTERVAL 1 MONTH)) AS d)),
empty_pub AS (SELECT DISTINCT s.period FROM source_files s LEFT JOIN rows_per_file r USING (file_id)
              WHERE s.published_at IS NOT NULL AND (s.byte_size = 0 OR r.n IS NULL))
SELECT p.period,
       CASE WHEN r.n > 0 THEN 'ok' WHEN e.period IS NOT NULL THEN 'empty' ELSE 'missing' END AS status,
       CASE WHEN r.n > 0 THEN r.n ELSE 0 END AS rows_loaded
FROM periods p LEFT JOIN cur c USING (period) LEFT JOIN rows_per_file r ON r.file_id = c.file_id
LEFT JOIN empty_pub e ON e.period = p.period
"""


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into clean and quarantined rows; returns the quarantine."""
    lake = Lake.fresh(spark, "quarantine_invalid_trips")
    load_bronze(lake, TripSource.from_dir(spark, data_dir))
    _, quarantine = split_quarantine(lake, lake.read(*BRONZE))
    return spark.table(quarantine).select(
        "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
        "trip_distance", "pu_location_id", "do_location_id", "payment_type", "total_amount",
        "source_period", "reason",
    )


QUARANTINE_INVALID_TRIPS_SQL = ANALYSED_TRIPS_CTE + """
, r AS (SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'pickup_null'
                       WHEN tpep_dropoff_datetime IS NULL
                            OR tpep_dropoff_datetime <= tpep_pickup_datetime
                         THEN 'dropoff_not_after_pickup'
                       WHEN total_amount < 0 THEN 'negative_total'
                       WHEN total_amount IS NULL THEN 'total_null' END AS reason
        FROM bronze)
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pu_location_id, do_location_id, payment_type, total_amount, source_period, reason
FROM r WHERE reason IS NOT NULL
"""
