"""DuckDB SQL fragments shared by the SQL statements of the reports.

They state, independently of the Spark code, which rows are bronze and which
are the analysed trips, so each report's SQL can say what it returns.
"""

from __future__ import annotations

# Current file per period 2023-01..2023-07, then the conformed union of both
# layouts restricted to those files, then the trips picked up January to May.
ANALYSED_TRIPS_CTE = """
WITH current_files AS (
  SELECT file_id, period FROM (
    SELECT file_id, period,
           row_number() OVER (PARTITION BY period ORDER BY published_at DESC, file_id DESC) AS rn
    FROM source_files
    WHERE published_at IS NOT NULL AND byte_size IS DISTINCT FROM 0
      AND period BETWEEN '2023-01' AND '2023-07')
  WHERE rn = 1
),
bronze AS (
  SELECT CAST(t.VendorID AS BIGINT) AS vendor_id,
         t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
         CAST(t.passenger_count AS DOUBLE) AS passenger_count,
         t.trip_distance,
         CAST(t.RatecodeID AS DOUBLE) AS ratecode_id,
         t.store_and_fwd_flag,
         CAST(t.PULocationID AS BIGINT) AS pu_location_id,
         CAST(t.DOLocationID AS BIGINT) AS do_location_id,
         CAST(t.payment_type AS BIGINT) AS payment_type,
         t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
         t.improvement_surcharge, t.total_amount, t.congestion_surcharge,
         t.Airport_fee AS airport_fee,
         CAST(NULL AS VARCHAR[]) AS tags,
         c.period AS source_period
  FROM taxi_trips t JOIN current_files c ON t.file_id = c.file_id
  UNION ALL
  SELECT CAST(t.VendorID AS BIGINT), t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
         CAST(t.passenger_count AS DOUBLE), t.trip_distance, CAST(t.RatecodeID AS DOUBLE),
         t.store_and_fwd_flag, CAST(t.PULocationID AS BIGINT), CAST(t.DOLocationID AS BIGINT),
         CAST(t.payment_type AS BIGINT), t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
         t.tolls_amount, t.improvement_surcharge, t.total_amount, CAST(NULL AS DOUBLE),
         t.airport_fee, t.tags, c.period
  FROM taxi_trips_v2 t JOIN current_files c ON t.file_id = c.file_id
),
analysed AS (
  SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month FROM bronze
  WHERE strftime(tpep_pickup_datetime, '%Y-%m')
        IN ('2023-01', '2023-02', '2023-03', '2023-04', '2023-05')
)
"""

# Every stored row of both layouts, conformed, with file_id kept.
ALL_TRIP_ROWS_CTE = """
WITH all_rows AS (
  SELECT t.file_id, CAST(t.VendorID AS BIGINT) AS vendor_id,
         t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
         CAST(t.passenger_count AS DOUBLE) AS passenger_count, t.trip_distance,
         CAST(t.RatecodeID AS DOUBLE) AS ratecode_id, t.store_and_fwd_flag,
         CAST(t.PULocationID AS BIGINT) AS pu_location_id,
         CAST(t.DOLocationID AS BIGINT) AS do_location_id,
         CAST(t.payment_type AS BIGINT) AS payment_type,
         t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
         t.improvement_surcharge, t.total_amount, t.congestion_surcharge,
         t.Airport_fee AS airport_fee
  FROM taxi_trips t
  UNION ALL
  SELECT t.file_id, CAST(t.VendorID AS BIGINT), t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
         CAST(t.passenger_count AS DOUBLE), t.trip_distance, CAST(t.RatecodeID AS DOUBLE),
         t.store_and_fwd_flag, CAST(t.PULocationID AS BIGINT), CAST(t.DOLocationID AS BIGINT),
         CAST(t.payment_type AS BIGINT), t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
         t.tolls_amount, t.improvement_surcharge, t.total_amount, CAST(NULL AS DOUBLE),
         t.airport_fee
  FROM taxi_trips_v2 t
)
"""


def exact_mean_2dp_sql(v: str) -> str:
    """DuckDB: mean of two-decimal amounts rounded half away from zero, in integer cents."""
    cents = f"sum(CAST(CAST({v} AS DECIMAL(18,2)) * 100 AS BIGINT))"
    n = f"count({v})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({cents}) * "
        f"((2 * abs({cents}) + {n}) // (2 * {n})) AS DOUBLE) / 100 END"
    )


def round_half_away_sql(expr: str) -> str:
    """DuckDB: round a double to 2 places, halves away from zero, as Spark's ``round``."""
    return f"round({expr}, 2)"


DURATION_MINUTES_SQL = (
    "(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0)"
)
