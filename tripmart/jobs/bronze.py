"""Jobs over bronze and landing data: admission, conforming, partitions and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import profiling
from tripmart.sources import bronze, conform, landing
from tripmart.sources.inputs import Inputs, months_of
from tripmart.workspace import new_database, new_workspace


def admit_landing_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """One admission decision per distinct landing notification."""
    return landing.admit_notifications(Inputs(spark, folder).landing_events())


def admission_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Notifications and objects per arrival month and admission status."""
    return landing.admission_summary(Inputs(spark, folder).landing_events())


def reconcile_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months delivered but never loaded, and loaded months that no delivery explains."""
    inputs = Inputs(spark, folder)
    return landing.reconcile_deliveries(inputs.landing_events(), inputs.trip_records())


def all_null_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze data columns NULL in every row of a partition."""
    return profiling.all_null_columns(Inputs(spark, folder).trip_records())


def partition_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per bronze partition."""
    return profiling.partition_counts(Inputs(spark, folder).trip_records())


def bronze_preview_job(spark: SparkSession, folder: str, year: str = "2024", month: str = "01") -> DataFrame:
    """A ten-row look at one bronze partition, all 21 columns unchanged."""
    return profiling.preview(bronze.read_bronze(spark, Inputs(spark, folder).path("trip_records"), year, month), 10)


def stored_bronze(spark: SparkSession, folder: str, job: str) -> str:
    """Promote the delivered trip records into a partitioned bronze folder; return its path."""
    root = f"{new_workspace(spark, job)}/bronze/yellow_taxi"
    bronze.promote(Inputs(spark, folder).trip_records(), root)
    return root


def read_bronze_typed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze stored partitioned by year and month, scanned under its declared schema."""
    return bronze.read_bronze(spark, stored_bronze(spark, folder, "read_bronze"))


def require_bronze_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh pre-check over bronze stored from the trip records."""
    return bronze.require_partitions(spark, stored_bronze(spark, folder, "require_partitions"))


def register_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register months in a bronze catalog table; report what a query over it sees.

    All six months are stored, only 2024/01 and 2024/02 are registered at first;
    then one request registers 2024/02, 2024/03, 2024/03 again and 2024/04.
    """
    work = new_workspace(spark, "register_partitions")
    root = f"{work}/bronze/yellow_taxi"
    bronze.promote(Inputs(spark, folder).trip_records(), root)
    db = new_database(spark, "bronze", work)
    table = f"{db}.bronze_yellow_taxi"
    bronze.create_bronze_table(spark, table, root)
    bronze.register_partitions(spark, table, months_of("2024", 1, 2))
    bronze.register_partitions(spark, table, [("2024", "02"), ("2024", "03"), ("2024", "03"), ("2024", "04")])
    return profiling.partition_counts(bronze.read_bronze_table(spark, table))


def publish_staging_views_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Create views stg_yellow_trips and stg_taxi_zones in ``database``; count through them.

    The bronze trips and the zone lookup become catalog tables first; the views
    store no data and read whatever those tables hold when queried. Without a
    database name a new uniquely named one is created.
    """
    from tripmart.plans.tables import publish_view

    work = new_workspace(spark, "staging_views")
    root = f"{work}/bronze/yellow_taxi"
    bronze.promote(Inputs(spark, folder).trip_records(), root)
    if database is None:
        db = new_database(spark, "staging", work)
    else:
        db = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    table = f"{db}.bronze_yellow_taxi"
    bronze.create_bronze_table(spark, table, root)
    periods = bronze.read_bronze(spark, root).select("year", "month").distinct().collect()
    bronze.register_partitions(spark, table, [(r[0], r[1]) for r in periods])
    zones = f"{db}.taxi_zones"
    Inputs(spark, folder).taxi_zones().write.mode("overwrite").format("parquet").saveAsTable(zones)
    publish_view(spark, None, db, "stg_yellow_trips", stage_trips_sql(table))
    publish_view(spark, None, db, "stg_taxi_zones", stage_zones_sql(zones))
    counts = [
        (v, spark.sql(f"SELECT count(*) FROM {db}.{v}").first()[0])
        for v in ("stg_yellow_trips", "stg_taxi_zones")
    ]
    return spark.createDataFrame(counts, "view_name string, rows bigint")


def stage_trips_sql(table: str) -> str:
    """The staging rename as SQL text over a bronze table, for a catalog view."""
    from tripmart.schemas import STAGED_SOURCES

    cols = []
    for src, dst in STAGED_SOURCES:
        expr = f"CAST(`{src}` AS INT)" if dst in ("partition_year", "partition_month") else f"`{src}`"
        cols.append(f"{expr} AS `{dst}`")
    return f"SELECT {', '.join(cols)} FROM {table}"


def stage_zones_sql(table: str) -> str:
    return (
        f"SELECT locationid AS zone_id, borough, zone AS zone_name, service_zone FROM {table}"
    )


def non_integral_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Non-whole values in the integer-meant columns of the drifted landing file."""
    return conform.non_integral_counts(Inputs(spark, folder).drifted_trips())


def conform_drifted_month_job(spark: SparkSession, folder: str, year: str = "2024", month: str = "07") -> DataFrame:
    """The drifted July file conformed to bronze; whole-count rows written to bronze 2024/07.

    Rows with a non-whole count go to a quarantine table instead.
    """
    work = new_workspace(spark, "conform_drifted")
    good, bad = conform.conform(Inputs(spark, folder).drifted_trips(), year, month)
    root = f"{work}/bronze/yellow_taxi"
    bronze.promote(good, root)
    bad.write.mode("overwrite").parquet(f"{work}/quarantine/yellow_taxi")
    return bronze.read_bronze(spark, root, year, month)


def schema_drift(spark: SparkSession, files: dict) -> DataFrame:
    """Schema differences of landing files {file name: path} from bronze (footers only)."""
    rows = []
    for name, path in files.items():
        rows.extend(conform.schema_differences(name, spark.read.parquet(path).schema))
    return spark.createDataFrame(rows, conform.SCHEMA_DRIFT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

_DECODED_SQL = """
SELECT event_id, any_value(event_time) AS event_time, any_value(bucket) AS bucket,
       url_decode(replace(any_value(object_key), '+', ' ')) AS object_key, any_value(size_bytes) AS size_bytes
FROM landing_events GROUP BY event_id
"""

_KEY_RE = "^landing/yellow_tripdata_([0-9]{4})-([0-9]{2})\\.parquet$"

_DECIDED_SQL = f"""
SELECT *, CASE WHEN NOT coalesce(regexp_matches(object_key, '{_KEY_RE}'), false) THEN 'skip_invalid_key'
               WHEN size_bytes IS NULL THEN 'skip_head_object_failed'
               WHEN size_bytes <= 0 THEN 'skip_empty_object'
               ELSE 'admitted' END AS status
FROM ({_DECODED_SQL}) d
"""

ADMIT_LANDING_KEYS_SQL = f"""
SELECT event_id, object_key, status,
       CASE WHEN status = 'admitted' THEN regexp_extract(object_key, '{_KEY_RE}', 1) END AS year,
       CASE WHEN status = 'admitted' THEN regexp_extract(object_key, '{_KEY_RE}', 2) END AS month,
       CASE WHEN status = 'admitted' THEN 'bronze/yellow_taxi/year=' || regexp_extract(object_key, '{_KEY_RE}', 1)
            || '/month=' || regexp_extract(object_key, '{_KEY_RE}', 2) || '/'
            || regexp_extract(object_key, '[^/]*$') END AS dest_key
FROM ({_DECIDED_SQL}) x
"""

ADMISSION_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', event_time) AS DATE) AS arrival_month, status,
       count(DISTINCT event_id) AS events, count(DISTINCT (bucket, object_key)) AS objects
FROM ({_DECIDED_SQL}) x GROUP BY 1, 2
"""

RECONCILE_DELIVERIES_SQL = f"""
WITH d AS (
  SELECT regexp_extract(object_key, '{_KEY_RE}', 1) AS year, regexp_extract(object_key, '{_KEY_RE}', 2) AS month,
         count(DISTINCT event_id) AS deliveries, max(event_time) AS last_delivered_at
  FROM ({_DECIDED_SQL}) x WHERE status = 'admitted' GROUP BY 1, 2),
b AS (SELECT year, month, count(*) AS bronze_rows FROM trip_records GROUP BY 1, 2)
SELECT year, month, coalesce(deliveries, 0) AS deliveries, last_delivered_at, coalesce(bronze_rows, 0) AS bronze_rows,
       CASE WHEN bronze_rows IS NULL THEN 'not_loaded' WHEN deliveries IS NULL THEN 'not_announced'
            ELSE 'loaded' END AS status
FROM d FULL JOIN b USING (year, month)
"""

_DATA_COLUMNS = [
    "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
]

ALL_NULL_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT year, month, '{c}' AS column_name FROM trip_records GROUP BY year, month HAVING count({c}) = 0"
    for c in _DATA_COLUMNS
)

PARTITION_ROW_COUNTS_SQL = "SELECT year, month, count(*) AS rows FROM trip_records GROUP BY year, month"

READ_BRONZE_TYPED_SQL = f"SELECT {', '.join(_DATA_COLUMNS)}, year, month FROM trip_records"

REQUIRE_BRONZE_PARTITIONS_SQL = """
SELECT count(*) AS partitions, count(*) > 0 AS passed FROM (SELECT DISTINCT year, month FROM trip_records) p
"""

REGISTER_PARTITIONS_SQL = """
SELECT year, month, count(*) AS rows FROM trip_records
WHERE year = '2024' AND month IN ('01', '02', '03', '04') GROUP BY year, month
"""

PUBLISH_STAGING_VIEWS_SQL = """
SELECT 'stg_yellow_trips' AS view_name, count(*) AS rows FROM trip_records
UNION ALL SELECT 'stg_taxi_zones', count(*) FROM taxi_zones
"""

_NON_WHOLE = "({c} IS NOT NULL AND (isnan({c}) OR isinf({c}) OR {c} <> floor({c})))"

NON_INTEGRAL_COUNTS_SQL = f"""
SELECT 'VendorID' AS column_name, 'int' AS bronze_type, count(VendorID) AS non_null, 0 AS non_integral FROM drifted_trips
UNION ALL SELECT 'passenger_count', 'bigint', count(passenger_count),
  count(*) FILTER (WHERE {_NON_WHOLE.format(c="passenger_count")}) FROM drifted_trips
UNION ALL SELECT 'RatecodeID', 'bigint', count(RatecodeID),
  count(*) FILTER (WHERE {_NON_WHOLE.format(c="RatecodeID")}) FROM drifted_trips
UNION ALL SELECT 'PULocationID', 'int', count(PULocationID), 0 FROM drifted_trips
UNION ALL SELECT 'DOLocationID', 'int', count(DOLocationID), 0 FROM drifted_trips
UNION ALL SELECT 'payment_type', 'bigint', count(payment_type), 0 FROM drifted_trips
"""

CONFORM_DRIFTED_MONTH_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, CAST(RatecodeID AS BIGINT) AS ratecodeid,
       store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS pulocationid, CAST(DOLocationID AS INTEGER) AS dolocationid,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee AS airport_fee, '2024' AS year, '07' AS month
FROM drifted_trips
WHERE NOT {_NON_WHOLE.format(c="passenger_count")} AND NOT {_NON_WHOLE.format(c="RatecodeID")}
"""
