"""Jobs that run the warehouse refresh end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.refresh import FACT, Warehouse, refresh, written_tables
from tripmart.sources.inputs import Inputs
from tripmart.workspace import new_workspace


def lookups(inputs: Inputs) -> dict:
    return {
        "taxi_zones": inputs.taxi_zones(),
        "vendor_codes": inputs.vendor_codes(),
        "payment_codes": inputs.payment_codes(),
        "rate_codes": inputs.rate_codes(),
    }


def refresh_warehouse_job(
    spark: SparkSession, folder: str, location: str | None = None, database: str | None = None
) -> DataFrame:
    """One refresh from the delivered bronze trips and lookups into a warehouse.

    With ``location`` the warehouse lasts: the next run there loads only what is new. By
    default it is a new folder. With ``database`` its tables can be queried by name.
    """
    inputs = Inputs(spark, folder)
    wh = Warehouse(location or f"{new_workspace(spark, 'warehouse')}/warehouse", database)
    return refresh(spark, inputs.trip_records(), lookups(inputs), wh)


def content_sums(df: DataFrame, columns):
    """The row count of ``df`` and the sums of two 64-bit fingerprints of its rows over ``columns``.

    Equal multisets of rows have equal sums, in whatever order and files they lie. Different
    ones agree in both sums with a chance of about 1 in 2^128.
    """
    values = [F.col(c) for c in columns]
    # A hash passes over NULLs, so which values are NULL is part of the fingerprint.
    nulls = [v.isNull() for v in values]
    prints = [F.xxhash64(F.lit(seed), *values, *nulls).cast("decimal(20,0)") for seed in (1, 2)]
    return df.agg(F.count(F.lit(1)), *[F.sum(p) for p in prints]).first()


def same_content(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two frames with the same columns, in one scan of each and no shuffle of rows."""
    return tuple(content_sums(a, a.columns)) == tuple(content_sums(b, a.columns))


def refresh_rerun_idempotent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh twice on unchanged inputs; compare every written table after each run."""
    inputs = Inputs(spark, folder)
    work = new_workspace(spark, "rerun")
    wh = Warehouse(f"{work}/warehouse")
    first = written_tables(refresh(spark, inputs.trip_records(), lookups(inputs), wh))
    snapshots = {}
    for name in first:
        df = wh.read(spark, name)
        path = f"{work}/snapshot/{name}"
        df.write.mode("overwrite").parquet(path)
        snapshots[name] = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    second = written_tables(refresh(spark, inputs.trip_records(), lookups(inputs), wh))
    out = []
    for name in [n for n in [FACT] + sorted(set(first) | set(second)) if n in set(first) | set(second)]:
        if any(r[0] == name for r in out):
            continue
        now = wh.read(spark, name)
        before = snapshots.get(name)
        rows_first = before.count() if before is not None else None
        out.append((name, rows_first, now.count(), before is not None and same_content(before, now)))
    return spark.createDataFrame(out, "table_name string, rows_first bigint, rows_second bigint, same boolean")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the refresh's step statuses stated over the raw tables.

def _refresh_state_sql() -> str:
    from tripmart.jobs.common import DIM_DATE_SQL, FACT_SQL
    from tripmart.jobs.quality import CHECK_RELATIONSHIPS_SQL, RECONCILE_AMOUNTS_SQL

    def key_bad(table, col):
        return (
            f"(SELECT count(*) FILTER (WHERE {col} IS NULL) + count({col}) - count(DISTINCT {col}) "
            f"FROM ({table}) t)"
        )

    return f"""
    WITH f AS ({FACT_SQL}),
    s AS (SELECT
      (SELECT count(*) FROM trip_records) AS bronze_rows,
      (SELECT count(*) FILTER (WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL)
         FROM trip_records) AS gate_nulls,
      {key_bad("SELECT locationid FROM taxi_zones", "locationid")} AS zone_bad,
      {key_bad("SELECT vendor_id FROM vendor_codes", "vendor_id")} AS vendor_bad,
      {key_bad("SELECT payment_type_id FROM payment_codes", "payment_type_id")}
        + (SELECT count(*) FROM payment_codes WHERE payment_type_id NOT IN (0, 1, 2, 3, 4, 5, 6)) AS payment_bad,
      {key_bad("SELECT rate_code_id FROM rate_codes", "rate_code_id")} AS rate_bad,
      {key_bad(DIM_DATE_SQL, "date_key")} AS date_bad,
      {key_bad("SELECT trip_key FROM f", "trip_key")} AS fact_key_bad,
      (SELECT count(*) FROM f) AS fact_rows,
      (SELECT count(*) FROM ({CHECK_RELATIONSHIPS_SQL}) r) AS broken_links,
      (SELECT count(*) FROM ({RECONCILE_AMOUNTS_SQL}) w) AS unreconciled,
      (SELECT count(DISTINCT pickup_date) FROM f) AS daily_rows,
      (SELECT count(DISTINCT pickup_location_id) FROM f
         WHERE pickup_location_id IN (SELECT locationid FROM taxi_zones)) AS zone_rows,
      (SELECT count(*) FROM f WHERE pickup_location_id IN (SELECT locationid FROM taxi_zones)) AS zone_trips,
      (SELECT count(*) FROM (SELECT DISTINCT pickup_hour, pickup_dow FROM f) h) AS hour_rows,
      (SELECT count(*) FROM taxi_zones) AS n_zone, (SELECT count(*) FROM vendor_codes) AS n_vendor,
      (SELECT count(*) FROM payment_codes) AS n_payment, (SELECT count(*) FROM rate_codes) AS n_rate,
      (SELECT count(*) FROM ({DIM_DATE_SQL}) d) AS n_date),
    st AS (SELECT *,
      bronze_rows > 0 AS has_bronze,
      CASE WHEN zone_bad = 0 THEN 'ok' ELSE 'error' END AS zone_status,
      CASE WHEN bronze_rows = 0 OR gate_nulls > 0 THEN 'skipped'
           WHEN fact_key_bad > 0 OR broken_links > 0 THEN 'error'
           WHEN unreconciled > 0 THEN 'warn' ELSE 'ok' END AS fact_status
      FROM s)
    """


def _steps_sql() -> str:
    def dim(name, bad, n):
        return (
            f"SELECT '{name}' AS step, CASE WHEN NOT has_bronze THEN 'skipped' "
            f"WHEN {bad} = 0 THEN 'ok' ELSE 'error' END AS status, "
            f"CASE WHEN has_bronze THEN {n} END AS rows FROM st"
        )

    def mart(name, n, ok):
        return (
            f"SELECT '{name}', CASE WHEN fact_status IN ('ok', 'warn') THEN "
            f"CASE WHEN {ok} THEN 'ok' ELSE 'error' END ELSE 'skipped' END, "
            f"CASE WHEN fact_status IN ('ok', 'warn') THEN {n} END FROM st"
        )
    parts = [
        "SELECT 'require_bronze_partitions' AS step, CASE WHEN has_bronze THEN 'ok' ELSE 'error' END AS status, "
        "CAST(NULL AS BIGINT) AS rows FROM st",
        "SELECT 'staging_not_null_gate', CASE WHEN NOT has_bronze THEN 'skipped' WHEN gate_nulls = 0 THEN 'ok' "
        "ELSE 'error' END, NULL FROM st",
        "SELECT 'stg_taxi_zones', CASE WHEN NOT has_bronze THEN 'skipped' ELSE zone_status END, NULL FROM st",
        "SELECT 'fct_trips', fact_status, CASE WHEN fact_status <> 'skipped' THEN fact_rows END FROM st",
        "SELECT 'dim_zone', CASE WHEN NOT has_bronze OR zone_status <> 'ok' THEN 'skipped' ELSE 'ok' END, "
        "CASE WHEN has_bronze AND zone_status = 'ok' THEN n_zone END FROM st",
        dim("dim_vendor", "vendor_bad", "n_vendor"),
        dim("dim_payment_type", "payment_bad", "n_payment"),
        dim("dim_rate_code", "rate_bad", "n_rate"),
        dim("dim_date", "date_bad", "n_date"),
        mart("agg_daily_kpis", "daily_rows", "true"),
        mart("agg_pickup_zone", "zone_rows", "zone_trips = fact_rows"),
        mart("agg_hour_of_day", "hour_rows", "true"),
    ]
    return _refresh_state_sql() + ", steps AS (" + "\nUNION ALL\n".join(parts) + ")\n"


# The refresh's steps as a CTE named ``steps`` (step, status, rows).
REFRESH_STEPS_SQL = _steps_sql()

REFRESH_WAREHOUSE_SQL = REFRESH_STEPS_SQL + "SELECT step, status, CAST(rows AS BIGINT) AS rows FROM steps"

REFRESH_RERUN_IDEMPOTENT_SQL = (
    REFRESH_STEPS_SQL
    + "SELECT step AS table_name, CAST(rows AS BIGINT) AS rows_first, CAST(rows AS BIGINT) AS rows_second, "
    "true AS same FROM steps WHERE rows IS NOT NULL"
)
