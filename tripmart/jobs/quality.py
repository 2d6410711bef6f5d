"""Jobs that run the warehouse's data tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.common import DIM_DATE_SQL, DIM_ZONE_SQL, FACT_SQL, STAGED_SQL, dims, fact, staged
from tripmart.jobs.marts import mart_plans, stored_fact
from tripmart.operators import quality
from tripmart.operators.profiling import staging_not_null
from tripmart.operators.staging import stage_zones
from tripmart.sources.inputs import Inputs

# (table, column) of the nine declared not-NULL tests.
NOT_NULL_TESTS = [
    ("stg_yellow_trips", "pickup_at"),
    ("stg_yellow_trips", "dropoff_at"),
    ("stg_taxi_zones", "zone_id"),
    ("dim_date", "date_key"),
    ("dim_zone", "zone_id"),
    ("dim_vendor", "vendor_id"),
    ("dim_payment_type", "payment_type_id"),
    ("dim_rate_code", "rate_code_id"),
    ("fct_trips", "trip_key"),
]
# (table, column) of the seven declared uniqueness tests.
UNIQUE_TESTS = [
    ("stg_taxi_zones", "zone_id"),
    ("dim_date", "date_key"),
    ("dim_zone", "zone_id"),
    ("dim_vendor", "vendor_id"),
    ("dim_payment_type", "payment_type_id"),
    ("dim_rate_code", "rate_code_id"),
    ("fct_trips", "trip_key"),
]
# Fact foreign key -> (dimension, its key).
RELATIONSHIPS = {
    "pickup_date": ("dim_date", "date_key"),
    "vendor_id": ("dim_vendor", "vendor_id"),
    "payment_type_id": ("dim_payment_type", "payment_type_id"),
    "rate_code_id": ("dim_rate_code", "rate_code_id"),
    "pickup_location_id": ("dim_zone", "zone_id"),
    "dropoff_location_id": ("dim_zone", "zone_id"),
}


def warehouse_tables(spark: SparkSession, inputs: Inputs, fact_df: DataFrame | None = None) -> dict:
    """The tables the tests read, as plans: staging, dimensions and the fact."""
    tables = dict(dims(spark, inputs))
    tables["stg_yellow_trips"] = staged(inputs)
    tables["stg_taxi_zones"] = stage_zones(inputs.taxi_zones())
    tables["fct_trips"] = fact(inputs) if fact_df is None else fact_df
    return tables


def not_null_counts(tables: dict) -> DataFrame:
    """One row per not-NULL test with the NULLs found; one scan per table."""
    by_table: dict = {}
    for t, c in NOT_NULL_TESTS:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        if t == "stg_yellow_trips":
            counts = staging_not_null(tables[t]).select("column_name", "null_rows")
        else:
            agg = tables[t].agg(*[quality.null_count(tables[t], c).alias(c) for c in cols])
            counts = agg.unpivot([], cols, "column_name", "null_rows")
        parts.append(counts.select(F.lit(t).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def unique_violations(tables: dict) -> DataFrame:
    parts = [
        quality.unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences"
        )
        for t, c in UNIQUE_TESTS
    ]
    return reduce(DataFrame.unionByName, parts)


def relationship_violations(tables: dict) -> DataFrame:
    links = {c: (tables[d], k) for c, (d, k) in RELATIONSHIPS.items()}
    return quality.relationships(tables["fct_trips"], "trip_key", links)


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nine not-NULL tests with the NULL rows each finds."""
    return not_null_counts(warehouse_tables(spark, Inputs(spark, folder)))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated value found by the seven uniqueness tests."""
    return unique_violations(warehouse_tables(spark, Inputs(spark, folder)))


def check_accepted_payment_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payment type ids of the payment dimension outside 0 to 6, with their counts."""
    d = dims(spark, Inputs(spark, folder))["dim_payment_type"]
    return quality.accepted_values(d, "payment_type_id").select(
        F.col("payment_type_id").cast("int"), F.col("occurrences").cast("bigint")
    )


def check_relationships_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no parent, per key column."""
    return relationship_violations(warehouse_tables(spark, Inputs(spark, folder)))


def reconcile_mart_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each mart's summed trips against the row count of the fact, which is stored once for all."""
    inputs = Inputs(spark, folder)
    f = stored_fact(spark, inputs, "reconcile_mart_counts")
    plans = mart_plans(spark, inputs, f)
    return reduce(
        DataFrame.unionByName, [quality.reconcile_counts(n, m, f) for n, m in plans.items()]
    )


def reconcile_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips whose total is more than a cent from the sum of its components."""
    return quality.reconcile_amounts(fact(Inputs(spark, folder)))


def amount_discrepancy_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of fact trips whose total does not reconcile."""
    return quality.amount_discrepancy_daily(fact(Inputs(spark, folder)))


def unknown_code_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips per vendor, rate or payment code missing from its lookup."""
    inputs = Inputs(spark, folder)
    return quality.unknown_codes(
        fact(inputs), inputs.vendor_codes(), inputs.rate_codes(), inputs.payment_codes()
    )


def all_checks(tables: dict, marts: dict) -> list:
    """The 27 declared data tests as separate checks (each a frame of violating rows)."""
    checks = []
    for t, c in NOT_NULL_TESTS:
        checks.append(quality.Check(f"not_null:{t}.{c}", quality.not_null(tables[t], c)))
    for t, c in UNIQUE_TESTS:
        checks.append(quality.Check(f"unique:{t}.{c}", quality.unique(tables[t], c)))
    checks.append(
        quality.Check(
            "accepted_values:dim_payment_type.payment_type_id",
            quality.accepted_values(tables["dim_payment_type"], "payment_type_id"),
        )
    )
    rel = relationship_violations(tables)
    for c in RELATIONSHIPS:
        checks.append(quality.Check(f"relationships:fct_trips.{c}", rel.where(F.col("column_name") == c)))
    for name, mart in marts.items():
        counts = quality.reconcile_counts(name, mart, tables["fct_trips"])
        checks.append(quality.Check(f"reconcile:{name}", counts.where(~F.col("passed"))))
    checks.append(
        quality.Check("reconcile:total_amount", quality.reconcile_amounts(tables["fct_trips"]), "warn")
    )
    return checks


def _named(df: DataFrame, name) -> DataFrame:
    return df.select(name.alias("check_name"), F.col("violations").cast("bigint"))


def violation_counts(tables: dict, marts: dict) -> DataFrame:
    """(check_name, violations) for all 27 tests, each kind computed in one plan.

    Not-NULL counts take one aggregate per table; the six relationship tests
    share one pass over the fact; the other tests are one aggregate each.
    """
    parts = [
        _named(
            not_null_counts(tables).withColumnRenamed("null_rows", "violations"),
            F.concat(F.lit("not_null:"), F.col("table_name"), F.lit("."), F.col("column_name")),
        )
    ]
    for t, c in UNIQUE_TESTS:
        parts.append(
            _named(quality.unique(tables[t], c).agg(F.count(F.lit(1)).alias("violations")), F.lit(f"unique:{t}.{c}"))
        )
    parts.append(
        _named(
            quality.accepted_values(tables["dim_payment_type"], "payment_type_id").agg(
                F.count(F.lit(1)).alias("violations")
            ),
            F.lit("accepted_values:dim_payment_type.payment_type_id"),
        )
    )
    spark = tables["fct_trips"].sparkSession
    links = spark.createDataFrame([(c,) for c in RELATIONSHIPS], "column_name string")
    rel = relationship_violations(tables).groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    parts.append(
        _named(
            links.join(rel, "column_name", "left").select(
                "column_name", F.coalesce(F.col("n"), F.lit(0)).alias("violations")
            ),
            F.concat(F.lit("relationships:fct_trips."), F.col("column_name")),
        )
    )
    for name, mart in marts.items():
        counts = quality.reconcile_counts(name, mart, tables["fct_trips"])
        parts.append(
            _named(counts.select(F.when(F.col("passed"), 0).otherwise(1).alias("violations")), F.lit(f"reconcile:{name}"))
        )
    parts.append(
        _named(
            quality.reconcile_amounts(tables["fct_trips"]).agg(F.count(F.lit(1)).alias("violations")),
            F.lit("reconcile:total_amount"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def check_report_job(spark: SparkSession, folder: str, fail_on_error: bool = False) -> DataFrame:
    """All 27 tests: violations and pass/warn/error per test.

    The fact is stored once so every test reads the same rows. The report is
    written first; with ``fail_on_error`` an error-severity failure then raises
    DataTestError (warnings never do). The report itself is returned otherwise,
    so a monitoring run can read which tests failed.
    """
    from tripmart.plans.fact import FactStore
    from tripmart.plans.tables import write_table
    from tripmart.workspace import new_workspace

    inputs = Inputs(spark, folder)
    work = new_workspace(spark, "check_report")
    store = FactStore(spark, f"{work}/fct_trips")
    store.build(fact(inputs))
    tables = warehouse_tables(spark, inputs, store.read())
    counts = violation_counts(tables, mart_plans(spark, inputs, tables["fct_trips"]))
    report = write_table(
        quality.report_from_counts(counts, ["reconcile:total_amount"]), f"{work}/check_report"
    )
    if fail_on_error:
        quality.raise_on_errors(report.collect())
    return report


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above; see tripmart.jobs.common.

_SQL_TABLES = {
    "stg_yellow_trips": STAGED_SQL,
    "stg_taxi_zones": DIM_ZONE_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_zone": DIM_ZONE_SQL,
    "dim_vendor": "SELECT vendor_id, vendor_name FROM vendor_codes",
    "dim_payment_type": "SELECT payment_type_id, payment_type_name FROM payment_codes",
    "dim_rate_code": "SELECT rate_code_id, rate_code_name FROM rate_codes",
    "fct_trips": FACT_SQL,
}

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM ({_SQL_TABLES[t]}) x"
    for t, c in NOT_NULL_TESTS
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    + (f"strftime({c}, '%Y-%m-%d')" if c == "date_key" else f"CAST({c} AS VARCHAR)")
    + " AS value, "
    f"count(*) AS occurrences FROM ({_SQL_TABLES[t]}) x WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_TESTS
)

CHECK_ACCEPTED_PAYMENT_TYPES_SQL = """
SELECT payment_type_id, count(*) AS occurrences FROM payment_codes
WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (0, 1, 2, 3, 4, 5, 6)
GROUP BY payment_type_id
"""

CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT f.trip_key, '{c}' AS column_name, "
    + ("strftime(f.pickup_date, '%Y-%m-%d')" if c == "pickup_date" else f"CAST(f.{c} AS VARCHAR)")
    + f" AS value FROM ({FACT_SQL}) f WHERE f.{c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM ({_SQL_TABLES[d]}) p WHERE p.{k} = f.{c})"
    for c, (d, k) in RELATIONSHIPS.items()
)

RECONCILE_MART_COUNTS_SQL = f"""
WITH fct AS (SELECT count(*) AS fct_count FROM ({FACT_SQL}) f),
marts AS (
  SELECT 'agg_daily_kpis' AS mart_name, (SELECT count(*) FROM ({FACT_SQL}) f) AS total_trips
  UNION ALL
  SELECT 'agg_pickup_zone', (SELECT count(*) FROM ({FACT_SQL}) f JOIN taxi_zones z ON f.pickup_location_id = z.locationid)
  UNION ALL
  SELECT 'agg_hour_of_day', (SELECT count(*) FROM ({FACT_SQL}) f)
)
SELECT mart_name, total_trips, fct_count,
       coalesce(total_trips = fct_count, true) AS passed,
       coalesce(total_trips, 0) = fct_count AS strict_passed
FROM marts, fct
"""

_PARTS_SQL = (
    "fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge "
    "+ congestion_surcharge + airport_fee"
)

RECONCILE_AMOUNTS_SQL = f"""
SELECT trip_key, total_amount, round({_PARTS_SQL}, 2) AS computed_total,
       abs(total_amount - ({_PARTS_SQL})) AS diff
FROM ({FACT_SQL}) f WHERE abs(total_amount - ({_PARTS_SQL})) > 0.01
"""

AMOUNT_DISCREPANCY_RATE_SQL = f"""
SELECT pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE abs(total_amount - ({_PARTS_SQL})) > 0.01) AS unreconciled,
       count(*) FILTER (WHERE ({_PARTS_SQL}) IS NULL) AS unchecked,
       100.0 * count(*) FILTER (WHERE abs(total_amount - ({_PARTS_SQL})) > 0.01) / count(*) AS pct_unreconciled
FROM ({FACT_SQL}) f GROUP BY pickup_date
"""

UNKNOWN_CODE_TRIPS_SQL = f"""
SELECT 'vendor' AS code_kind, CAST(vendor_id AS BIGINT) AS code, count(*) AS trips FROM ({FACT_SQL}) f
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_codes) GROUP BY 1, 2
UNION ALL
SELECT 'rate', CAST(rate_code_id AS BIGINT), count(*) FROM ({FACT_SQL}) f
WHERE rate_code_id IS NOT NULL AND rate_code_id NOT IN (SELECT rate_code_id FROM rate_codes) GROUP BY 1, 2
UNION ALL
SELECT 'payment', CAST(payment_type_id AS BIGINT), count(*) FROM ({FACT_SQL}) f
WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT payment_type_id FROM payment_codes)
GROUP BY 1, 2
"""

_CHECK_ROWS = (
    [(f"not_null:{t}.{c}", f"SELECT null_rows AS n FROM ({CHECK_NOT_NULL_SQL}) x "
      f"WHERE table_name = '{t}' AND column_name = '{c}'") for t, c in NOT_NULL_TESTS]
    + [(f"unique:{t}.{c}", f"SELECT count(*) AS n FROM ({CHECK_UNIQUE_SQL}) x "
        f"WHERE table_name = '{t}' AND column_name = '{c}'") for t, c in UNIQUE_TESTS]
    + [("accepted_values:dim_payment_type.payment_type_id",
        f"SELECT count(*) AS n FROM ({CHECK_ACCEPTED_PAYMENT_TYPES_SQL}) x")]
    + [(f"relationships:fct_trips.{c}", f"SELECT count(*) AS n FROM ({CHECK_RELATIONSHIPS_SQL}) x "
        f"WHERE column_name = '{c}'") for c in RELATIONSHIPS]
    + [(f"reconcile:{m}", f"SELECT count(*) AS n FROM ({RECONCILE_MART_COUNTS_SQL}) x "
        f"WHERE mart_name = '{m}' AND NOT passed") for m in ("agg_daily_kpis", "agg_pickup_zone", "agg_hour_of_day")]
    + [("reconcile:total_amount", f"SELECT count(*) AS n FROM ({RECONCILE_AMOUNTS_SQL}) x")]
)

CHECK_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, '{'warn' if name == 'reconcile:total_amount' else 'error'}' AS severity, "
    f"CAST(n AS BIGINT) AS violations, "
    f"CASE WHEN n = 0 THEN 'pass' ELSE '{'warn' if name == 'reconcile:total_amount' else 'error'}' END AS status "
    f"FROM ({sql}) c"
    for name, sql in _CHECK_ROWS
)
