"""Refreshes of a lasting warehouse, from bronze to tested marts.

Steps run in dependency order. Each table is written, then tested; a failed test marks the
step 'error' and every table that reads it is skipped, while a warning is reported and the
run goes on. Nothing is written when bronze has no partition at all. Rerunning with
unchanged inputs changes no table.

The warehouse is a folder, and optionally a catalog database over it. All that a run needs
to know of earlier ones is stored there: the fact's load log, which months passed their key
tests, and per month the sums behind the marts and the codes behind the relationship tests.
So a run reads only the months of the fact that are new, changed or not yet proven, however
large the rest is.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import marts, quality
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.dimensions import dim_date, dim_payment_type, dim_rate_code, dim_vendor, dim_zone
from tripmart.operators.profiling import staging_not_null
from tripmart.operators.staging import stage_trips, stage_zones
from tripmart.plans.fact import PARTITION_COLUMN, FactStore, load_fact, reload_months
from tripmart.plans.monthly import PASSED, KeyTests, MonthlyTable
from tripmart.plans.tables import publish_table, write_table

FACT = "fct_trips"
DIMENSIONS = ["dim_zone", "dim_vendor", "dim_payment_type", "dim_rate_code", "dim_date"]
MARTS = ["agg_daily_kpis", "agg_pickup_zone", "agg_hour_of_day"]
STEPS = ["require_bronze_partitions", "staging_not_null_gate", "stg_taxi_zones", FACT] + DIMENSIONS + MARTS
DIM_KEYS = {
    "dim_zone": "zone_id",
    "dim_vendor": "vendor_id",
    "dim_payment_type": "payment_type_id",
    "dim_rate_code": "rate_code_id",
    "dim_date": "date_key",
}
FACT_LINKS = {
    "pickup_date": ("dim_date", "date_key"),
    "vendor_id": ("dim_vendor", "vendor_id"),
    "payment_type_id": ("dim_payment_type", "payment_type_id"),
    "rate_code_id": ("dim_rate_code", "rate_code_id"),
    "pickup_location_id": ("dim_zone", "zone_id"),
    "dropoff_location_id": ("dim_zone", "zone_id"),
}


@dataclass
class Warehouse:
    """A folder with one sub-folder per table.

    With ``database``, every table can also be queried as ``database.table``. A session
    without a lasting catalog forgets these names when it ends; the next run names the
    tables again.
    """

    root: str
    database: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def fact_store(self, spark: SparkSession) -> FactStore:
        return FactStore(spark, self.path(FACT))

    def key_tests(self, spark: SparkSession) -> KeyTests:
        return KeyTests(self.fact_store(spark), self.path("_monthly/key_tests"))

    def trip_sums(self, spark: SparkSession) -> MonthlyTable:
        return MonthlyTable(self.fact_store(spark), self.path("_monthly/trip_sums"), marts.trip_sums)

    def trip_codes(self, spark: SparkSession) -> MonthlyTable:
        return MonthlyTable(
            self.fact_store(spark),
            self.path("_monthly/trip_codes"),
            lambda fact: quality.foreign_codes(fact, list(FACT_LINKS)),
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if name == FACT:
            return self.fact_store(spark).read()
        return spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a dimension or mart entirely; returns it read back."""
        stored = write_table(df, self.path(name))
        self.publish(stored, name)
        return stored

    def publish(self, stored: DataFrame, name: str) -> None:
        """Make the table's current files and columns visible under its name."""
        if self.database is not None:
            partition = PARTITION_COLUMN if name == FACT else None
            publish_table(stored, self.database, name, self.path(name), partition)

    def staging(self) -> str:
        return self.path(f"_staging/{uuid.uuid4().hex}")


@dataclass
class StepLog:
    rows: dict = field(default_factory=dict)

    def set(self, step: str, status: str, rows=None) -> None:
        self.rows[step] = (status, rows)

    def status(self, step: str):
        return self.rows.get(step, ("skipped", None))[0]

    def good(self, step: str) -> bool:
        return self.status(step) in ("ok", "warn")

    def frame(self, spark: SparkSession) -> DataFrame:
        data = [(s, *self.rows.get(s, ("skipped", None))) for s in STEPS]
        return spark.createDataFrame(data, "step string, status string, rows bigint")


def _fails(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def _key_ok(df: DataFrame, key: str) -> bool:
    return not (_fails(quality.not_null(df, key)) or _fails(quality.unique(df, key)))


def _test_fact(spark: SparkSession, warehouse: Warehouse, log: StepLog) -> None:
    """Test the keys of all months that are new or haven't passed yet, then the amounts."""
    fact = warehouse.fact_store(spark).read()
    warehouse.publish(fact, FACT)
    tests = warehouse.key_tests(spark)
    tests.update()
    proven = all(status == PASSED for status, _ in tests.results().values())
    status = "error" if not proven else "warn" if _fails(quality.reconcile_amounts(fact)) else "ok"
    log.set(FACT, status, fact.count())


def _write_marts(spark: SparkSession, warehouse: Warehouse, log: StepLog, zones: DataFrame | None) -> None:
    """Rebuild the marts from the monthly sums; only changed months of the fact are read.

    Without ``zones`` the mart that names them is skipped.
    """
    table = warehouse.trip_sums(spark)
    table.update()
    sums = table.read()
    plans = {"agg_daily_kpis": marts.daily_kpis_of_sums(sums), "agg_hour_of_day": marts.hour_of_day_of_sums(sums)}
    if zones is not None:
        plans["agg_pickup_zone"] = marts.pickup_zone_of_sums(sums, zones)
    for name, plan in plans.items():
        back = warehouse.write(name, plan)
        total, rows = back.agg(F.sum("trips"), F.count(F.lit(1))).first()
        log.set(name, "ok" if (total or 0) == log.rows[FACT][1] else "error", rows)


def refresh(
    spark: SparkSession, bronze: DataFrame, lookups: dict, warehouse: Warehouse, through: str | None = None
) -> DataFrame:
    """Run the refresh; return (step, status, rows) for every step.

    ``lookups`` holds the DataFrames 'taxi_zones', 'vendor_codes',
    'payment_codes' and 'rate_codes'. With ``through='fct_trips'`` the run
    stops after the fact (a partial run, e.g. to load data before a window for
    the rest); a later full run picks up from the stored tables.
    """
    log = StepLog()
    if bronze.isEmpty():
        log.set("require_bronze_partitions", "error")
        return log.frame(spark)
    log.set("require_bronze_partitions", "ok")

    staged = stage_trips(bronze)
    gate = staging_not_null(staged).collect()
    log.set("staging_not_null_gate", "ok" if all(r["passed"] for r in gate) else "error")
    zones = stage_zones(lookups["taxi_zones"])
    log.set("stg_taxi_zones", "ok" if _key_ok(zones, "zone_id") else "error")

    # The fact: a first build or an incremental run past the mark.
    if log.good("staging_not_null_gate"):
        load_fact(warehouse.fact_store(spark), staged, clean_trips, warehouse.staging())
        _test_fact(spark, warehouse, log)
    if through == FACT:
        return log.frame(spark)

    # Dimensions: full refreshes, each tested on its key.
    plans = {
        "dim_zone": dim_zone(lookups["taxi_zones"]),
        "dim_vendor": dim_vendor(lookups["vendor_codes"]),
        "dim_payment_type": dim_payment_type(lookups["payment_codes"]),
        "dim_rate_code": dim_rate_code(lookups["rate_codes"]),
        "dim_date": dim_date(spark),
    }
    stored = {}
    for name in DIMENSIONS:
        if name == "dim_zone" and not log.good("stg_taxi_zones"):
            continue
        stored[name] = warehouse.write(name, plans[name])
        ok = _key_ok(stored[name], DIM_KEYS[name])
        if name == "dim_payment_type":
            ok = ok and not _fails(quality.accepted_values(stored[name], "payment_type_id"))
        log.set(name, "ok" if ok else "error", stored[name].count())

    # A broken link fails the fact. A dimension that failed its own test breaks no link by that.
    if log.good(FACT):
        codes = warehouse.trip_codes(spark)
        codes.update()
        links = {c: (stored[d], k) for c, (d, k) in FACT_LINKS.items() if log.good(d)}
        if links and _fails(quality.missing_parents(codes.read(), links)):
            log.set(FACT, "error", log.rows[FACT][1])

    if log.good(FACT):
        _write_marts(spark, warehouse, log, stored["dim_zone"] if log.good("dim_zone") else None)
    return log.frame(spark)


def republish_months(spark: SparkSession, bronze: DataFrame, months, warehouse: Warehouse) -> DataFrame:
    """Bring bronze months that were delivered again into the fact and the marts.

    ``months`` are ``yyyy-MM`` texts. The fact then holds of them what bronze holds now, so
    trips that were withdrawn or corrected don't linger. Other months stay as they are. The
    marts are skipped if a month's keys fail. Returns the steps as ``refresh`` does.
    """
    log = StepLog()
    reload_months(warehouse.fact_store(spark), stage_trips(bronze), months, clean_trips, warehouse.staging())
    _test_fact(spark, warehouse, log)
    if log.good(FACT):
        _write_marts(spark, warehouse, log, warehouse.read(spark, "dim_zone"))
    return log.frame(spark)


def written_tables(log: DataFrame):
    """Names of the tables a refresh wrote, from its step report."""
    return [
        r["step"]
        for r in log.collect()
        if r["rows"] is not None and r["step"] in [FACT] + DIMENSIONS + MARTS
    ]
