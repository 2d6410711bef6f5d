"""Landing admission, drifted files, month promotion and the bronze pre-check."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import BASE, bronze, row
from tripmart.plans.refresh import Warehouse, refresh
from tripmart.schemas import BRONZE_COLUMNS
from tripmart.sources import bronze as bronze_io
from tripmart.workspace import new_workspace

CASES = [
    ("landing/yellow_tripdata_2024-01.parquet", 100, "admitted", "2024", "01"),
    ("landing/yellow_tripdata_2024-13.parquet", 100, "admitted", "2024", "13"),
    ("landing/yellow_tripdata_2024-1.parquet", 100, "skip_invalid_key", None, None),
    ("landing/green_tripdata_2024-01.parquet", 100, "skip_invalid_key", None, None),
    ("landing/sub/yellow_tripdata_2024-01.parquet", 100, "skip_invalid_key", None, None),
    (" landing/yellow_tripdata_2024-01.parquet", 100, "skip_invalid_key", None, None),
    ("landing/Yellow_tripdata_2024-01.parquet", 100, "skip_invalid_key", None, None),
    ("landing/yellow_tripdata_2024-01.PARQUET", 100, "skip_invalid_key", None, None),
    ("landing/yellow_tripdata_2024-01.parquet/", 100, "skip_invalid_key", None, None),
    ("landing/yellow_tripdata_2024-03.parquet", 0, "skip_empty_object", None, None),
    ("landing/yellow_tripdata_2024-04.parquet", None, "skip_head_object_failed", None, None),
    ("landing/yellow_tripdata_2024-1x.parquet", None, "skip_invalid_key", None, None),
]


DRIFT_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double"
)


def _drifted(spark, counts):
    base = [BASE[c] for c in BRONZE_COLUMNS[:19]]
    rows = []
    for pc, rc in counts:
        r = list(base)
        r[3], r[5] = pc, rc
        rows.append(tuple(r))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def test_promote_replaces_only_redelivered_months(spark):
    root = new_workspace(spark, "test_promote") + "/bronze"
    jan, feb = row(), row(month="02", total_amount=20.0)
    bronze_io.promote(bronze(spark, jan, feb), root)
    bronze_io.promote(bronze(spark, row(month="02", total_amount=30.0)), root)
    got = sorted((r.month, r.total_amount) for r in bronze_io.read_bronze(spark, root).collect())
    assert got == [("01", 16.5), ("02", 30.0)]
    assert bronze_io.read_bronze(spark, root, "2024", "01").count() == 1


def test_require_partitions_on_an_empty_location(spark):
    root = new_workspace(spark, "test_empty") + "/bronze"
    r = bronze_io.require_partitions(spark, root).first()
    assert (r.partitions, r.passed) == (0, False)


def test_refresh_stops_before_any_write_without_bronze(spark):
    wh = Warehouse(new_workspace(spark, "test_refresh_empty"))
    empty = bronze(spark)
    lookups = {n: spark.createDataFrame([], "a int") for n in ("taxi_zones", "vendor_codes", "payment_codes", "rate_codes")}
    steps = {r.step: r.status for r in refresh(spark, empty, lookups, wh).collect()}
    assert steps["require_bronze_partitions"] == "error"
    assert all(s == "skipped" for k, s in steps.items() if k != "require_bronze_partitions")
    with pytest.raises(Exception):
        spark.read.parquet(wh.root).count()


def test_staging_view_sees_months_registered_later(spark):
    from tripmart.jobs.bronze import stage_trips_sql
    from tripmart.plans.tables import publish_view
    from tripmart.workspace import new_database

    work = new_workspace(spark, "test_view")
    root = f"{work}/bronze"
    bronze_io.promote(bronze(spark, row()), root)
    db = new_database(spark, "views", work)
    table = f"{db}.bronze_yellow_taxi"
    bronze_io.create_bronze_table(spark, table, root)
    bronze_io.register_partitions(spark, table, [("2024", "01")])
    publish_view(spark, None, db, "stg_yellow_trips", stage_trips_sql(table))
    assert spark.sql(f"SELECT count(*) FROM {db}.stg_yellow_trips").first()[0] == 1
    bronze_io.promote(bronze(spark, row(month="02"), row(month="02", total_amount=9.0)), root)
    bronze_io.register_partitions(spark, table, [("2024", "02")])
    assert spark.sql(f"SELECT count(*) FROM {db}.stg_yellow_trips").first()[0] == 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bronze_preview_rows_come_from_the_partition(spark, scale):
    from collections import Counter

    from tests.compare import data_dir
    from tripmart.jobs.bronze import bronze_preview_job
    from tripmart.sources.inputs import Inputs

    folder = data_dir(scale)
    got = bronze_preview_job(spark, folder).collect()
    part = Inputs(spark, folder).trip_months([("2024", "01")])
    assert len(got) == min(10, part.count())
    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    have = Counter(key(r) for r in part.collect())
    for r, n in Counter(key(r) for r in got).items():
        assert have[r] >= n
