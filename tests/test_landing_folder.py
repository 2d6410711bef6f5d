"""A landing folder with a drifted file, an empty file and a bad name, ingested end to end.

The files are made up for the test with pyarrow.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tests.stages import most_stages
from tripmart.schemas import BRONZE_COLUMNS
from tripmart.sources.bronze import ingest_landing, read_bronze, write_admitted
from tripmart.workspace import new_workspace


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _drifted_table(counts):
    t = dt.datetime(2024, 7, 3, 9, 0)
    n = len(counts)
    return pa.table(
        {
            "VendorID": pa.array([2] * n, pa.int64()),
            "tpep_pickup_datetime": pa.array([t] * n, pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([t + dt.timedelta(minutes=9)] * n, pa.timestamp("us")),
            "passenger_count": pa.array(counts, pa.float64()),
            "trip_distance": pa.array([1.2] * n, pa.float64()),
            "RatecodeID": pa.array([1.0] * n, pa.float64()),
            "store_and_fwd_flag": pa.array(["N"] * n, pa.string()),
            "PULocationID": pa.array([132] * n, pa.int64()),
            "DOLocationID": pa.array([138] * n, pa.int64()),
            "payment_type": pa.array([1] * n, pa.int64()),
            "fare_amount": pa.array([9.0] * n, pa.float64()),
            "extra": pa.array([0.0] * n, pa.float64()),
            "mta_tax": pa.array([0.5] * n, pa.float64()),
            "tip_amount": pa.array([1.0] * n, pa.float64()),
            "tolls_amount": pa.array([0.0] * n, pa.float64()),
            "improvement_surcharge": pa.array([1.0] * n, pa.float64()),
            "total_amount": pa.array([11.5] * n, pa.float64()),
            "congestion_surcharge": pa.array([None] * n, pa.float64()),
            "Airport_fee": pa.array([1.75] * n, pa.float64()),
        }
    )


def test_ingest_conforms_drift_and_skips_bad_files(spark):
    work = new_workspace(spark, "test_landing")
    landing = f"{work}/landing"
    os.makedirs(_local(landing), exist_ok=True)
    pq.write_table(_drifted_table([1.0, 2.0, 1.5, None]), _local(f"{landing}/yellow_tripdata_2024-07.parquet"))
    pq.write_table(_drifted_table([1.0]), _local(f"{landing}/yellow_tripdata_2024-7.parquet"))
    open(_local(f"{landing}/yellow_tripdata_2024-08.parquet"), "wb").close()
    root, quarantine = f"{work}/bronze", f"{work}/quarantine"

    report = {r.object_key: r.status for r in ingest_landing(spark, landing, root, quarantine_dir=quarantine).collect()}
    assert report == {
        "landing/yellow_tripdata_2024-07.parquet": "admitted",
        "landing/yellow_tripdata_2024-7.parquet": "skip_invalid_key",
        "landing/yellow_tripdata_2024-08.parquet": "skip_empty_object",
    }
    rows = read_bronze(spark, root).collect()
    assert sorted((r.passenger_count is None, r.passenger_count) for r in rows) == [(False, 1), (False, 2), (True, None)]
    assert {(r.year, r.month, r.vendorid, r.pulocationid, r.ratecodeid, r.airport_fee) for r in rows} == {
        ("2024", "07", 2, 132, 1, 1.75)
    }
    assert read_bronze(spark, root).columns == BRONZE_COLUMNS
    bad = spark.read.parquet(quarantine).collect()
    assert len(bad) == 1 and list(bad[0].bad_columns) == ["passenger_count"]


def test_month_delivered_again_without_good_rows_ends_empty(spark):
    work = new_workspace(spark, "test_redelivery")
    landing, root = f"{work}/landing", f"{work}/bronze"
    os.makedirs(_local(landing), exist_ok=True)
    path = _local(f"{landing}/yellow_tripdata_2024-05.parquet")
    for counts, good, bad in (([1.0, 2.0], 2, 0), ([1.5], 0, 1), ([3.0], 1, 0)):
        pq.write_table(_drifted_table(counts), path)
        ingest_landing(spark, landing, root)
        assert read_bronze(spark, root).count() == good
        assert _quarantined(spark, root) == bad


def _quarantined(spark, root):
    return spark.read.schema("vendorid int").parquet(f"{root}_quarantine").count()


def test_landing_file_becomes_its_month_without_a_shuffle(spark):
    work = new_workspace(spark, "test_no_shuffle")
    landing, root = f"{work}/landing", f"{work}/bronze"
    os.makedirs(_local(landing), exist_ok=True)
    path = f"{landing}/yellow_tripdata_2024-05.parquet"
    pq.write_table(_drifted_table([1.0, 2.0]), _local(path))
    assert most_stages(spark, lambda: write_admitted(spark, [(path, "2024", "05")], root)) == 1
    assert [(r.year, r.month) for r in read_bronze(spark, root).collect()] == [("2024", "05")] * 2
