"""A task's share of the trips stays the same however many trips there are."""

import datetime as dt

import pytest

from tests.rows import BASE, bronze, row
from tests.stages import most_tasks
from tripmart.jobs import marts, quality
from tripmart.operators import cleaning
from tripmart.schemas import LOOKUP_SCHEMAS
from tripmart.workspace import new_workspace


@pytest.fixture(scope="module")
def folder(spark):
    """Raw tables with 600 trips, one a minute, and empty lookups."""
    at = new_workspace(spark, "test_task_size")
    pickup = BASE["tpep_pickup_datetime"]
    times = [pickup + dt.timedelta(minutes=m) for m in range(600)]
    trips = [row(tpep_pickup_datetime=t, tpep_dropoff_datetime=t + dt.timedelta(minutes=20)) for t in times]
    bronze(spark, *trips).write.parquet(f"{at}/trip_records.parquet")
    for name, schema in LOOKUP_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{at}/{name}.parquet")
    return at


@pytest.mark.parametrize(
    "job",
    [
        quality.check_not_null_job,
        marts.daily_fare_quantiles_job,
        quality.reconcile_amounts_job,
        quality.amount_discrepancy_rate_job,
        marts.zone_duration_quantiles_job,
    ],
)
def test_more_trips_are_sorted_by_more_tasks(spark, folder, monkeypatch, job):
    """The session has 8 shuffle partitions; 600 trips at 20 a task need 30."""
    monkeypatch.setattr(cleaning, "TRIPS_A_TASK", 20, raising=False)
    assert most_tasks(spark, lambda: job(spark, folder).collect()) == 30
