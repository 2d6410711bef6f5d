"""Physical plan shapes: pushdown, pruning, broadcast joins, map-side limits, no Python UDFs."""

import pytest

from tests.compare import data_dir
from tripmart.jobs import bronze as bronze_jobs
from tripmart.jobs import marts as mart_jobs
from tripmart.jobs import quality as quality_jobs
from tripmart.jobs.common import dims, fact
from tripmart.operators import marts
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.staging import stage_trips, valid_trips
from tripmart.sources import bronze
from tripmart.sources.inputs import Inputs
from tripmart.workspace import new_workspace


def plan(df) -> str:
    """The formatted physical plan, with metadata such as pushed filters untruncated."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_rule_predicates_reach_the_parquet_scan(spark):
    p = plan(valid_trips(stage_trips(Inputs(spark, data_dir("sf0.001")).trip_records())))
    assert "PushedFilters" in p
    assert "GreaterThan(trip_distance,0.0)" in p and "LessThanOrEqual(pulocationid,265)" in p


def test_dedup_shuffles_once_on_the_key_with_a_map_side_limit(spark):
    """The one shuffle is by the pickup time, which is part of the key; the limit follows it in the same task."""
    p = plan(clean_trips(stage_trips(Inputs(spark, data_dir("sf0.001")).trip_records())))
    assert p.count("rangepartitioning(") == 1 and "rangepartitioning(pickup_at" in p and "hashpartitioning(" not in p
    assert "WindowGroupLimit" in p and "Partial" not in p
    assert sorts_only_after_the_shuffle(p)


def sorts_only_after_the_shuffle(p: str) -> bool:
    """Whether no task of the scan sorts the trips that it reads; the plan's tree has the scan last."""
    tree = p.split("\n\n")[0]
    return "rangepartitioning(pickup_at" in p and "Sort" not in tree[tree.rindex("Exchange"):]


def test_zone_mart_aggregates_before_a_broadcast_join(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    p = plan(marts.pickup_zone(fact(inputs), dims(spark, inputs)["dim_zone"]))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    join_at = p.index("BroadcastHashJoin")
    assert "HashAggregate" in p[join_at:]


def test_partition_request_prunes_bronze_directories(spark):
    root = new_workspace(spark, "test_prune") + "/bronze"
    bronze.promote(Inputs(spark, data_dir("sf0.001")).trip_records(), root)
    p = plan(bronze.read_bronze(spark, root, "2024", "03"))
    assert "PartitionFilters: [" in p and "(month#" in p.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_scans_read_only_needed_columns(spark):
    p = plan(bronze_jobs.partition_row_counts_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<year:string,month:string>" in p


@pytest.mark.parametrize(
    "job",
    [
        mart_jobs.payment_mix_daily_job,
        mart_jobs.daily_fare_quantiles_job,
        quality_jobs.check_relationships_job,
        bronze_jobs.admit_landing_keys_job,
        bronze_jobs.non_integral_counts_job,
    ],
)
def test_no_python_udfs_in_job_plans(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
