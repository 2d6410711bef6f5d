"""Data tests on clean and deliberately broken input: each kind can pass and fail."""

import datetime as dt

from tests.rows import bronze, row
from tripmart.operators import quality
from tripmart.operators.cleaning import clean_trips, fact_rows
from tripmart.operators.dimensions import date_spine, dim_date
from tripmart.operators.marts import daily_kpis
from tripmart.operators.staging import stage_trips


def _fact(spark, *rows):
    return fact_rows(clean_trips(stage_trips(bronze(spark, *rows))))


def test_reconciling_trip_passes(spark):
    assert quality.reconcile_amounts(_fact(spark, row())).count() == 0


def test_total_off_by_two_fifty_is_reported(spark):
    out = quality.reconcile_amounts(_fact(spark, row(total_amount=14.0))).collect()
    assert len(out) == 1
    assert out[0].computed_total == 16.5 and abs(out[0].diff - 2.5) < 1e-9


def test_null_component_hides_the_row(spark):
    f = _fact(spark, row(total_amount=14.0, airport_fee=None))
    assert quality.reconcile_amounts(f).count() == 0
    daily = quality.amount_discrepancy_daily(f).first()
    assert (daily.unreconciled, daily.unchecked) == (0, 1)


def test_empty_mart_passes_unless_strict(spark):
    f = _fact(spark, row())
    empty = daily_kpis(f).limit(0)
    r = quality.reconcile_counts("agg_daily_kpis", empty, f).first()
    assert r.total_trips is None and r.passed is True and r.strict_passed is False


def test_mart_count_mismatch_fails(spark):
    f = _fact(spark, row(), row(total_amount=17.0))
    short = daily_kpis(_fact(spark, row()))
    r = quality.reconcile_counts("agg_daily_kpis", short, f).first()
    assert r.passed is False


def test_unique_and_not_null_find_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k int")
    assert quality.not_null(df, "k").count() == 1
    assert [tuple(r) for r in quality.unique(df, "k").collect()] == [("1", 2)]


def test_accepted_values(spark):
    df = spark.createDataFrame([(0,), (6,), (7,), (7,), (None,)], "payment_type_id int")
    assert [tuple(r) for r in quality.accepted_values(df, "payment_type_id").collect()] == [(7, 2)]


def test_relationships_report_each_broken_link(spark):
    f = _fact(spark, row(vendorid=3), row(vendorid=None, total_amount=17.0))
    vendors = spark.createDataFrame([(1, "a"), (2, "b")], "vendor_id int, vendor_name string")
    out = quality.relationships(f, "trip_key", {"vendor_id": (vendors, "vendor_id")}).collect()
    assert [(r.column_name, r.value) for r in out] == [("vendor_id", "3")]


def test_trips_outside_the_calendar_break_the_date_link(spark):
    early = dt.datetime(2022, 6, 1, 10, 0)
    f = _fact(spark, row(tpep_pickup_datetime=early, tpep_dropoff_datetime=early + dt.timedelta(minutes=5),
                         year="2022", month="06"))
    out = quality.relationships(f, "trip_key", {"pickup_date": (dim_date(spark), "date_key")}).collect()
    assert [(r.column_name, r.value) for r in out] == [("pickup_date", "2022-06-01")]


def test_calendar_is_end_exclusive(spark):
    d = dim_date(spark)
    assert d.count() == 1461
    assert d.where("is_weekend").count() == 417
    assert date_spine(spark, "2024-01-01", "2024-01-01").count() == 0
    first = d.orderBy("date_key").first()
    assert (first.day_name, first.month_name, first.day_of_week) == ("Sunday", "January", 7)


def test_check_report_statuses(spark):
    ok = spark.createDataFrame([], "x int")
    bad = spark.createDataFrame([(1,)], "x int")
    rep = quality.check_report(
        [quality.Check("a", ok), quality.Check("b", bad), quality.Check("c", bad, "warn")]
    ).collect()
    assert {(r.check_name, r.violations, r.status) for r in rep} == {
        ("a", 0, "pass"),
        ("b", 1, "error"),
        ("c", 1, "warn"),
    }


def test_builds_differ_by_key_and_column(spark):
    schema = "trip_key string, a int, b double"
    nan = float("nan")
    left = spark.createDataFrame([("same", None, nan), ("other", 1, None), ("left", None, None)], schema)
    right = spark.createDataFrame([("same", None, nan), ("other", 2, 0.5), ("right", None, None)], schema)
    found = sorted(map(tuple, quality.compare_builds(left, right).collect()))
    assert found == [("left", "only_left", None), ("other", "changed", "a,b"), ("right", "only_right", None)]
    swapped = {(r.trip_key, r.status) for r in quality.compare_builds(right, left).collect()}
    assert swapped == {("left", "only_right"), ("other", "changed"), ("right", "only_left")}
    assert quality.compare_builds(left, left).count() == 0
