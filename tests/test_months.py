"""Months of the fact: replaced whole, loaded in any order, tested and summed one by one."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.rows import bronze, row
from tripmart.jobs.refresh import same_content
from tripmart.operators import marts
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.marts import zone_versions
from tripmart.operators.staging import stage_trips
from tripmart.plans.fact import FactStore, load_fact, load_new_months, reload_months
from tripmart.plans.history import LookupHistory
from tripmart.plans.refresh import MARTS, Warehouse, refresh, republish_months
from tripmart.schemas import LOOKUP_SCHEMAS
from tripmart.sources.bronze import create_bronze_table, promote, read_bronze, read_bronze_table
from tripmart.workspace import new_database, new_workspace


def trip(month, day=5, **changes):
    at = dt.datetime(2024, month, day, 9, day)
    times = {"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + dt.timedelta(minutes=9)}
    return row(**times, month=f"{month:02d}", **changes)


def staged(spark, *rows):
    return stage_trips(bronze(spark, *rows))


def days(store):
    return sorted((r.pickup_at.month, r.pickup_at.day) for r in store.read().collect())


def test_months_load_in_any_order_and_a_reload_replaces_them(spark):
    work = new_workspace(spark, "test_months")
    store = FactStore(spark, f"{work}/fct_trips")
    march, january = [trip(3), trip(3, 6), trip(3, 6)], [trip(1)]
    assert load_new_months(store, staged(spark, *march), clean_trips, f"{work}/1") == ["2024-03"]
    assert load_new_months(store, staged(spark, *march, *january), clean_trips, f"{work}/2") == ["2024-01"]
    assert load_new_months(store, staged(spark, *march, *january), clean_trips, f"{work}/3") == []
    assert days(store) == [(1, 5), (3, 5), (3, 6)]

    reload_months(store, staged(spark, trip(3, 7), trip(1, 9)), ["2024-03"], clean_trips, f"{work}/4")
    assert days(store) == [(1, 5), (3, 7)]
    reload_months(store, staged(spark, trip(3, fare_amount=-1.0)), ["2024-03"], clean_trips, f"{work}/5")
    assert days(store) == [(1, 5)] and store.mark() == dt.datetime(2024, 1, 5, 9, 5)
    with pytest.raises(ValueError):
        store.replace_months(clean_trips(staged(spark, trip(2))), ["2024-03"], f"{work}/6")


def test_a_replacement_that_died_is_finished_by_the_next_load(spark, monkeypatch):
    work = new_workspace(spark, "test_months")
    store = FactStore(spark, f"{work}/fct_trips")
    load_fact(store, staged(spark, trip(1), trip(2)), clean_trips, f"{work}/1")

    def dies(*args, **kwargs):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(store, "_write", dies)
    with pytest.raises(RuntimeError):
        reload_months(store, staged(spark, trip(1, 8)), ["2024-01"], clean_trips, f"{work}/2")
    again = FactStore(spark, store.path)
    load_fact(again, staged(spark, trip(1, 8), trip(2)), clean_trips, f"{work}/3")
    assert days(again) == [(1, 8), (2, 5)]


def warehouse_with_lookups(spark):
    rows = {
        "taxi_zones": [(132, "Queens", "Field", "Air"), (138, "Queens", "Strip", "Air")],
        "vendor_codes": [(1, "One")],
        "payment_codes": [(1, "Card")],
        "rate_codes": [(1, "Standard")],
    }
    lookups = {name: spark.createDataFrame(r, LOOKUP_SCHEMAS[name]) for name, r in rows.items()}
    work = new_workspace(spark, "test_warehouse")
    return Warehouse(f"{work}/warehouse", new_database(spark, "test", work)), lookups


def marts_of(fact, zones):
    return {
        "agg_daily_kpis": marts.daily_kpis(fact),
        "agg_pickup_zone": marts.pickup_zone(fact, zones),
        "agg_hour_of_day": marts.hour_of_day(fact),
    }


def test_refreshes_read_only_new_months_and_marts_equal_a_full_rebuild(spark):
    warehouse, lookups = warehouse_with_lookups(spark)
    first = [trip(1), trip(1, 6, payment_type=None), trip(2, total_amount=0.1)]
    refresh(spark, bronze(spark, *first), lookups, warehouse)
    trips = bronze(spark, *first, trip(3, pulocationid=138), trip(1, 9))
    steps = {r.step: r.status for r in refresh(spark, trips, lookups, warehouse).collect()}
    assert {name for name, status in steps.items() if status != "ok"} == {"fct_trips"} and steps["fct_trips"] == "warn"
    # The mark drops the late January trip, and only March was summed and tested again.
    assert spark.table(f"{warehouse.database}.fct_trips").count() == 4
    for table in (warehouse.trip_sums(spark), warehouse.trip_codes(spark), warehouse.key_tests(spark)):
        january, february, march = [run for _, (_, run) in sorted(table._current().items())]
        assert january == february < march

    republish_months(spark, trips, ["2024-01"], warehouse)
    before = warehouse.read(spark, "fct_trips").collect()
    republish_months(spark, trips, ["2024-01"], warehouse)
    fact = warehouse.read(spark, "fct_trips")
    assert fact.count() == 5 and sorted(map(str, fact.collect())) == sorted(map(str, before))
    full = marts_of(fact, warehouse.read(spark, "dim_zone"))
    assert all(same_content(full[name], spark.table(f"{warehouse.database}.{name}")) for name in MARTS)


def test_a_failed_dimension_skips_only_what_reads_it(spark):
    warehouse, lookups = warehouse_with_lookups(spark)
    lookups["taxi_zones"] = lookups["taxi_zones"].union(lookups["taxi_zones"])
    steps = {r.step: r.status for r in refresh(spark, bronze(spark, trip(1)), lookups, warehouse).collect()}
    assert steps["stg_taxi_zones"] == "error"
    assert [steps[n] for n in ("dim_zone", "agg_pickup_zone")] == ["skipped"] * 2
    assert [steps[n] for n in ("dim_vendor", "agg_daily_kpis", "agg_hour_of_day")] == ["ok"] * 3


def test_lookup_history_keeps_changes_only(spark):
    history = LookupHistory(spark, f"{new_workspace(spark, 'test_history')}/zones", "id")
    may, june, july = (dt.datetime(2024, m, 1) for m in (5, 6, 7))

    def deliver(at, *rows):
        return history.record(spark.createDataFrame(rows, "id int, name string"), at)

    assert deliver(may, (1, "a"), (2, None), (3, "c")) == 3
    assert deliver(june, (1, "a"), (2, None), (3, "C")) == 1 == deliver(july, (1, "a"), (3, "C"))
    assert deliver(july, (1, "a"), (3, "C")) == 0
    assert sorted(map(tuple, history.periods().collect())) == [
        (1, may, None, "a"), (2, may, july, None), (3, may, june, "c"), (3, june, None, "C"),
    ]
    assert deliver(dt.datetime(2024, 8, 1), (1, "a"), (2, None), (3, "C")) == 1
    trips = spark.createDataFrame([(3, june, 1.5), (3, may, 2.0), (2, july, 9.0), (7, may, 9.0)], "pickup_location_id int, pickup_at timestamp_ntz, total_amount double")
    found = zone_versions(trips, history.periods().withColumnRenamed("id", "zone_id"))
    assert sorted((r.zone_id, r.valid_from.month, r.trips, r.revenue) for r in found.collect()) == [
        (1, 5, 0, 0.0), (2, 5, 0, 0.0), (2, 8, 0, 0.0), (3, 5, 1, 2.0), (3, 6, 1, 1.5),
    ]


def test_same_content_counts_repeats_and_tells_nulls_apart(spark):
    def frame(*rows):
        return spark.createDataFrame(list(rows), "a bigint, b bigint, x double")

    rows = [(1, None, 0.5), (None, 2, float("nan")), (1, None, 0.5)]
    assert same_content(frame(*rows), frame(*reversed(rows)).repartition(3))
    assert same_content(frame((1, 1, 0.0)), frame((1, 1, -0.0)))
    assert not same_content(frame(*rows), frame(*rows[:2]))
    assert not same_content(frame(*rows), frame(*rows[:2], rows[1]))
    assert not same_content(frame((1, None, 0.5)), frame((None, 1, 0.5)))
    assert same_content(frame(), frame()) and not same_content(frame(), frame((None, None, None)))
