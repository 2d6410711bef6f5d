"""The incremental fact: marks, appends, merges, new columns and crash recovery."""

import datetime as dt
import time
import uuid

import pytest
from pyspark.sql import functions as F

from tests.rows import bronze, row
from tests.stages import most_stages
from tripmart.functions.keys import surrogate_key
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.staging import stage_trips
from tripmart.plans.fact import DuplicateKeyError, FactStore, load_fact
from tripmart.workspace import new_workspace


def _at(minute, **kw):
    t = dt.datetime(2024, 1, 15, 10, 0) + dt.timedelta(minutes=minute)
    return row(tpep_pickup_datetime=t, tpep_dropoff_datetime=t + dt.timedelta(minutes=20), **kw)


def _store(spark):
    return FactStore(spark, new_workspace(spark, "test_fact") + "/fct_trips")


def _load(store, spark, *rows):
    return load_fact(store, stage_trips(bronze(spark, *rows)), clean_trips, store.path + f"_stage/{uuid.uuid4().hex}")


def test_first_run_builds_then_rerun_adds_nothing(spark):
    s = _store(spark)
    _load(s, spark, _at(0), _at(5))
    _load(s, spark, _at(0), _at(5))
    assert s.read().count() == 2


def test_trip_exactly_at_the_mark_is_dropped(spark):
    s = _store(spark)
    _load(s, spark, _at(5))
    _load(s, spark, _at(5, total_amount=99.0), _at(6))
    got = sorted(r.total_amount for r in s.read().collect())
    assert got == [16.5, 16.5]


def test_correction_is_ignored_by_the_mark_but_applied_by_upsert(spark):
    s = _store(spark)
    _load(s, spark, _at(0))
    _load(s, spark, _at(0, passenger_count=3))
    assert s.read().first().passenger_count == 1
    s.upsert(clean_trips(stage_trips(bronze(spark, _at(0, passenger_count=3)))), s.path + "_up")
    assert [r.passenger_count for r in s.read().collect()] == [3]


def test_upsert_rejects_a_batch_repeating_a_key(spark):
    s = _store(spark)
    _load(s, spark, _at(0))
    batch = clean_trips(stage_trips(bronze(spark, _at(1))))
    with pytest.raises(DuplicateKeyError):
        s.upsert(batch.unionByName(batch), s.path + "_up")
    assert s.read().count() == 1


def test_new_model_column_is_null_for_stored_rows(spark):
    s = _store(spark)
    _load(s, spark, _at(0))
    st = stage_trips(bronze(spark, _at(0), _at(9, store_and_fwd_flag="Y")))
    load_fact(s, st, lambda x: clean_trips(x, ["store_and_fwd_flag"]), s.path + "_stage2")
    got = sorted((r.pickup_at.minute, r.store_and_fwd_flag) for r in s.read().collect())
    assert got == [(0, None), (9, "Y")]
    assert s.read().columns[-1] == "store_and_fwd_flag" and len(s.read().columns) == 24


def test_unfinished_load_is_replayed_from_its_recorded_mark(spark):
    s = _store(spark)
    _load(s, spark, _at(0))
    mark = s.mark()
    # A load that wrote part of its rows and died: its start record names the mark.
    part = clean_trips(stage_trips(bronze(spark, _at(30))))
    s._append_log("dead", "append", "started", mark, s.declared_columns())
    s._write(part.select(*s.read().columns), "append")
    assert s.pending() is not None
    info = _load(s, spark, _at(0), _at(10), _at(30))
    assert info["recovered"] is True
    assert sorted(r.pickup_at.minute for r in s.read().collect()) == [0, 10, 30]
    assert s.pending() is None


def test_append_new_columns_keeps_every_column(spark):
    from tripmart.plans.fact import append_new_columns

    old = spark.createDataFrame([(1, "a")], "k int, gone string")
    new = spark.createDataFrame([(2, "Y")], "k int, flag string")
    out = append_new_columns(old, new)
    assert out.columns == ["k", "gone", "flag"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", None), (2, None, "Y")]


def test_mark_comes_from_the_load_log_and_matches_the_data(spark):
    s = _store(spark)
    _load(s, spark, _at(0), _at(7))
    assert s.mark() == s.scan_mark() == dt.datetime(2024, 1, 15, 10, 7)
    _load(s, spark, _at(7), _at(3))
    assert s.mark() == s.scan_mark() == dt.datetime(2024, 1, 15, 10, 7)
    _load(s, spark, _at(9))
    assert s.mark() == s.scan_mark() == dt.datetime(2024, 1, 15, 10, 9)


def test_loads_record_the_months_they_touch(spark):
    s = _store(spark)
    jan, feb = _at(0), row(
        tpep_pickup_datetime=dt.datetime(2024, 2, 3, 8, 0),
        tpep_dropoff_datetime=dt.datetime(2024, 2, 3, 8, 30),
        month="02",
    )
    _load(s, spark, jan)
    assert s.touched_months() == ["2024-01"]
    _load(s, spark, jan, feb)
    assert s.touched_months() == ["2024-02"]
    assert s.read_months(["2024-02"]).count() == 1 and s.read().count() == 2
    _load(s, spark, jan, feb)
    assert s.touched_months() in ([], None)


def test_a_replay_that_dies_is_replayed_once_from_the_earliest_mark(spark):
    s = _store(spark)
    _load(s, spark, _at(0))
    first = s.mark()
    # Two loads died midway: the original one and a later replay attempt.
    s._append_log("dead-1", "append", "started", first, s.declared_columns())
    s._append_log("dead-2", "upsert", "started", first + dt.timedelta(minutes=5), s.declared_columns())
    assert s.pending()["run_id"] == "dead-1"
    info = _load(s, spark, _at(0), _at(3), _at(8))
    assert info["recovered"] is True and s.pending() is None
    assert sorted(r.pickup_at.minute for r in s.read().collect()) == [0, 3, 8]
    _load(s, spark, _at(0), _at(3), _at(8), _at(9))
    assert sorted(r.pickup_at.minute for r in s.read().collect()) == [0, 3, 8, 9]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_process_time_zone_does_not_move_the_mark(spark, monkeypatch, zone):
    s = _store(spark)
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        _load(s, spark, _at(0), _at(5))
        _load(s, spark, _at(0), _at(5), _at(60))
        assert s.read().count() == 3
    finally:
        monkeypatch.undo()
        time.tzset()


def test_skipped_hour_of_the_session_zone_keeps_keys_apart(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT explode(array(timestamp_ntz'2024-03-10 02:30:00', timestamp_ntz'2024-03-10 03:30:00')) t")
        assert times.select(surrogate_key(times, ["t"])).distinct().count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_upsert_that_died_during_the_swap_is_finished(spark, monkeypatch):
    s = _store(spark)
    _load(s, spark, _at(0), _at(5))

    def dies(df, mode, dynamic=False):
        # The stored month's rows are already gone when the job ends.
        month = df.limit(0).drop("pickup_month")
        month.write.mode("overwrite").parquet(f"{s.path}/pickup_month=2024-01")
        raise RuntimeError("executor lost")

    monkeypatch.setattr(s, "_write", dies)
    with pytest.raises(RuntimeError):
        s.upsert(clean_trips(stage_trips(bronze(spark, _at(0, passenger_count=3)))), s.path + "_up")
    again = FactStore(spark, s.path)
    _load(again, spark, _at(0), _at(5), _at(9))
    assert sorted(r.passenger_count for r in again.read().collect()) == [1, 1, 3]


def test_stored_trips_are_written_where_they_lie(spark):
    first, second = _store(spark), _store(spark)
    _load(first, spark, _at(0), _at(5))
    assert most_stages(spark, lambda: second.build(first.read())) == 1
    assert second.read().count() == 2
