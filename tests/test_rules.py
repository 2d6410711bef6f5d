"""Boundary rows for every validity rule, the trip key and the enrichment."""

import datetime as dt

import pytest

from tests.rows import BASE, bronze, row
from tripmart.operators.cleaning import clean_trips, trip_keys
from tripmart.operators.staging import flag_trips, quarantine_trips, stage_trips

NAN = float("nan")
T0 = BASE["tpep_pickup_datetime"]


def _kept(spark, **changes):
    staged = stage_trips(bronze(spark, row(**changes)))
    return clean_trips(staged).count() == 1


def test_base_row_is_kept_with_its_enrichment_and_key(spark):
    c = clean_trips(stage_trips(bronze(spark, row()))).collect()
    assert len(c) == 1
    r = c[0]
    assert (r.pickup_hour, r.pickup_dow, r.trip_duration_min) == (10, 1, 20)
    assert r.pickup_date == dt.date(2024, 1, 15)
    assert r.trip_key == "81f93c938ab288716446cf2403084a5b"


@pytest.mark.parametrize(
    "seconds,kept", [(1, True), (21600, True), (0, False), (-1, False), (21601, False)]
)
def test_duration_bounds(spark, seconds, kept):
    assert _kept(spark, tpep_dropoff_datetime=T0 + dt.timedelta(seconds=seconds)) is kept


@pytest.mark.parametrize("col", ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
def test_null_timestamp_drops(spark, col):
    assert not _kept(spark, **{col: None})


@pytest.mark.parametrize(
    "distance,kept", [(0.01, True), (100.0, True), (0.0, False), (100.01, False), (None, False), (NAN, False)]
)
def test_distance_bounds(spark, distance, kept):
    assert _kept(spark, trip_distance=distance) is kept


@pytest.mark.parametrize("col", ["fare_amount", "total_amount"])
@pytest.mark.parametrize("value,kept", [(0.0, True), (-0.01, False), (None, False), (NAN, False)])
def test_money_bounds(spark, col, value, kept):
    assert _kept(spark, **{col: value}) is kept


@pytest.mark.parametrize("value,kept", [(None, True), (1, True), (8, True), (0, False), (9, False)])
def test_passenger_bounds(spark, value, kept):
    assert _kept(spark, passenger_count=value) is kept


@pytest.mark.parametrize("col", ["pulocationid", "dolocationid"])
@pytest.mark.parametrize("value,kept", [(1, True), (265, True), (0, False), (266, False), (None, False)])
def test_location_bounds(spark, col, value, kept):
    assert _kept(spark, **{col: value}) is kept


@pytest.mark.parametrize(
    "pickup,kept",
    [
        (dt.datetime(2024, 1, 31, 23, 59, 59), True),
        (dt.datetime(2023, 12, 31, 23, 59, 59), False),
        (dt.datetime(2024, 2, 1, 0, 0, 0), False),
        (dt.datetime(2023, 1, 15, 10, 0, 0), False),
    ],
)
def test_pickup_must_lie_in_the_files_month(spark, pickup, kept):
    assert _kept(spark, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + dt.timedelta(minutes=20)) is kept


@pytest.mark.parametrize("col", ["vendorid", "ratecodeid", "payment_type"])
@pytest.mark.parametrize("value", [None, 99])
def test_codes_are_not_validated(spark, col, value):
    assert _kept(spark, **{col: value})


def test_partial_minutes_truncate(spark):
    r = row(
        tpep_pickup_datetime=dt.datetime(2024, 1, 15, 10, 0, 50),
        tpep_dropoff_datetime=dt.datetime(2024, 1, 15, 10, 2, 10),
    )
    assert clean_trips(stage_trips(bronze(spark, r))).first().trip_duration_min == 1


def test_sunday_is_iso_weekday_seven(spark):
    r = row(
        tpep_pickup_datetime=dt.datetime(2024, 1, 7, 10, 0),
        tpep_dropoff_datetime=dt.datetime(2024, 1, 7, 10, 20),
    )
    assert clean_trips(stage_trips(bronze(spark, r))).first().pickup_dow == 7


def test_durations_ignore_the_session_time_zone(spark):
    # 2024-03-10 02:00-03:00 does not exist in New York; zoneless times must not care.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = row(
            tpep_pickup_datetime=dt.datetime(2024, 3, 10, 1, 30),
            tpep_dropoff_datetime=dt.datetime(2024, 3, 10, 3, 30),
            month="03",
        )
        c = clean_trips(stage_trips(bronze(spark, r))).first()
        assert c.trip_duration_min == 120 and c.pickup_hour == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rows_differing_only_in_passengers_collapse_to_the_first(spark):
    staged = stage_trips(bronze(spark, row(passenger_count=2), row(passenger_count=1)))
    out = clean_trips(staged).collect()
    assert len(out) == 1 and out[0].passenger_count == 1


def test_rows_differing_in_total_stay_apart(spark):
    staged = stage_trips(bronze(spark, row(), row(total_amount=16.75)))
    assert clean_trips(staged).count() == 2


def test_filtering_comes_before_dedup(spark):
    staged = stage_trips(bronze(spark, row(trip_distance=0.0), row()))
    out = clean_trips(staged).collect()
    assert len(out) == 1 and out[0].trip_distance == 3.0


def test_exact_repeats_collapse(spark):
    staged = stage_trips(bronze(spark, row(), row(), row()))
    assert clean_trips(staged).count() == 1


def test_keys_differ_for_null_and_text_null(spark):
    keys = trip_keys(stage_trips(bronze(spark, row(vendorid=None), row()))).collect()
    assert len({k.trip_key for k in keys}) == 2


def test_flags_are_false_not_null(spark):
    flags = flag_trips(stage_trips(bronze(spark, row(trip_distance=None, tpep_pickup_datetime=None)))).first()
    assert flags.valid_distance is False and flags.valid_duration is False and flags.in_partition is False
    assert flags.valid_fare is True


def test_quarantine_lists_failed_rules_in_order(spark):
    bad = row(trip_distance=0.0, passenger_count=9, pulocationid=0)
    q = quarantine_trips(stage_trips(bronze(spark, bad, row()))).collect()
    assert len(q) == 1
    assert q[0].failed_rules == ["valid_distance", "valid_passengers", "valid_locations"]
