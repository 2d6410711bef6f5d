"""Property tests over generated bronze rows (all values are made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.rows import bronze, row
from tripmart.operators.cleaning import add_trip_key, clean_trips, trip_keys
from tripmart.operators.profiling import rule_failure_counts
from tripmart.operators.staging import quarantine_trips, stage_trips

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

minute = st.integers(min_value=0, max_value=60 * 24 * 30)
money = st.integers(min_value=-500, max_value=20000).map(lambda c: c / 100)


@st.composite
def trips(draw):
    start = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=draw(minute))
    return row(
        vendorid=draw(st.sampled_from([1, 2, 3, None])),
        tpep_pickup_datetime=start,
        tpep_dropoff_datetime=start + dt.timedelta(seconds=draw(st.integers(-60, 30000))),
        passenger_count=draw(st.sampled_from([None, 0, 1, 2, 9])),
        trip_distance=draw(st.sampled_from([0.0, 0.5, 3.0, 150.0, float("nan")])),
        pulocationid=draw(st.sampled_from([0, 1, 132, 265, 266])),
        dolocationid=draw(st.sampled_from([1, 138, 265])),
        total_amount=draw(money),
        fare_amount=draw(money),
        airport_fee=draw(st.sampled_from([None, 0.0, 1.75])),
    )


@SETTINGS
@given(st.lists(trips(), min_size=1, max_size=12))
def test_clean_keeps_one_valid_row_per_key(spark, rows):
    staged = stage_trips(bronze(spark, *rows))
    keys = {r.trip_key for r in trip_keys(staged).collect()}
    clean = clean_trips(staged).collect()
    assert sorted(r.trip_key for r in clean) == sorted(keys)
    # Every survivor comes whole from one valid input row.
    valid = {(r.vendor_id, r.pickup_at, r.dropoff_at, r.total_amount, r.fare_amount) for r in
             staged.collect()}
    assert all((c.vendor_id, c.pickup_at, c.dropoff_at, c.total_amount, c.fare_amount) in valid for c in clean)


@SETTINGS
@given(st.lists(trips(), min_size=1, max_size=12))
def test_quarantine_and_passing_rows_cover_the_input(spark, rows):
    staged = stage_trips(bronze(spark, *rows))
    counts = rule_failure_counts(staged).collect()
    assert sum(r.rows_in for r in counts) == len(rows)
    assert sum(r.rows_passing for r in counts) + quarantine_trips(staged).count() == len(rows)


@SETTINGS
@given(trips(), st.sampled_from(["vendorid", "pulocationid", "dolocationid", "total_amount"]))
def test_changing_a_key_input_changes_the_key(spark, base, field):
    from tripmart.schemas import BRONZE_SCHEMA

    names = BRONZE_SCHEMA.fieldNames()
    other = list(base)
    i = names.index(field)
    other[i] = (other[i] or 0) + 1 if field != "total_amount" else round(other[i] + 0.01, 2)
    staged = stage_trips(bronze(spark, base, tuple(other)))
    keys = [r.trip_key for r in add_trip_key(staged).collect()]
    assert len(keys) == 2 and keys[0] != keys[1]
