"""Approximate quantiles and distinct counts against brute-force exact answers."""

import bisect
import math

import pytest

from tests.compare import data_dir
from tripmart.jobs import marts
from tripmart.jobs.common import fact
from tripmart.sources.inputs import Inputs


def _rank_ok(values, got, q, n, slack=0.01):
    """``got`` is a value of ``values`` whose rank lies within ``slack * n`` of ``q * n``."""
    vals = sorted(values)
    if got is None:
        return not vals
    lo = bisect.bisect_left(vals, got)
    hi = bisect.bisect_right(vals, got)
    if lo == hi:
        return False
    target = q * n
    return (lo - slack * n - 1) <= target <= (hi + slack * n + 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_fare_quantiles(spark, scale):
    folder = data_dir(scale)
    got = {r.trip_date: r for r in marts.daily_fare_quantiles_job(spark, folder).collect()}
    by_day = {}
    for r in fact(Inputs(spark, folder)).select("pickup_date", "fare_amount", "trip_duration_min").collect():
        by_day.setdefault(r.pickup_date, []).append(r)
    assert set(got) == set(by_day)
    for day, rows in by_day.items():
        g = got[day]
        assert g.trips == len(rows)
        fares = [r.fare_amount for r in rows if r.fare_amount is not None and not math.isnan(r.fare_amount)]
        durs = [r.trip_duration_min for r in rows if r.trip_duration_min is not None]
        assert _rank_ok(fares, g.fare_p50, 0.5, len(fares))
        assert _rank_ok(fares, g.fare_p90, 0.9, len(fares))
        assert _rank_ok(durs, g.duration_p50, 0.5, len(durs))
        assert _rank_ok(durs, g.duration_p90, 0.9, len(durs))


def test_zone_duration_quantiles(spark):
    folder = data_dir("sf0.01")
    got = {r.pickup_location_id: r for r in marts.zone_duration_quantiles_job(spark, folder).collect()}
    by_zone = {}
    for r in fact(Inputs(spark, folder)).select("pickup_location_id", "trip_duration_min", "trip_distance").collect():
        by_zone.setdefault(r.pickup_location_id, []).append(r)
    assert set(got) == set(by_zone)
    for zone, rows in by_zone.items():
        g = got[zone]
        durs = [r.trip_duration_min for r in rows]
        dist = [r.trip_distance for r in rows]
        assert g.trips == len(rows)
        for q, v in ((0.25, g.duration_p25), (0.5, g.duration_p50), (0.75, g.duration_p75)):
            assert _rank_ok(durs, v, q, len(durs))
        assert _rank_ok(dist, g.distance_p50, 0.5, len(dist))


def test_weekly_profiles_merge_daily_sketches(spark):
    folder = data_dir("sf0.01")
    trips = fact(Inputs(spark, folder)).select(
        "pickup_date", "pickup_location_id", "dropoff_location_id", "fare_amount", "trip_duration_min"
    ).collect()
    got = {r.trip_date: r for r in marts.rolling_week_profile_job(spark, folder).collect()}
    assert set(got) == {r.pickup_date for r in trips}
    for day, g in got.items():
        week = [r for r in trips if 0 <= (day - r.pickup_date).days < 7]
        pairs = len({(r.pickup_location_id, r.dropoff_location_id) for r in week})
        assert g.trips == len(week) and abs(g.zone_pairs - pairs) <= 0.05 * pairs
        assert _rank_ok([r.fare_amount for r in week], g.fare_p50, 0.5, len(week))
        assert _rank_ok([r.trip_duration_min for r in week], g.duration_p90, 0.9, len(week))
