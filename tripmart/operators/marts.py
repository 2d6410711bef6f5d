"""Aggregate marts over the trip fact.

Every mart aggregates the fact first and joins lookups afterwards, so a join
only ever sees one row per group instead of one per trip. That keeps the join
small whatever the fact's size, and a hot zone (one zone may hold a large share
of all trips) is folded map-side by the partial aggregate instead of landing
in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import MONEY_TYPE, money_sum
from tripmart.functions.timeparts import hour_start, minute_start, zoneless

CARD_PAYMENT = 1


def _ratio(num, den):
    return (num.cast("double") / den.cast("double")).cast("double")


def daily_kpis(fact: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue, mean fare and the card share (0 to 100).

    NULL payment types count in the card share's denominator.
    """
    return (
        fact.groupBy(F.col("pickup_date").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("total_amount").cast(MONEY_TYPE)).alias("_rev"),
            F.sum(F.col("fare_amount").cast(MONEY_TYPE)).alias("_fare"),
            F.count("fare_amount").alias("_nfare"),
            F.count_if(F.col("payment_type_id") == CARD_PAYMENT).alias("_card"),
        )
        .select(
            "trip_date",
            "trips",
            F.col("_rev").cast("double").alias("total_revenue"),
            _ratio(F.col("_fare"), F.col("_nfare")).alias("avg_fare"),
            (F.lit(100.0) * _ratio(F.col("_card"), F.col("trips"))).alias("pct_paid_by_card"),
        )
    )


def hour_of_day(fact: DataFrame) -> DataFrame:
    """Trips per pickup hour and ISO weekday: at most 168 rows."""
    return fact.groupBy("pickup_hour", "pickup_dow").agg(F.count(F.lit(1)).alias("trips"))


def _zone_totals(fact: DataFrame, zone_col: str) -> DataFrame:
    return fact.groupBy(F.col(zone_col).alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )


def pickup_zone(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Per pickup zone in the lookup: borough, name, trips and revenue.

    Trips whose zone is not in the lookup drop out (inner join); zones sharing
    a name stay separate because the id is part of the key.
    """
    totals = _zone_totals(fact, "pickup_location_id")
    return totals.join(dim_zone, "zone_id", "inner").select(
        "zone_id", "borough", "zone_name", "trips", "revenue"
    )


def dropoff_zone(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Per dropoff zone in the lookup: borough, name, trips ending there and revenue."""
    totals = _zone_totals(fact, "dropoff_location_id")
    return totals.join(dim_zone, "zone_id", "inner").select(
        "zone_id", "borough", "zone_name", "trips", "revenue"
    )


def trip_sums(fact: DataFrame) -> DataFrame:
    """Additive sums per pickup date, hour and zone, from which the three core marts are made.

    They have at most one row per zone and hour, however many trips there are, and the sums
    of one month never change with another. Columns of ``fact`` named ``pickup_month`` stay.
    """
    month = ["pickup_month"] if "pickup_month" in fact.columns else []
    return fact.groupBy(*month, "pickup_date", "pickup_hour", "pickup_dow", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast(MONEY_TYPE)).alias("revenue"),
        F.sum(F.col("fare_amount").cast(MONEY_TYPE)).alias("fares"),
        F.count("fare_amount").alias("fared_trips"),
        F.count_if(F.col("payment_type_id") == CARD_PAYMENT).alias("card_trips"),
    )


def daily_kpis_of_sums(sums: DataFrame) -> DataFrame:
    """``daily_kpis`` from ``trip_sums``."""
    added = [F.sum(c).alias(c) for c in ("trips", "revenue", "fares", "fared_trips", "card_trips")]
    return (
        sums.groupBy(F.col("pickup_date").alias("trip_date"))
        .agg(*added)
        .select(
            "trip_date",
            "trips",
            F.col("revenue").cast("double").alias("total_revenue"),
            _ratio(F.col("fares"), F.col("fared_trips")).alias("avg_fare"),
            (F.lit(100.0) * _ratio(F.col("card_trips"), F.col("trips"))).alias("pct_paid_by_card"),
        )
    )


def hour_of_day_of_sums(sums: DataFrame) -> DataFrame:
    """``hour_of_day`` from ``trip_sums``."""
    return sums.groupBy("pickup_hour", "pickup_dow").agg(F.sum("trips").alias("trips"))


def pickup_zone_of_sums(sums: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """``pickup_zone`` from ``trip_sums``."""
    totals = sums.groupBy(F.col("pickup_location_id").alias("zone_id")).agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast("double").alias("revenue")
    )
    return totals.join(dim_zone, "zone_id").select("zone_id", "borough", "zone_name", "trips", "revenue")


def top_zones_by_borough(zone_mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` zones with most revenue in each borough; ties go to the lower zone id."""
    w = Window.partitionBy("borough").orderBy(F.col("revenue").desc(), F.col("zone_id").asc())
    return (
        zone_mart.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("borough", F.col("rank").cast("int"), "zone_id", "zone_name", "trips", "revenue")
    )


def borough_daily(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Daily trips and revenue per pickup borough; trips from unknown zones drop out."""
    per_zone = fact.groupBy(
        F.col("pickup_date").alias("trip_date"), F.col("pickup_location_id").alias("zone_id")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast(MONEY_TYPE)).alias("rev"))
    return (
        per_zone.join(dim_zone.select("zone_id", "borough"), "zone_id", "inner")
        .groupBy("trip_date", "borough")
        .agg(F.sum("trips").alias("trips"), F.sum("rev").cast("double").alias("revenue"))
    )


def zone_hour_profile(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone, ISO weekday and hour."""
    return fact.groupBy("pickup_location_id", "pickup_dow", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips")
    )


def zone_flow(fact: DataFrame) -> DataFrame:
    """Origin-destination pairs: trips, revenue and mean duration in minutes."""
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg(F.col("trip_duration_min").cast("double")).alias("avg_duration_min"),
    )


def _daily_sums(fact: DataFrame) -> DataFrame:
    """Additive per-day sums from which calendar roll-ups are computed."""
    return fact.groupBy(F.col("pickup_date").alias("date_key")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast(MONEY_TYPE)).alias("rev"),
        F.sum(F.col("fare_amount").cast(MONEY_TYPE)).alias("fare"),
        F.count("fare_amount").alias("nfare"),
        F.count_if(F.col("payment_type_id") == CARD_PAYMENT).alias("card"),
        F.sum("trip_duration_min").alias("dur"),
        F.count("trip_duration_min").alias("ndur"),
    )


def monthly_kpis(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar year and month of pickup, through the calendar dimension."""
    days = _daily_sums(fact).join(dim_date.select("date_key", "year", "month"), "date_key", "inner")
    return (
        days.groupBy("year", "month")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("rev").alias("rev"),
            F.sum("fare").alias("fare"),
            F.sum("nfare").alias("nfare"),
            F.sum("card").alias("card"),
        )
        .select(
            "year",
            "month",
            "trips",
            F.col("rev").cast("double").alias("total_revenue"),
            _ratio(F.col("fare"), F.col("nfare")).alias("avg_fare"),
            (F.lit(100.0) * _ratio(F.col("card"), F.col("trips"))).alias("pct_paid_by_card"),
        )
    )


def weekday_weekend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekday against weekend: days with trips, trips per day, revenue per trip, duration."""
    days = _daily_sums(fact).join(dim_date.select("date_key", "is_weekend"), "date_key", "inner")
    return (
        days.groupBy("is_weekend")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("trips").alias("trips"),
            F.sum("rev").alias("rev"),
            F.sum("dur").alias("dur"),
            F.sum("ndur").alias("ndur"),
        )
        .select(
            "is_weekend",
            "days",
            "trips",
            _ratio(F.col("trips"), F.col("days")).alias("trips_per_day"),
            _ratio(F.col("rev"), F.col("trips")).alias("revenue_per_trip"),
            _ratio(F.col("dur"), F.col("ndur")).alias("avg_duration_min"),
        )
    )


def payment_mix(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Per day and payment type: name, trips, revenue and share of the day's trips."""
    per_type = fact.groupBy(F.col("pickup_date").alias("trip_date"), "payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
    )
    names = dim_payment_type.select(
        F.col("payment_type_id").cast("bigint").alias("_pid"), "payment_type_name"
    )
    day = Window.partitionBy("trip_date")
    return (
        per_type.join(names, per_type["payment_type_id"] == names["_pid"], "left")
        .select(
            "trip_date",
            "payment_type_id",
            "payment_type_name",
            "trips",
            "revenue",
            (F.lit(100.0) * _ratio(F.col("trips"), F.sum("trips").over(day))).alias("pct_of_day"),
        )
    )


def vendor_rate_revenue(fact: DataFrame, dim_vendor: DataFrame, dim_rate_code: DataFrame) -> DataFrame:
    """Per vendor and rate code (NULLs grouped): names, trips, revenue and mean fare."""
    totals = fact.groupBy("vendor_id", "rate_code_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast(MONEY_TYPE)).alias("rev"),
        F.sum(F.col("fare_amount").cast(MONEY_TYPE)).alias("fare"),
        F.count("fare_amount").alias("nfare"),
    )
    v = dim_vendor.select(F.col("vendor_id").alias("_vid"), "vendor_name")
    r = dim_rate_code.select(F.col("rate_code_id").cast("bigint").alias("_rid"), "rate_code_name")
    return (
        totals.join(v, totals["vendor_id"] == v["_vid"], "left")
        .join(r, totals["rate_code_id"] == r["_rid"], "left")
        .select(
            "vendor_id",
            "rate_code_id",
            "vendor_name",
            "rate_code_name",
            "trips",
            F.col("rev").cast("double").alias("revenue"),
            _ratio(F.col("fare"), F.col("nfare")).alias("avg_fare"),
        )
    )


def airport_fee_daily(fact: DataFrame) -> DataFrame:
    """Per day: all trips, trips charged an airport fee, the fees' total and share."""
    charged = F.col("airport_fee") > 0
    return (
        fact.groupBy(F.col("pickup_date").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(charged).alias("fee_trips"),
            F.sum(F.when(charged, F.col("airport_fee").cast(MONEY_TYPE))).alias("_fee"),
        )
        .select(
            "trip_date",
            "trips",
            "fee_trips",
            F.coalesce(F.col("_fee").cast("double"), F.lit(0.0)).alias("fee_total"),
            _ratio(F.col("fee_trips"), F.col("trips")).alias("fee_share"),
        )
    )


def daily_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of fare and duration per day.

    ``percentile_approx`` keeps a mergeable sketch per group, so a day with a
    huge share of trips is summarised map-side rather than sorted in one task.
    With the default accuracy the rank error is at most 1/10000 of the day's rows.
    """
    fare = F.percentile_approx(
        F.when(~F.isnan("fare_amount"), F.col("fare_amount")), [0.5, 0.9], accuracy
    )
    dur = F.percentile_approx("trip_duration_min", [0.5, 0.9], accuracy)
    return (
        fact.groupBy(F.col("pickup_date").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"), fare.alias("_f"), dur.alias("_d"))
        .select(
            "trip_date",
            "trips",
            F.col("_f")[0].alias("fare_p50"),
            F.col("_f")[1].alias("fare_p90"),
            F.col("_d")[0].cast("bigint").alias("duration_p50"),
            F.col("_d")[1].cast("bigint").alias("duration_p90"),
        )
    )


def zone_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate duration quartiles and median distance per pickup zone."""
    dur = F.percentile_approx("trip_duration_min", [0.25, 0.5, 0.75], accuracy)
    dist = F.percentile_approx(
        F.when(~F.isnan("trip_distance"), F.col("trip_distance")), 0.5, accuracy
    )
    return (
        fact.groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), dur.alias("_d"), dist.alias("distance_p50"))
        .select(
            "pickup_location_id",
            "trips",
            F.col("_d")[0].cast("bigint").alias("duration_p25"),
            F.col("_d")[1].cast("bigint").alias("duration_p50"),
            F.col("_d")[2].cast("bigint").alias("duration_p75"),
            "distance_p50",
        )
    )


def approx_distinct_daily(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date: rows, and HyperLogLog estimates of distinct keys and zone pairs."""
    pair = F.xxhash64("pickup_location_id", "dropoff_location_id")
    return keyed.groupBy(F.to_date("pickup_at").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trip_key", rsd).alias("distinct_trips"),
        F.approx_count_distinct(pair, rsd).alias("distinct_pairs"),
    )


def tip_share(fact: DataFrame) -> DataFrame:
    """Per payment type and pickup hour: trips, fares, tips and tips as a percentage of fares.

    The share is NULL where the fares add up to zero.
    """
    totals = fact.groupBy("payment_type_id", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("fare_amount").cast(MONEY_TYPE)).alias("fare"),
        F.sum(F.col("tip_amount").cast(MONEY_TYPE)).alias("tip"),
    )
    return totals.select(
        "payment_type_id",
        "pickup_hour",
        "trips",
        F.col("fare").cast("double").alias("fare_total"),
        F.col("tip").cast("double").alias("tip_total"),
        F.when(F.col("fare") != 0, F.lit(100.0) * F.col("tip").cast("double") / F.col("fare").cast("double"))
        .alias("tip_share_pct"),
    )


# Average speed above which a trip's distance or times are implausible for a taxi.
MAX_PLAUSIBLE_MPH = 80.0


def speed_outliers(fact: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Per pickup zone and pickup month: trips, trips faster than ``max_mph`` on average, share.

    Speed is miles over elapsed hours from the exact pickup and dropoff times,
    a signal of meter faults that the validity rules do not catch.
    """
    from tripmart.functions.timeparts import elapsed_seconds

    hours = elapsed_seconds("pickup_at", "dropoff_at").cast("double") / 3600.0
    fast = (hours > 0) & (F.col("trip_distance") / hours > max_mph)
    counts = fact.groupBy(
        "pickup_location_id", F.trunc("pickup_date", "month").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"), F.count_if(fast).alias("fast_trips"))
    return counts.withColumn(
        "fast_pct", F.lit(100.0) * F.col("fast_trips").cast("double") / F.col("trips").cast("double")
    )


def pair_monthly_change(fact: DataFrame) -> DataFrame:
    """Per origin-destination pair and pickup month: trips, the previous month's trips and change.

    The previous calendar month counts 0 when the pair had no trips then; the
    percentage change is NULL in that case. A pair whose trips stop has a row with 0
    trips for the month after its last one, unless no pair has trips in that month.
    Each monthly count is stacked under its own month and the next, so no join is needed
    to compare them.
    """
    pair = ["pickup_location_id", "dropoff_location_id"]
    monthly = fact.groupBy(*pair, F.trunc("pickup_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    stacked = monthly.select(*pair, F.col("month").alias("pickup_month"), F.col("n").alias("trips"), none.alias("before"))
    following = monthly.select(*pair, F.add_months("month", 1), none, "n")
    served = monthly.select(F.col("month").alias("pickup_month")).distinct()
    trips, before = F.col("trips"), F.col("previous_trips")
    return (
        stacked.union(following)
        .groupBy(*pair, "pickup_month")
        .agg(F.sum("trips").alias("trips"), F.sum("before").alias("previous_trips"))
        .join(served, "pickup_month", "left_semi")
        .select(
            *pair,
            "pickup_month",
            "trips",
            "previous_trips",
            F.when(before > 0, F.lit(100.0) * (trips - before).cast("double") / before.cast("double")).alias("change_pct"),
        )
    )


# Days of history a zone's revenue is compared with, and how far it may stray.
TRAILING_DAYS = 28
OUTLIER_FACTOR = 3.0


def zone_revenue_outliers(fact: DataFrame, days: int = TRAILING_DAYS, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Pickup zone days whose revenue is above ``factor`` times, or below 1/``factor`` of, the
    zone's median daily revenue over the previous ``days`` days (days without trips do not count).

    The fact is first reduced to one row per zone and day, so the window over a zone's
    history holds at most one row per day however many trips the zone has.
    """
    daily = fact.groupBy("pickup_location_id", "pickup_date").agg(
        F.sum(F.col("total_amount").cast(MONEY_TYPE)).cast("double").alias("revenue")
    )
    history = (
        Window.partitionBy("pickup_location_id")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-days, -1)
    )
    scored = daily.withColumn("trailing_median", F.percentile("revenue", 0.5).over(history))
    high = F.col("revenue") > factor * F.col("trailing_median")
    low = F.col("revenue") < F.col("trailing_median") / factor
    return scored.where(F.col("trailing_median") > 0).where(high | low).select(
        "pickup_location_id",
        "pickup_date",
        "revenue",
        "trailing_median",
        F.when(high, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )


def busy_taxis(fact: DataFrame) -> DataFrame:
    """Per clock hour: the trips under way at any time in it, and the most at one instant.

    A trip is under way from its pickup until just before its dropoff, and counts in
    every hour it touches. Changes are summed per instant and then per minute, so no
    task sorts more than the instants of one minute, however busy the hour.
    """
    last = hour_start(F.col("dropoff_at") - F.expr("INTERVAL '0.000001' SECOND"))
    hours = F.sequence(hour_start("pickup_at"), last, F.expr("INTERVAL '1' HOUR"))
    under_way = fact.select("pickup_at", "dropoff_at", F.explode(hours).alias("hour_start"))
    begins = F.struct(F.greatest("pickup_at", "hour_start").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("dropoff_at").alias("at"), F.lit(-1).alias("change"))
    ends_now = F.col("dropoff_at") < F.col("hour_start") + F.expr("INTERVAL '1' HOUR")
    instants = (
        under_way.select("hour_start", F.inline(F.when(ends_now, F.array(begins, ends)).otherwise(F.array(begins))))
        .groupBy("hour_start", minute_start("at").alias("minute"), "at")
        .agg(F.count_if(F.col("change") > 0).alias("trips"), F.sum("change").alias("change"))
    )
    within = Window.partitionBy("hour_start", "minute").orderBy("at")
    minutes = (
        instants.withColumn("running", F.sum("change").over(within))
        .groupBy("hour_start", "minute")
        .agg(F.sum("trips").alias("trips"), F.sum("change").alias("change"), F.max("running").alias("highest"))
    )
    earlier = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (
        minutes.withColumn("peak", before + F.col("highest"))
        .groupBy("hour_start")
        .agg(F.sum("trips").alias("trips"), F.max("peak").alias("peak_trips"))
    )


def zone_versions(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Trips and revenue of each zone under the borough and name in force at pickup.

    ``periods`` are a zone lookup's versions with ``valid_from`` and ``valid_to``. Trips that
    no period covers are left out, and periods without trips count 0. Lookups are delivered
    rarely, so the few times at which any zone changes cut the trips into spans; these are
    summed per zone before the join.
    """
    changes = periods.select(F.explode(F.array("valid_from", "valid_to")).alias("at")).where("at IS NOT NULL")
    times = [r["at"] for r in changes.distinct().orderBy("at").collect()]
    at = F.lit(None).cast("timestamp_ntz")
    for time in times:
        at = F.when(F.col("pickup_at") >= zoneless(time), zoneless(time)).otherwise(at)
    sums = fact.groupBy(F.col("pickup_location_id").alias("trip_zone"), at.alias("at")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").cast(MONEY_TYPE)).alias("revenue")
    )
    within = (F.col("trip_zone") == F.col("zone_id")) & (F.col("at") >= F.col("valid_from"))
    within &= F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))
    return periods.join(sums, within, "left").groupBy(*periods.columns).agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )
