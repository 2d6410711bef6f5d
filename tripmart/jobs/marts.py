"""Jobs that build and store the fact, the dimensions and the marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.common import DIM_DATE_SQL, DIM_ZONE_SQL, FACT_SQL, dims, fact, require_key
from tripmart.operators import marts
from tripmart.operators.forecast import forecast_last_month, zone_hours
from tripmart.operators.profiling import daily_profile, preview, rolling_profile
from tripmart.operators.quality import DataTestError, accepted_values
from tripmart.plans.fact import FactStore
from tripmart.plans.monthly import MonthlyTable
from tripmart.plans.tables import save_table, write_table
from tripmart.sources.inputs import Inputs
from tripmart.workspace import new_workspace

log = logging.getLogger(__name__)


def build_fact_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the fact: stored, read back, and its key tested after the write."""
    inputs = Inputs(spark, folder)
    store = FactStore(spark, f"{new_workspace(spark, 'fct_trips')}/fct_trips")
    store.build(fact(inputs))
    stored = store.read()
    require_key(stored, "trip_key", "fct_trips")
    return stored


def _stored_dim(spark: SparkSession, folder: str, name: str, key: str) -> DataFrame:
    plan = dims(spark, Inputs(spark, folder))[name]
    stored = write_table(plan, f"{new_workspace(spark, name)}/{name}")
    require_key(stored, key, name)
    return stored


def dim_zone_job(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension as a full-refresh table, its id tested not NULL and unique."""
    return _stored_dim(spark, folder, "dim_zone", "zone_id")


def dim_vendor_job(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor dimension as a full-refresh table, its id tested not NULL and unique."""
    return _stored_dim(spark, folder, "dim_vendor", "vendor_id")


def dim_rate_code_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rate-code dimension as a full-refresh table, its id tested not NULL and unique."""
    return _stored_dim(spark, folder, "dim_rate_code", "rate_code_id")


def dim_payment_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """The payment dimension; its id is also tested against the accepted set 0 to 6."""
    stored = _stored_dim(spark, folder, "dim_payment_type", "payment_type_id")
    if accepted_values(stored, "payment_type_id").limit(1).count():
        raise DataTestError("dim_payment_type.payment_type_id has ids outside 0 to 6")
    return stored


def dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar as a full-refresh table, tested to cover the fact's pickup dates.

    Dates outside it are logged: they point at clock faults, or at a calendar to extend.
    """
    stored = _stored_dim(spark, folder, "dim_date", "date_key")
    dates = fact(Inputs(spark, folder)).groupBy(F.col("pickup_date").alias("date_key")).count()
    for r in dates.join(stored, "date_key", "left_anti").orderBy("date_key").limit(100).collect():
        log.warning("dim_date lacks %s, the pickup date of %d trips", r["date_key"], r["count"])
    return stored


def stored_fact(spark: SparkSession, inputs: Inputs, job: str) -> DataFrame:
    """Build the fact into a fresh workspace and return it read back.

    Marts are computed from the stored fact, so the cleaning plan runs once
    and every later scan (the mart, its count test) reads the stored files.
    """
    store = FactStore(spark, f"{new_workspace(spark, job)}/fct_trips")
    store.build(fact(inputs))
    return store.read()


def _stored_mart(name: str, build, fact_df: DataFrame) -> DataFrame:
    """Write ``build(fact)`` as a full refresh and test its summed trips against the fact.

    The count comes from its own scan of the stored fact: a count observed while
    the mart is computed could be applied twice if an executor is lost and a
    stage re-runs.
    """
    spark = fact_df.sparkSession
    stored = write_table(build(fact_df), f"{new_workspace(spark, name)}/{name}")
    total = stored.agg(F.sum("trips")).first()[0]
    rows = fact_df.count()
    if total is not None and total != rows:
        raise DataTestError(f"{name}: sum(trips)={total} but the fact has {rows} rows")
    return stored


def daily_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs stored as a full refresh and tested against the fact's row count."""
    f = stored_fact(spark, Inputs(spark, folder), "daily_kpis")
    return _stored_mart("agg_daily_kpis", marts.daily_kpis, f)


def pickup_zone_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup zone, stored and tested against the fact's count."""
    inputs = Inputs(spark, folder)
    zones = dims(spark, inputs)["dim_zone"]
    f = stored_fact(spark, inputs, "pickup_zone_mart")
    return _stored_mart("agg_pickup_zone", lambda x: marts.pickup_zone(x, zones), f)


def hour_of_week_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup hour and ISO weekday, stored and tested against the fact's count."""
    f = stored_fact(spark, Inputs(spark, folder), "hour_of_week_mart")
    return _stored_mart("agg_hour_of_day", marts.hour_of_day, f)


def rolling_week_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each day the week ending with it, from stored daily summaries of the fact."""
    work = new_workspace(spark, "rolling_week")
    store = FactStore(spark, f"{work}/fct_trips")
    store.build(fact(Inputs(spark, folder)))
    profiles = MonthlyTable(store, f"{work}/daily_profile", daily_profile)
    profiles.update()
    return rolling_profile(profiles.read(), days=7)


def kpi_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five earliest days of the daily KPIs, in date order."""
    return preview(marts.daily_kpis(fact(Inputs(spark, folder))), 5, ["trip_date"])


def borough_daily_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips and revenue per pickup borough of the zone lookup."""
    inputs = Inputs(spark, folder)
    return marts.borough_daily(fact(inputs), dims(spark, inputs)["dim_zone"])


def zone_hour_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup zone, ISO weekday and hour."""
    return marts.zone_hour_profile(fact(Inputs(spark, folder)))


def zone_flow_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup and dropoff zone pair."""
    return marts.zone_flow(fact(Inputs(spark, folder)))


def monthly_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month of pickup: trips, revenue, mean fare and card share."""
    inputs = Inputs(spark, folder)
    return marts.monthly_kpis(fact(inputs), dims(spark, inputs)["dim_date"])


def weekday_weekend_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday against weekend: days, trips per day, revenue per trip, duration."""
    inputs = Inputs(spark, folder)
    return marts.weekday_weekend(fact(inputs), dims(spark, inputs)["dim_date"])


def top_pickup_zones_by_borough_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five pickup zones with the most revenue in each borough."""
    inputs = Inputs(spark, folder)
    zone_mart = marts.pickup_zone(fact(inputs), dims(spark, inputs)["dim_zone"])
    return marts.top_zones_by_borough(zone_mart, 5)


def payment_mix_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and payment type: name, trips, revenue and share of the day's trips."""
    inputs = Inputs(spark, folder)
    return marts.payment_mix(fact(inputs), dims(spark, inputs)["dim_payment_type"])


def revenue_by_vendor_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and mean fare per vendor and rate code, with their names."""
    inputs = Inputs(spark, folder)
    d = dims(spark, inputs)
    return marts.vendor_rate_revenue(fact(inputs), d["dim_vendor"], d["dim_rate_code"])


def dropoff_zone_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips ending in each zone of the lookup, with their revenue."""
    inputs = Inputs(spark, folder)
    return marts.dropoff_zone(fact(inputs), dims(spark, inputs)["dim_zone"])


def airport_fee_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: all trips, trips charged an airport fee, the fees' total and share."""
    return marts.airport_fee_daily(fact(Inputs(spark, folder)))


def daily_fare_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of fare and duration per day."""
    return marts.daily_quantiles(fact(Inputs(spark, folder)))


def zone_duration_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration quartiles and median distance per pickup zone."""
    return marts.zone_quantiles(fact(Inputs(spark, folder)))


def tip_share_by_payment_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tips as a share of fares per payment type and pickup hour."""
    return marts.tip_share(fact(Inputs(spark, folder)))


def trip_speed_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with an implausible average speed per pickup zone and month."""
    return marts.speed_outliers(fact(Inputs(spark, folder)))


def zone_pair_monthly_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change in trips per origin-destination pair."""
    return marts.pair_monthly_change(fact(Inputs(spark, folder)))


def zone_daily_revenue_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zone days whose revenue strays far from the zone's trailing four-week median."""
    return marts.zone_revenue_outliers(fact(Inputs(spark, folder)))


MART_TABLES = ("agg_daily_kpis", "agg_pickup_zone", "agg_hour_of_day")
DIM_TABLES = ("dim_zone", "dim_vendor", "dim_payment_type", "dim_rate_code", "dim_date")


def mart_plans(spark: SparkSession, inputs: Inputs, fact_df: DataFrame) -> dict:
    """The three marts as plans over a fact."""
    zone = dims(spark, inputs)["dim_zone"]
    return {
        "agg_daily_kpis": marts.daily_kpis(fact_df),
        "agg_pickup_zone": marts.pickup_zone(fact_df, zone),
        "agg_hour_of_day": marts.hour_of_day(fact_df),
    }


def write_marts(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Replace the three marts and five dimensions in ``database``; rows per table read back.

    The fact is stored once and read back, so the three marts share one scan
    of it instead of each re-running the cleaning plan.
    """
    inputs = Inputs(spark, folder)
    store = FactStore(spark, f"{new_workspace(spark, 'fct_trips')}/fct_trips")
    store.build(fact(inputs))
    stored_fact = store.read()
    tables = dict(dims(spark, inputs))
    tables.update(mart_plans(spark, inputs, stored_fact))
    counts = []
    for name in MART_TABLES + DIM_TABLES:
        back = save_table(tables[name], database, name)
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def busy_taxis_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis that carry passengers at the same time, per clock hour."""
    return marts.busy_taxis(fact(Inputs(spark, folder)))


def forecast_zone_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    """The last month's pickups per zone and hour, forecast from the months before it."""
    hours = zone_hours(fact(Inputs(spark, folder)))
    return forecast_last_month(write_table(hours, f"{new_workspace(spark, 'zone_demand')}/zone_hours"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above; see tripmart.jobs.common.

MONEY = "DECIMAL(28, 2)"

BUILD_FACT_TRIPS_SQL = FACT_SQL
DIM_DATE_TABLE_SQL = DIM_DATE_SQL
DIM_ZONE_TABLE_SQL = DIM_ZONE_SQL
DIM_VENDOR_SQL = "SELECT vendor_id, vendor_name FROM vendor_codes"
DIM_PAYMENT_TYPE_SQL = "SELECT payment_type_id, payment_type_name FROM payment_codes"
DIM_RATE_CODE_SQL = "SELECT rate_code_id, rate_code_name FROM rate_codes"

DAILY_KPIS_SQL = f"""
SELECT pickup_date AS trip_date, count(*) AS trips,
       CAST(sum(CAST(total_amount AS {MONEY})) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(fare_amount AS {MONEY})) AS DOUBLE) / count(fare_amount) AS avg_fare,
       100.0 * count(*) FILTER (WHERE payment_type_id = 1) / count(*) AS pct_paid_by_card
FROM ({FACT_SQL}) f GROUP BY pickup_date
"""

PICKUP_ZONE_MART_SQL = f"""
SELECT z.zone_id, z.borough, z.zone_name, count(*) AS trips,
       CAST(sum(CAST(f.total_amount AS {MONEY})) AS DOUBLE) AS revenue
FROM ({FACT_SQL}) f JOIN ({DIM_ZONE_SQL}) z ON f.pickup_location_id = z.zone_id
GROUP BY z.zone_id, z.borough, z.zone_name
"""

DROPOFF_ZONE_MART_SQL = PICKUP_ZONE_MART_SQL.replace("f.pickup_location_id", "f.dropoff_location_id")

HOUR_OF_WEEK_MART_SQL = f"""
SELECT pickup_hour, pickup_dow, count(*) AS trips FROM ({FACT_SQL}) f GROUP BY 1, 2
"""

KPI_PREVIEW_SQL = f"SELECT * FROM ({DAILY_KPIS_SQL}) d ORDER BY trip_date LIMIT 5"

BOROUGH_DAILY_KPIS_SQL = f"""
SELECT f.pickup_date AS trip_date, z.borough, count(*) AS trips,
       CAST(sum(CAST(f.total_amount AS {MONEY})) AS DOUBLE) AS revenue
FROM ({FACT_SQL}) f JOIN ({DIM_ZONE_SQL}) z ON f.pickup_location_id = z.zone_id
GROUP BY 1, 2
"""

ZONE_HOUR_PROFILE_SQL = f"""
SELECT pickup_location_id, pickup_dow, pickup_hour, count(*) AS trips FROM ({FACT_SQL}) f GROUP BY 1, 2, 3
"""

ZONE_FLOW_MATRIX_SQL = f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       CAST(sum(CAST(total_amount AS {MONEY})) AS DOUBLE) AS revenue,
       avg(CAST(trip_duration_min AS DOUBLE)) AS avg_duration_min
FROM ({FACT_SQL}) f GROUP BY 1, 2
"""

MONTHLY_KPIS_SQL = f"""
SELECT d.year, d.month, count(*) AS trips,
       CAST(sum(CAST(f.total_amount AS {MONEY})) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(f.fare_amount AS {MONEY})) AS DOUBLE) / count(f.fare_amount) AS avg_fare,
       100.0 * count(*) FILTER (WHERE f.payment_type_id = 1) / count(*) AS pct_paid_by_card
FROM ({FACT_SQL}) f JOIN ({DIM_DATE_SQL}) d ON f.pickup_date = d.date_key
GROUP BY 1, 2
"""

WEEKDAY_WEEKEND_KPIS_SQL = f"""
SELECT d.is_weekend, count(DISTINCT f.pickup_date) AS days, count(*) AS trips,
       count(*) / count(DISTINCT f.pickup_date) AS trips_per_day,
       CAST(sum(CAST(f.total_amount AS {MONEY})) AS DOUBLE) / count(*) AS revenue_per_trip,
       avg(CAST(f.trip_duration_min AS DOUBLE)) AS avg_duration_min
FROM ({FACT_SQL}) f JOIN ({DIM_DATE_SQL}) d ON f.pickup_date = d.date_key
GROUP BY 1
"""

TOP_PICKUP_ZONES_BY_BOROUGH_SQL = f"""
SELECT borough, CAST(rnk AS INTEGER) AS rank, zone_id, zone_name, trips, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY borough ORDER BY revenue DESC, zone_id ASC) AS rnk
  FROM ({PICKUP_ZONE_MART_SQL}) m) r
WHERE rnk <= 5
"""

PAYMENT_MIX_DAILY_SQL = f"""
SELECT t.trip_date, t.payment_type_id, p.payment_type_name, t.trips, t.revenue,
       100.0 * t.trips / sum(t.trips) OVER (PARTITION BY t.trip_date) AS pct_of_day
FROM (SELECT pickup_date AS trip_date, payment_type_id, count(*) AS trips,
             CAST(sum(CAST(total_amount AS {MONEY})) AS DOUBLE) AS revenue
      FROM ({FACT_SQL}) f GROUP BY 1, 2) t
LEFT JOIN payment_codes p ON t.payment_type_id = p.payment_type_id
"""

REVENUE_BY_VENDOR_RATE_SQL = f"""
SELECT f.vendor_id, f.rate_code_id, v.vendor_name, r.rate_code_name, count(*) AS trips,
       CAST(sum(CAST(f.total_amount AS {MONEY})) AS DOUBLE) AS revenue,
       CAST(sum(CAST(f.fare_amount AS {MONEY})) AS DOUBLE) / count(f.fare_amount) AS avg_fare
FROM ({FACT_SQL}) f
LEFT JOIN vendor_codes v ON f.vendor_id = v.vendor_id
LEFT JOIN rate_codes r ON f.rate_code_id = r.rate_code_id
GROUP BY 1, 2, 3, 4
"""

AIRPORT_FEE_KPIS_SQL = f"""
SELECT pickup_date AS trip_date, count(*) AS trips, count(*) FILTER (WHERE airport_fee > 0) AS fee_trips,
       coalesce(CAST(sum(CAST(airport_fee AS {MONEY})) FILTER (WHERE airport_fee > 0) AS DOUBLE), 0.0)
         AS fee_total,
       count(*) FILTER (WHERE airport_fee > 0) / count(*) AS fee_share
FROM ({FACT_SQL}) f GROUP BY 1
"""

TIP_SHARE_BY_PAYMENT_HOUR_SQL = f"""
SELECT payment_type_id, pickup_hour, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS {MONEY})) AS DOUBLE) AS fare_total,
       CAST(sum(CAST(tip_amount AS {MONEY})) AS DOUBLE) AS tip_total,
       CASE WHEN sum(CAST(fare_amount AS {MONEY})) <> 0
            THEN 100.0 * CAST(sum(CAST(tip_amount AS {MONEY})) AS DOUBLE)
                 / CAST(sum(CAST(fare_amount AS {MONEY})) AS DOUBLE) END AS tip_share_pct
FROM ({FACT_SQL}) f GROUP BY 1, 2
"""

TRIP_SPEED_OUTLIERS_SQL = f"""
SELECT pickup_location_id, CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE secs > 0 AND trip_distance / (secs / 3600.0) > 80.0) AS fast_trips,
       100.0 * count(*) FILTER (WHERE secs > 0 AND trip_distance / (secs / 3600.0) > 80.0) / count(*) AS fast_pct
FROM (SELECT *, CAST((epoch_us(dropoff_at) - epoch_us(pickup_at)) // 1000000 AS DOUBLE) AS secs
      FROM ({FACT_SQL}) f) x
GROUP BY 1, 2
"""

ZONE_PAIR_MONTHLY_CHANGE_SQL = f"""
WITH m AS (
  SELECT pickup_location_id, dropoff_location_id, CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month,
         count(*) AS trips
  FROM ({FACT_SQL}) f GROUP BY 1, 2, 3)
SELECT coalesce(a.pickup_location_id, b.pickup_location_id) AS pickup_location_id,
       coalesce(a.dropoff_location_id, b.dropoff_location_id) AS dropoff_location_id,
       coalesce(a.pickup_month, CAST(b.pickup_month + INTERVAL 1 MONTH AS DATE)) AS month,
       coalesce(a.trips, 0) AS trips, coalesce(b.trips, 0) AS previous_trips,
       CASE WHEN b.trips > 0 THEN 100.0 * (coalesce(a.trips, 0) - b.trips) / b.trips END AS change_pct
FROM m a FULL JOIN m b
  ON a.pickup_location_id = b.pickup_location_id AND a.dropoff_location_id = b.dropoff_location_id
 AND b.pickup_month = CAST(a.pickup_month - INTERVAL 1 MONTH AS DATE)
WHERE coalesce(a.pickup_month, CAST(b.pickup_month + INTERVAL 1 MONTH AS DATE)) IN (SELECT pickup_month FROM m)
"""

ZONE_DAILY_REVENUE_OUTLIERS_SQL = f"""
WITH d AS (
  SELECT pickup_location_id, pickup_date, CAST(sum(CAST(total_amount AS {MONEY})) AS DOUBLE) AS revenue
  FROM ({FACT_SQL}) f GROUP BY 1, 2),
s AS (
  SELECT *, quantile_cont(revenue, 0.5) OVER (
      PARTITION BY pickup_location_id ORDER BY pickup_date
      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS trailing_median
  FROM d)
SELECT pickup_location_id, pickup_date, revenue, trailing_median,
       CASE WHEN revenue > 3.0 * trailing_median THEN 'high' ELSE 'low' END AS direction
FROM s
WHERE trailing_median > 0 AND (revenue > 3.0 * trailing_median OR revenue < trailing_median / 3.0)
"""

BUSY_TAXIS_HOURLY_SQL = f"""
WITH h AS (
  SELECT trip_key, pickup_at, dropoff_at,
         unnest(generate_series(date_trunc('hour', pickup_at), dropoff_at - INTERVAL 1 MICROSECOND,
                                INTERVAL 1 HOUR)) AS hour_start
  FROM ({FACT_SQL}) f),
n AS (
  SELECT a.hour_start, a.trip_key, count(*) AS together
  FROM h a JOIN h b ON a.hour_start = b.hour_start
   AND b.pickup_at <= greatest(a.pickup_at, a.hour_start) AND b.dropoff_at > greatest(a.pickup_at, a.hour_start)
  GROUP BY 1, 2)
SELECT hour_start, count(*) AS trips, max(together) AS peak_trips FROM n GROUP BY 1
"""
