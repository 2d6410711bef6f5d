"""Plans shared by several jobs: staged trips, the silver trips and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import clean_trips, fact_rows
from tripmart.operators.dimensions import dim_date, dim_payment_type, dim_rate_code, dim_vendor, dim_zone
from tripmart.operators.quality import DataTestError
from tripmart.operators.staging import stage_trips
from tripmart.sources.inputs import Inputs


def staged(inputs: Inputs, periods=None) -> DataFrame:
    bronze = inputs.trip_records() if periods is None else inputs.trip_months(periods)
    return stage_trips(bronze)


def clean(inputs: Inputs, periods=None) -> DataFrame:
    return clean_trips(staged(inputs, periods))


def fact(inputs: Inputs, periods=None) -> DataFrame:
    """The fact's rows over the given bronze periods (all by default), not stored."""
    return fact_rows(clean(inputs, periods))


def dims(spark: SparkSession, inputs: Inputs) -> dict:
    """The five dimensions as plans over the lookups."""
    return {
        "dim_zone": dim_zone(inputs.taxi_zones()),
        "dim_vendor": dim_vendor(inputs.vendor_codes()),
        "dim_payment_type": dim_payment_type(inputs.payment_codes()),
        "dim_rate_code": dim_rate_code(inputs.rate_codes()),
        "dim_date": dim_date(spark),
    }


def require_key(df: DataFrame, key: str, what: str) -> None:
    """The not-NULL and unique tests of a stored table's key, in one pass; raise on failure."""
    r = df.agg(
        F.count_if(F.col(key).isNull()).alias("nulls"),
        F.count(key).alias("keys"),
        F.count_distinct(key).alias("distinct"),
    ).first()
    if r["nulls"] or r["keys"] != r["distinct"]:
        raise DataTestError(f"{what}.{key} failed its not_null/unique test")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views by name.
# Tests compare the Spark jobs with these statements; they are written from the
# rules directly and share no code with the DataFrame plans.

STAGED_SQL = """
SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, payment_type AS payment_type_id, store_and_fwd_flag,
       passenger_count, CAST(year AS INTEGER) AS partition_year, CAST(month AS INTEGER) AS partition_month,
       tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       congestion_surcharge, airport_fee, total_amount
FROM trip_records
"""

FLAGGED_SQL = f"""
SELECT *,
  coalesce(pickup_at < dropoff_at
           AND (epoch_us(dropoff_at) - epoch_us(pickup_at)) // 1000000 <= 21600, false) AS valid_duration,
  coalesce(NOT isnan(trip_distance) AND trip_distance > 0 AND trip_distance <= 100, false) AS valid_distance,
  coalesce(NOT isnan(fare_amount) AND fare_amount >= 0, false) AS valid_fare,
  coalesce(NOT isnan(total_amount) AND total_amount >= 0, false) AS valid_total,
  coalesce(passenger_count IS NULL OR passenger_count BETWEEN 1 AND 8, false) AS valid_passengers,
  coalesce(pickup_location_id BETWEEN 1 AND 265 AND dropoff_location_id BETWEEN 1 AND 265, false)
    AS valid_locations,
  coalesce(year(pickup_at) = partition_year AND month(pickup_at) = partition_month, false) AS in_partition
FROM ({STAGED_SQL}) s
"""

ALL_RULES_SQL = (
    "valid_duration AND valid_distance AND valid_fare AND valid_total "
    "AND valid_passengers AND valid_locations AND in_partition"
)

KEY_SQL = """md5(concat_ws('-',
    coalesce(CAST(vendor_id AS VARCHAR), '_null_'),
    coalesce(strftime(pickup_at, '%Y-%m-%d %H:%M:%S.%f'), '_null_'),
    coalesce(strftime(dropoff_at, '%Y-%m-%d %H:%M:%S.%f'), '_null_'),
    coalesce(CAST(pickup_location_id AS VARCHAR), '_null_'),
    coalesce(CAST(dropoff_location_id AS VARCHAR), '_null_'),
    coalesce(CAST(CAST(total_amount AS DECIMAL(38, 2)) AS VARCHAR), '_null_')))"""

STAGED_COLUMN_LIST = (
    "vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, payment_type_id, "
    "store_and_fwd_flag, passenger_count, partition_year, partition_month, pickup_at, dropoff_at, "
    "trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
    "congestion_surcharge, airport_fee, total_amount"
)

KEYED_SQL = f"""
SELECT {KEY_SQL} AS trip_key, {STAGED_COLUMN_LIST}
FROM ({FLAGGED_SQL}) f
WHERE {ALL_RULES_SQL}
"""

ENRICHED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "payment_type_id",
    "passenger_count", "pickup_at", "dropoff_at", "pickup_date", "pickup_hour", "pickup_dow",
    "trip_duration_min", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount",
]

def clean_sql(extra=()) -> str:
    """Silver trips; ``extra`` staged columns are carried after the silver columns."""
    cols = ENRICHED_COLUMNS + list(extra)
    more = "".join(f", {c}" for c in extra)
    return f"""
SELECT trip_key, {", ".join(cols)}
FROM (
  SELECT trip_key, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, payment_type_id,
         passenger_count, pickup_at, dropoff_at, CAST(pickup_at AS DATE) AS pickup_date,
         CAST(hour(pickup_at) AS INTEGER) AS pickup_hour, CAST(isodow(pickup_at) AS INTEGER) AS pickup_dow,
         (epoch_us(dropoff_at) - epoch_us(pickup_at)) // 60000000 AS trip_duration_min,
         trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         congestion_surcharge, airport_fee, total_amount{more}
  FROM ({KEYED_SQL}) k
) e
QUALIFY row_number() OVER (
  PARTITION BY trip_key ORDER BY {", ".join(c + " ASC NULLS LAST" for c in cols)}) = 1
"""


CLEAN_SQL = clean_sql()

FACT_COLUMN_LIST = (
    "trip_key, pickup_date, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, "
    "payment_type_id, pickup_at, dropoff_at, pickup_hour, pickup_dow, passenger_count, "
    "trip_duration_min, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "improvement_surcharge, congestion_surcharge, airport_fee, total_amount"
)

FACT_SQL = f"SELECT {FACT_COLUMN_LIST} FROM ({CLEAN_SQL}) c"

DIM_ZONE_SQL = "SELECT locationid AS zone_id, borough, zone AS zone_name, service_zone FROM taxi_zones"

DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
       isodow(d) IN (6, 7) AS is_weekend
FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
"""


def over_months(sql: str, months) -> str:
    """The same reference SQL reading only the given 2024 month strings of trip_records."""
    listed = ", ".join(f"'{m}'" for m in months)
    return sql.replace(
        "FROM trip_records",
        f"FROM (SELECT * FROM trip_records WHERE year = '2024' AND month IN ({listed})) trip_records",
    )
