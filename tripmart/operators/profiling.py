"""Profiles of bronze and staged trips: rule failures, periods, NULL columns, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rules import rule_columns
from tripmart.operators.cleaning import add_trip_key
from tripmart.operators.combine import side_by_side
from tripmart.operators.staging import passes_all_rules, valid_trips
from tripmart.schemas import BRONZE_DATA_COLUMNS, RULE_NAMES, STAGED_COLUMNS

FAILURE_NAMES = {
    "valid_duration": "fail_duration",
    "valid_distance": "fail_distance",
    "valid_fare": "fail_fare",
    "valid_total": "fail_total",
    "valid_passengers": "fail_passengers",
    "valid_locations": "fail_locations",
    "in_partition": "fail_period",
}


def rule_failure_aggs():
    """Aggregates: rows in, rows failing each rule (rules overlap), rows passing all."""
    rules = rule_columns()
    return [F.count(F.lit(1)).alias("rows_in")] + [
        F.count_if(~rules[r]).alias(FAILURE_NAMES[r]) for r in RULE_NAMES
    ] + [F.count_if(passes_all_rules()).alias("rows_passing")]


def rule_failure_counts(staged: DataFrame) -> DataFrame:
    """Per partition: rows in, failures per rule and rows passing every rule."""
    return staged.groupBy("partition_year", "partition_month").agg(*rule_failure_aggs())


def out_of_period(bronze: DataFrame) -> DataFrame:
    """Rows whose pickup falls in another calendar month than their file's, per pickup month."""
    ts = F.col("tpep_pickup_datetime")
    outside = ts.isNotNull() & (
        (F.year(ts) != F.col("year").cast("int")) | (F.month(ts) != F.col("month").cast("int"))
    )
    return (
        bronze.where(outside)
        .groupBy("year", "month", F.trunc(F.to_date(ts), "month").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def all_null_columns(bronze: DataFrame, columns=BRONZE_DATA_COLUMNS) -> DataFrame:
    """(year, month, column) for data columns NULL in every row of a non-empty partition.

    One pass counts the non-NULL values of every column per partition; NaN and
    empty strings are values. The 19 counts are then unpivoted.
    """
    counts = bronze.groupBy("year", "month").agg(*[F.count(c).alias(c) for c in columns])
    long = counts.unpivot(["year", "month"], list(columns), "column_name", "non_null")
    return long.where(F.col("non_null") == 0).select("year", "month", "column_name")


def partition_counts(bronze: DataFrame, year: str | None = None, month: str | None = None) -> DataFrame:
    """Rows per (year, month) partition, or for one requested partition."""
    df = bronze
    if year is not None:
        df = df.where(F.col("year") == year)
    if month is not None:
        df = df.where(F.col("month") == month)
    return df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_keys(staged: DataFrame) -> DataFrame:
    """Trip keys held by two or more valid rows: copies, distinct versions, rows removed.

    Distinct versions compare the 21 staged columns with NULL equal to NULL and
    NaN equal to NaN, which is how grouping compares values.
    """
    keyed = add_trip_key(valid_trips(staged))
    versions = keyed.groupBy("trip_key", *STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("trip_key")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("copies") > 1)
        .select(
            "trip_key",
            F.col("copies").cast("bigint"),
            F.col("distinct_versions").cast("bigint"),
            (F.col("copies") - 1).cast("bigint").alias("removed"),
        )
    )


def staging_not_null(staged: DataFrame) -> DataFrame:
    """The staging gate: NULL pickups and dropoffs among all rows, before any rule."""
    counts = staged.agg(
        F.count_if(F.col("pickup_at").isNull()).alias("pickup_at"),
        F.count_if(F.col("dropoff_at").isNull()).alias("dropoff_at"),
    )
    return counts.unpivot([], ["pickup_at", "dropoff_at"], "column_name", "null_rows").select(
        "column_name",
        F.col("null_rows").cast("bigint"),
        (F.col("null_rows") == 0).alias("passed"),
    )


def retention(staged: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """One row: bronze rows, rows passing every rule, fact rows, out-of-period rows and
    retention (fact rows as a percentage of bronze rows; NULL for an empty bronze)."""
    rules = rule_columns()
    counts = staged.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(passes_all_rules()).alias("passing_rows"),
        F.count_if(~rules["in_partition"]).alias("out_of_period_rows"),
    )
    facts = fact_rows.agg(F.count(F.lit(1)).alias("fact_rows"))
    return side_by_side(counts, facts).select(
        "bronze_rows",
        "passing_rows",
        "fact_rows",
        "out_of_period_rows",
        F.when(
            F.col("bronze_rows") > 0,
            F.lit(100.0) * F.col("fact_rows").cast("double") / F.col("bronze_rows").cast("double"),
        ).alias("retention_pct"),
    )


def preview(df: DataFrame, n: int, order_by=None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (planned as a top-n, not a full sort),
    or any ``n`` rows when no order is given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def vendor_meter_drift(staged: DataFrame) -> DataFrame:
    """Per vendor and delivered month: trips, and the share of them failing each rule.

    Trips without a vendor form a group of their own. A share that rises from one month
    to the next points at meters that misreport.
    """
    shares = [
        (F.count_if(~passed) / F.count(F.lit(1))).alias(FAILURE_NAMES[rule].replace("fail_", "share_"))
        for rule, passed in rule_columns().items()
    ]
    return staged.groupBy("vendor_id", "partition_year", "partition_month").agg(
        F.count(F.lit(1)).alias("trips"), *shares
    )


# Sketch sizes: distinct pairs within about 1 %, quantiles within about 0.3 % of the rank.
PAIR_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 1024


def daily_profile(fact: DataFrame) -> DataFrame:
    """Per pickup date: trips, and sketches of the zone pairs, fares and durations.

    Sketches of several days merge into that of all their trips, so these few rows answer
    for any period without the trips. A column ``pickup_month`` stays.
    """
    month = ["pickup_month"] if "pickup_month" in fact.columns else []
    return fact.groupBy(*month, "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(F.xxhash64("pickup_location_id", "dropoff_location_id"), PAIR_SKETCH_BITS).alias("pairs"),
        F.kll_sketch_agg_double("fare_amount", QUANTILE_SKETCH_SIZE).alias("fares"),
        F.kll_sketch_agg_bigint("trip_duration_min", QUANTILE_SKETCH_SIZE).alias("durations"),
    )


def merged_profile(profiles: DataFrame, *period) -> DataFrame:
    """The daily profiles of each ``period`` as one: trips, zone pairs, median fare, long durations.

    ``period`` are columns to group by; without any, all days are one period.
    """
    merged = profiles.groupBy(*period).agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("zone_pairs"),
        F.kll_merge_agg_double("fares").alias("fares"),
        F.kll_merge_agg_bigint("durations").alias("durations"),
    )
    return merged.select(
        *period,
        "trips",
        "zone_pairs",
        F.kll_sketch_get_quantile_double("fares", F.lit(0.5)).alias("fare_p50"),
        F.kll_sketch_get_quantile_bigint("durations", F.lit(0.9)).alias("duration_p90"),
    )


def rolling_profile(profiles: DataFrame, days: int = 7) -> DataFrame:
    """``merged_profile`` of the ``days`` days that end with each date that has trips."""
    ends = F.sequence(F.col("pickup_date"), F.date_add("pickup_date", days - 1))
    within = profiles.withColumn("trip_date", F.explode(ends))
    dates = profiles.select(F.col("pickup_date").alias("trip_date")).distinct()
    return merged_profile(within.join(dates, "trip_date", "left_semi"), "trip_date")
