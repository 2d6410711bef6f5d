"""The silver layer: valid trips, keyed, enriched with calendar fields, one per key.

Order matters: rows are filtered on the validity rules first, then keyed and
enriched, then deduplicated, so an invalid row can never displace a valid one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.keys import trip_key
from tripmart.functions.timeparts import elapsed_minutes, iso_weekday
from tripmart.operators.staging import valid_trips
from tripmart.schemas import CLEAN_COLUMNS, FACT_COLUMNS, KEY_COLUMNS, STAGED_COLUMNS

#: About how many trips a task sorts at most, in some 150 MB of memory.
TRIPS_A_TASK = 500_000


def add_trip_key(df: DataFrame) -> DataFrame:
    """Adds ``trip_key`` in front of the existing columns."""
    return df.select(trip_key(df).alias("trip_key"), *df.columns)


def trip_keys(staged: DataFrame) -> DataFrame:
    """Valid staged trips with their six key inputs and the key, repeats kept."""
    valid = valid_trips(staged)
    return valid.select(*KEY_COLUMNS, trip_key(valid).alias("trip_key"))


def enrich_trips(keyed: DataFrame, extra_columns=()) -> DataFrame:
    """Keyed trips with pickup date, hour, ISO weekday and whole-minute duration.

    Returns the silver column order; ``extra_columns`` (staged columns a newer
    model also carries, such as ``store_and_fwd_flag``) follow at the end.
    """
    enriched = keyed.withColumns(
        {
            "pickup_date": F.to_date("pickup_at"),
            "pickup_hour": F.hour("pickup_at"),
            "pickup_dow": iso_weekday("pickup_at"),
            "trip_duration_min": elapsed_minutes("pickup_at", "dropoff_at"),
        }
    )
    return enriched.select(*CLEAN_COLUMNS, *extra_columns)


def by_pickup(trips: DataFrame, rows: int) -> DataFrame:
    """Trips dealt to tasks by ranges of their pickup time.

    Trips of one key share their pickup time, so ``dedupe`` needs no other shuffle. The rows
    travel before the key and the calendar fields widen them, and a task then holds few
    months, so a table partitioned by month can be written as they lie.

    ``rows`` says how many trips there may be. Where the session's shuffle partitions are too few
    for them, there are more ranges, so a task's memory doesn't grow with the table.
    """
    ranges = math.ceil(rows / TRIPS_A_TASK)
    if ranges > int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return trips.repartitionByRange(ranges, "pickup_at")
    return trips.repartitionByRange("pickup_at")


def dedupe(df: DataFrame, key: str = "trip_key", order_by=None, within=()) -> DataFrame:
    """One row per ``key``; a key held by one row keeps it unchanged.

    Among rows sharing a key the survivor is the first in ``order_by`` (by default
    every other column ascending, NULLs last), so reruns pick the same row and
    every column of the survivor comes from one input row.

    ``within`` names columns that are equal in all rows of a key. Rows already dealt to
    tasks by them are sorted there and don't move again; else a task of the scan first sorts
    all that it reads.
    """
    if order_by is None:
        order_by = [F.col(c).asc_nulls_last() for c in df.columns if c != key]
    w = Window.partitionBy(*within, key).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _valid_by_pickup(staged: DataFrame) -> DataFrame:
    # All staged trips are counted, not the valid ones: Parquet files know that without a scan.
    return by_pickup(valid_trips(staged), staged.count())


def dedupe_staged(staged: DataFrame) -> DataFrame:
    """Valid staged rows keyed and deduplicated, keeping the 21 staged columns."""
    keyed = add_trip_key(_valid_by_pickup(staged))
    return dedupe(keyed, within=["pickup_at"]).select("trip_key", *STAGED_COLUMNS)


def clean_trips(staged: DataFrame, extra_columns=()) -> DataFrame:
    """Silver trips: filter on the rules, key, enrich, then keep one row per key."""
    keyed = add_trip_key(_valid_by_pickup(staged))
    enriched = enrich_trips(keyed, extra_columns)
    order = [F.col(c).asc_nulls_last() for c in CLEAN_COLUMNS[1:] + list(extra_columns)]
    return dedupe(enriched, "trip_key", order, within=["pickup_at"])


def fact_rows(clean: DataFrame) -> DataFrame:
    """The fact's column order over silver trips; extra model columns follow."""
    extra = [c for c in clean.columns if c not in FACT_COLUMNS]
    return clean.select(*FACT_COLUMNS, *extra)
