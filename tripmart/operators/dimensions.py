"""Dimensions: the four code lookups under their dimension names, and a calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timeparts import iso_weekday
from tripmart.operators.staging import stage_zones

# Calendar range of dim_date: start inclusive, end exclusive (the years 2023 to 2026).
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2027-01-01"


def dim_zone(zones: DataFrame) -> DataFrame:
    """Zone id, borough, zone name and service zone, text unchanged."""
    return stage_zones(zones).select("zone_id", "borough", "zone_name", "service_zone")


def dim_vendor(vendors: DataFrame) -> DataFrame:
    return vendors.select(F.col("vendor_id").cast("int"), "vendor_name")


def dim_payment_type(payments: DataFrame) -> DataFrame:
    return payments.select(F.col("payment_type_id").cast("int"), "payment_type_name")


def dim_rate_code(rates: DataFrame) -> DataFrame:
    return rates.select(F.col("rate_code_id").cast("int"), "rate_code_name")


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end`` (column ``date_day``)."""
    d0 = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - d0).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(d0), F.col("id").cast("int")).alias("date_day")
    )


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar independent of the data: parts, ISO weekday, English names, weekend flag."""
    d = F.col("date_day")
    dow = iso_weekday(d)
    return date_spine(spark, start, end).select(
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        dow.isin(6, 7).alias("is_weekend"),
    )
