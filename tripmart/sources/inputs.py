"""The raw tables a deployment provides, one Parquet dataset each under a folder.

``trip_records`` is the bronze layer as delivered (with its ``year`` and ``month``
columns); ``drifted_trips`` is a landing file in an older layout;
``landing_events`` are object-arrival notifications; the four lookups are small
code tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import BRONZE_SCHEMA, LOOKUP_SCHEMAS


def period_filter(periods, year="year", month="month") -> Column:
    """True for rows whose (year, month) strings are among ``periods``."""
    cond = F.lit(False)
    for y, m in periods:
        cond = cond | ((F.col(year) == y) & (F.col(month) == m))
    return cond


def months_of(year: str, first: int, last: int):
    """The (year, month) pairs ``first..last`` of one year, months zero-padded."""
    return [(year, f"{m:02d}") for m in range(first, last + 1)]


class Inputs:
    """Typed readers for the tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def trip_records(self) -> DataFrame:
        """Bronze trips under the declared bronze schema."""
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(self.path("trip_records"))

    def trip_months(self, periods) -> DataFrame:
        """Bronze trips of the given (year, month) string pairs, e.g. ("2024", "03").

        The filter is on the partition columns, so a partitioned bronze table
        prunes directories and a single file skips row groups.
        """
        return self.trip_records().where(period_filter(periods))

    def drifted_trips(self) -> DataFrame:
        """The drifted landing file as delivered, with its own physical schema."""
        return self.spark.read.parquet(self.path("drifted_trips"))

    def landing_events(self) -> DataFrame:
        return self.spark.read.parquet(self.path("landing_events"))

    def lookup(self, name: str) -> DataFrame:
        """One of taxi_zones, vendor_codes, payment_codes, rate_codes under its declared schema."""
        return self.spark.read.schema(LOOKUP_SCHEMAS[name]).parquet(self.path(name))

    def taxi_zones(self) -> DataFrame:
        return self.lookup("taxi_zones")

    def vendor_codes(self) -> DataFrame:
        return self.lookup("vendor_codes")

    def payment_codes(self) -> DataFrame:
        return self.lookup("payment_codes")

    def rate_codes(self) -> DataFrame:
        return self.lookup("rate_codes")
