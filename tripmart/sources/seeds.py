"""Lookup CSV files (seeds): small, versioned code tables read under declared schemas.

Files are UTF-8 with a header row; strings may be quoted with embedded quotes
doubled (RFC 4180) and lines may end in CRLF. Text is kept exactly: no trimming,
and the literal ``N/A`` stays text because no NULL marker is configured.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import LOOKUP_SCHEMAS


def read_seed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read one header CSV lookup under ``schema``; a malformed row fails the read."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def read_lookups(spark: SparkSession, paths: dict) -> dict:
    """The four lookups from CSV paths keyed by lookup name."""
    return {name: read_seed(spark, path, LOOKUP_SCHEMAS[name]) for name, path in paths.items()}


def stack_lookups(lookups: dict) -> DataFrame:
    """All lookups as (lookup, id, name, extra1, extra2); extras are the zone's borough and service zone."""
    shapes = {
        "taxi_zones": ("locationid", "zone", "borough", "service_zone"),
        "vendor_codes": ("vendor_id", "vendor_name", None, None),
        "payment_codes": ("payment_type_id", "payment_type_name", None, None),
        "rate_codes": ("rate_code_id", "rate_code_name", None, None),
    }
    frames = []
    for name, df in lookups.items():
        key, label, e1, e2 = shapes[name]
        frames.append(
            df.select(
                F.lit(name).alias("lookup"),
                F.col(key).cast("int").alias("id"),
                F.col(label).alias("name"),
                (F.col(e1) if e1 else F.lit(None).cast("string")).alias("extra1"),
                (F.col(e2) if e2 else F.lit(None).cast("string")).alias("extra2"),
            )
        )
    return reduce(DataFrame.unionByName, frames)
