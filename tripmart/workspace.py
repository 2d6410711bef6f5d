"""Where jobs put the tables they write.

A cluster names a shared folder in ``spark.checkpoint.dir``; every job that
writes takes a fresh sub-folder of it, so concurrent or repeated runs never
share files. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", job)
    return f"{shared_root(spark)}/tripmart/{safe}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, prefix: str, location: str) -> str:
    """Create a catalog database with a unique name whose tables live under ``location``."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}/{name}.db'")
    return name
