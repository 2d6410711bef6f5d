"""The history of a lookup that is delivered again and again as a whole.

Each delivery adds only what it changed: new and altered rows, and the keys that it lacks.
The periods in which a row was valid follow from these changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.timeparts import zoneless


class LookupHistory:
    """The changes of a lookup with the unique column ``key``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def _changes(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def record(self, delivered: DataFrame, at: dt.datetime) -> int:
        """Add the delivery made at ``at``, later than all before it; returns how many rows it changed.

        Values are compared exactly, and two NULLs are equal. A version that changes nothing
        leaves the history as it is.
        """
        columns = [c for c in delivered.columns if c != self.key]
        new = delivered.select(self.key, F.struct(*columns).alias("new"))
        changes = self._changes()
        if changes is None:
            changed = new.withColumn("gone", F.lit(False))
        else:
            latest = changes.groupBy(self.key).agg(F.max_by(F.struct("gone", *columns), "valid_from").alias("last"))
            old = latest.where("NOT last.gone").select(self.key, F.struct(*[F.col("last")[c].alias(c) for c in columns]).alias("old"))
            both = new.join(old, self.key, "full").where(~F.col("new").eqNullSafe(F.col("old")))
            changed = both.withColumn("gone", F.col("new").isNull())
        rows = changed.select(self.key, *[F.col("new")[c].alias(c) for c in columns], "gone", zoneless(at).alias("valid_from"))
        # A lookup is small: one file a delivery. The rows come from the files of earlier ones.
        count = rows.count()
        if count:
            rows.coalesce(1).write.mode("append").parquet(self.path)
        return count

    def periods(self) -> DataFrame:
        """Each version of a row: the key, ``valid_from``, ``valid_to`` (NULL if still valid), its columns."""
        changes = self._changes()
        if changes is None:
            raise FileNotFoundError(f"no delivery is recorded at {self.path}")
        following = F.lead("valid_from").over(Window.partitionBy(self.key).orderBy("valid_from"))
        columns = [c for c in changes.columns if c not in (self.key, "gone", "valid_from")]
        known = changes.withColumn("valid_to", following).where("NOT gone")
        return known.select(self.key, "valid_from", "valid_to", *columns)
