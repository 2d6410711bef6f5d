"""Combining small aggregates without joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """The columns of several one-row aggregates as a single row.

    Each frame is padded with typed NULLs for the others' columns, the frames
    are stacked and collapsed with ``max``, which skips the padding: no join,
    so no cross product is ever planned. A value that is NULL in its own frame
    stays NULL.
    """
    fields = [f for frame in frames for f in frame.schema.fields]
    padded = [
        frame.select(
            *[
                F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in fields
            ]
        )
        for frame in frames
    ]
    return reduce(DataFrame.unionByName, padded).agg(*[F.max(f.name).alias(f.name) for f in fields])
