"""Connected components of a link table, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.scratch import stored, written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; ``root`` is the least node reachable.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its least neighbour, then its smaller ones. Links of a node to itself and
    repeated links are harmless; links with a null end are left out. Both sides of each
    join are stored tables, so Spark can split a hub with very many links.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .filter("a IS NOT NULL AND b IS NOT NULL AND node != low")
        .distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = stored(both.groupBy("node").agg(F.min("low").alias("least")))
        larger = (
            both.join(least.withColumn("least", F.least("node", "least")), "node")
            .filter("low > node")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
            .distinct()
        )
        larger = stored(larger)
        least = stored(larger.groupBy("node").agg(F.min("low").alias("least")))
        smaller = larger.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = written(
            smaller.filter("node != low")
            .unionByName(least.withColumnRenamed("least", "low"))
            .distinct()
        )
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return edges.select("node", F.col("low").alias("root")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Row count and a checksum that doesn't depend on the rows' order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
