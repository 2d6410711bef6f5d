"""Exact top-k search by inner product over length-bucketed vectors.

Candidates are grouped by length, longest first. One pass over the longest bucket
gives every query a score that its result must reach. For any other bucket that
score means a least cosine: above 1 the query skips the bucket; a high one restricts
the query's strongest coordinate to a narrow range of candidates, a low one leaves
the candidates that are long enough. The products of what is left are computed whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.scratch import stored
from tripmart.llm.vectors import as_matrix

#: Vectors of a candidate chunk and of a query block; a task holds one of each.
CHUNK_ROWS = 8192
BLOCK_ROWS = 4096
#: From this least cosine on, coordinates prune better than lengths.
COORDINATE_COSINE = 0.5

HIT_SCHEMA = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: float = 64.0) -> Column:
    """Each component times ``scale``, rounded down; null where the vector can't be compared."""
    usable = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    ) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _survivors(
    query: np.ndarray, length: float, floor: float, unit: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Positions of the candidates (longest first) whose product with the query may reach ``floor``."""
    everything = np.arange(len(lengths))
    if floor <= 0 or not len(lengths):
        return everything
    longest = lengths[0]
    if length * longest < floor * (1 - 1e-9):
        return everything[:0]
    least = min(floor / (length * longest), 1.0) - 1e-9
    if least < COORDINATE_COSINE:
        return everything[: np.searchsorted(-lengths, -floor / length * (1 - 1e-9), side="right")]
    strongest = int(np.argmax(np.abs(query)))
    x = query[strongest] / length
    slack = np.sqrt(max(0.0, (1 - least**2) * (1 - x**2))) + 1e-9
    lower = x * least - slack if x > 0 else -1.0
    upper = x * least + slack if x < 0 else 1.0
    column = unit[strongest]
    return np.flatnonzero((column >= lower) & (column <= upper))


def _search(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(candidates) and len(queries):
            vectors, ids = as_matrix(candidates["vector"]).astype(np.float64), candidates["vec_id"].to_numpy()
            lengths = np.sqrt((vectors**2).sum(axis=1))
            order = np.lexsort((ids, -lengths))
            vectors, ids, lengths = vectors[order], ids[order], lengths[order]
            unit = (vectors / np.maximum(lengths, 1e-300)[:, None]).T.copy()
            asked = as_matrix(queries["vector"]).astype(np.float64)
            width = max(asked.shape[1], vectors.shape[1])
            asked = np.pad(asked, ((0, 0), (0, width - asked.shape[1])))
            vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
            unit = np.pad(unit, ((0, width - unit.shape[0]), (0, 0)))
            floors = queries["floor"].to_pylist()
            for query, own, floor in zip(asked, queries["query_id"].to_pylist(), floors):
                length = float(np.sqrt((query**2).sum()))
                rows = _survivors(query, length, -np.inf if floor is None else floor, unit, lengths)
                rows = rows[ids[rows] != own]
                scores = vectors[rows] @ query
                if len(rows) > k:  # keep every score that ties with the k-th
                    enough = scores >= np.partition(scores, len(rows) - k)[len(rows) - k]
                    rows, scores = rows[enough], scores[enough]
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append((np.full(len(best), own), ids[rows[best]], scores[best].astype(np.int64)))
        columns = [np.concatenate(c) if found else np.array([], np.int64) for c in zip(*found)] or [[]] * 3
        return pa.table(
            [pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"]
        )

    return search


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers; rows where
    either is null take no part. Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller vec_id, and a query never finds its own id. The driver holds one length per
    chunk of candidates.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL"
    measured = candidates.filter(usable).select("vec_id", "vector", F.sqrt(squared).alias("length"))
    rows = measured.count()
    if not rows:
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    buckets = -(-rows // CHUNK_ROWS)
    bounds = measured.approxQuantile("length", [i / buckets for i in range(1, buckets)], 0.1 / buckets) if buckets > 1 else []
    bounds = sorted(set(bounds))
    above = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b > F.col("length"))) if bounds else F.lit(0)
    measured = measured.withColumn("bucket", above)
    # Many vectors of one length share a bucket: cut it into chunks.
    sizes = {r["bucket"]: -(-r["count"] // CHUNK_ROWS) for r in measured.groupBy("bucket").count().collect()}
    chunks = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("bucket")]
    part = F.concat_ws("-", "bucket", F.pmod(F.xxhash64("vec_id"), chunks))
    measured = stored(measured.withColumn("chunk", part))
    longest = {r["chunk"]: r["longest"] for r in measured.groupBy("chunk").agg(F.max("length").alias("longest")).collect()}
    first = max(longest, key=lambda c: (longest[c], c))

    asked = queries.filter(usable).select(F.col("vec_id").alias("query_id"), "vector")
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("long"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    def hits(some: DataFrame, questions: DataFrame) -> DataFrame:
        left = some.select("vec_id", "vector", "chunk", every_block.alias("block"))
        return (
            left.groupBy("chunk", "block")
            .cogroup(questions.groupBy("chunk", "block"))
            .applyInArrow(_search(k), HIT_SCHEMA)
        )

    start = stored(
        hits(
            measured.filter(F.col("chunk") == first),
            asked.withColumns({"chunk": F.lit(first), "floor": F.lit(None).cast("double")}),
        )
    )
    floors = start.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor")
    )
    others = {c: reach for c, reach in longest.items() if c != first}
    found = start
    if others:
        table = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(r).alias("r")) for c, r in others.items()])
        length = F.sqrt(squared)
        reached = F.filter(
            table, lambda x: F.col("floor").isNull() | (x["r"] * F.col("length") >= F.col("floor") * (1 - 1e-9))
        )
        sent = (
            asked.join(stored(floors), "query_id", "left")
            .withColumn("length", length)
            .withColumn("chunk", F.explode(F.transform(reached, lambda x: x["c"])))
            .select("query_id", "vector", "block", "chunk", "floor")
        )
        found = start.unionByName(hits(measured.filter(F.col("chunk") != first), sent))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
