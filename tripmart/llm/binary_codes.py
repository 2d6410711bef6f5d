"""Near-duplicate vectors by randomly rotated binary codes.

The signs of a vector after random rotations are its code. Codes cut into bands find
the vectors to compare: two that are close agree on some band all but surely. A code
is stored with correction factors, which say how well each half of it stands for the
vector. One vector's first half and another's second come from independent rotations,
so the product of what they decode to is an unbiased estimate of the cosine. Buckets
receive codes and factors alone; only vectors with a pair that may reach the limit
follow, and their cosines are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.scratch import written
from tripmart.llm.vectors import as_matrix, usable_rows

#: 32 bands of 16 signs: a pair at cosine 0.98 shares no band once in 900,000 times.
BANDS = 32
BAND_SIGNS = 16
#: Members of a bucket compared with as many others at once, and rows of one task.
CHUNK_ROWS = 1024
TASK_ROWS = 20_000
#: Standard errors by which an estimate may fall short: once in a billion pairs at most.
ERRORS = 6


@lru_cache(maxsize=4)
def rotations(width: int) -> np.ndarray:
    """Rows of random orthogonal matrices, one for each sign; no matrix serves both halves of a code."""
    rng = np.random.default_rng(20_240_229)
    half = BANDS * BAND_SIGNS // 2
    matrices = [
        np.concatenate([np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-half // width))])[:half]
        for _ in range(2)
    ]
    return np.concatenate(matrices)


def halves(signs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """What each half of the codes (rows of 1 and -1) stands for, before its correction factor."""
    turned, half = rotations(width), BANDS * BAND_SIGNS // 2
    return signs[:, :half] @ turned[:half], signs[:, half:] @ turned[half:]


def encoded(embeddings: DataFrame) -> DataFrame:
    """Every row's vec_id and, if it can be compared, a key that equal vectors of a label
    share, its label, vector, code and the code's two correction factors; null otherwise."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            labels = batch.column("label").to_pylist()
            keys, codes, factors = ([None] * len(labels) for _ in range(3))
            for row, vector in zip(*usable_rows(batch.column("embedding"))):
                if labels[row] is None or not np.abs(vector).max():
                    continue
                unit = unit_rows(vector[None])[0]
                positive = rotations(len(unit)) @ unit >= 0
                codes[row] = np.packbits(positive).tobytes()
                factors[row] = [float(half[0] @ unit) for half in halves(positive[None] * 2.0 - 1.0, len(unit))]
                keys[row] = xxhash.xxh3_128_digest(labels[row].encode() + b" " + vector.tobytes())
            columns = [
                *(batch.column(c) for c in ("vec_id", "label", "embedding")),
                pa.array(keys, pa.binary()),
                pa.array(codes, pa.binary()),
                pa.array(factors, pa.list_(pa.float64())),
            ]
            yield pa.record_batch(columns, names=["vec_id", "label", "embedding", "key", "code", "factors"])

    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string"))
    kind = rows.schema["embedding"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"vec_id long, label string, embedding {kind}, key binary, code binary, factors array<double>"
    )


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row at length 1; scaled by its largest component first, so no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


class Estimates:
    """Unbiased cosines between coded vectors, and how far each may be off."""

    def __init__(self, codes: np.ndarray, factors: np.ndarray, width: int):
        decoded = halves(np.unpackbits(codes, axis=1) * 2.0 - 1.0, width)
        self.first, self.second = (half / factors[:, i, None] for i, half in enumerate(decoded))
        # A decoded vector is the true one plus an error at right angles to it.
        self.error_first, self.error_second = (
            np.maximum(np.einsum("ij,ij->i", half, half) - 1, 0) for half in (self.first, self.second)
        )
        self.freedom = max(width - 1, 1)

    def may_reach(self, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
        """Which pairs of rows may have a cosine of ``least``."""
        estimate = np.einsum("ij,ij->i", self.first[a], self.second[b])
        x, y = self.error_first[a], self.error_second[b]
        variance = ((x + y) * (1 - least**2) + x * y) / self.freedom
        return estimate >= least - ERRORS * np.sqrt(variance) - 1e-9


def _merge(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Join the groups of each pair's rows; a group is named by its first row."""
    while (apart := root[x] != root[y]).any():
        a, b = root[x[apart]], root[y[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows to compare in a table sorted by cell; no row occurs twice on one side.

    Rows of a cell stand together: each meets the next, the one after it, and so on. A pair
    that shares several buckets is compared in the first of them.
    """
    cells, bands, chunks = (table[c].to_numpy() for c in ("cell", "band", "chunk"))
    across = chunks != table["other"].to_numpy()
    codes = _codes(table).view(np.uint16)
    x, step = np.arange(len(table)), 0
    while len(x):
        step += 1
        x = x[x + step < len(table)]
        x = x[cells[x] == cells[x + step]]
        wanted = x[~across[x] | (chunks[x] != chunks[x + step])]
        a, b = wanted, wanted + step
        first = (codes[a] == codes[b]).argmax(axis=1) == bands[a]
        yield a[first], b[first]


def _codes(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(len(table), -1)


def _by_cell(table: pa.Table) -> pa.Table:
    return table.take(pa.array(np.argsort(table["cell"].to_numpy(), kind="stable")))


def _open_rows(least: float):
    """Keeps the rows of each cell with a pair whose cosine may reach ``least``, by codes alone."""

    def select(key: tuple, table: pa.Table) -> pa.Table:
        table = _by_cell(table)
        estimates = Estimates(_codes(table), as_matrix(table["factors"]), key[1].as_py())
        still_open = np.zeros(len(table), bool)
        for a, b in _pairs(table):
            likely = estimates.may_reach(a, b, least)
            still_open[a[likely]] = still_open[b[likely]] = True
        return table.filter(pa.array(still_open)).select(["node", "band", "chunk", "other", "cell"])

    return select


def _exact_links(least: float):
    """Links and groups among the rows of each cell, by exact cosines."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = _by_cell(table)
        units = unit_rows(as_matrix(table["embedding"]).astype(np.float64))
        copies, nodes = table["copies"].to_numpy(), table["node"].to_numpy()
        links, root = np.zeros(len(table), np.int64), np.arange(len(table))
        for a, b in _pairs(table):
            close = np.einsum("ij,ij->i", units[a], units[b]) >= least
            a, b = a[close], b[close]
            root = _merge(root, a, b)
            links[a] += copies[b]
            links[b] += copies[a]
        rows = np.flatnonzero(links)
        return pa.table([nodes[rows], links[rows], nodes[root[rows]]], names=["node", "links", "root"])

    return compare


def near_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Each vector's links and group among the vectors with its label.

    Two vectors are linked if their cosine is ``least`` or more. Returns one row per input
    row: ``vec_id, n_links`` (other rows linked to it), ``component_id`` (the smallest vec_id
    reachable by links, its own included) and ``kept`` (whether that is its own). Vectors
    that are null, empty, zero or hold a null or non-finite component, and rows without a
    label, have no links.
    """
    coded = written(encoded(embeddings))
    distinct = written(
        coded.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("vec_id"),
            F.first(F.struct("label", "embedding", "code", "factors")).alias("one"),
        )
        .select("key", "copies", "vec_id", "one.*", F.monotonically_increasing_id().alias("node"))
    )
    width = F.size("embedding").alias("width")
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    signs = F.substring("code", F.col("band") * (BAND_SIGNS // 8) + 1, F.lit(BAND_SIGNS // 8))
    members = distinct.select("node", "label", width, "code", band)
    members = members.select("node", "band", F.xxhash64("label", "width", "band", signs).alias("bucket"))
    shared = written(members.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"))
    # A large bucket is cut into chunks; every pair of chunks is a cell of its own.
    chunks = F.ceil(F.col("members") / CHUNK_ROWS)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    low, high = F.least("chunk", "other"), F.greatest("chunk", "other")
    placed = written(
        members.join(shared, "bucket")
        .withColumn("chunks", chunks)
        .withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))
        .withColumn("other", other)
        .select("node", "band", "chunk", "other", F.xxhash64("bucket", low, high).alias("cell"))
    )
    place = "node long, band int, chunk long, other long, cell long"
    likely = written(
        _tasks(placed, distinct.select("node", "code", "factors", width)).applyInArrow(_open_rows(least), place)
    )
    compared = written(
        _tasks(likely, distinct.select("node", "code", "embedding", "copies", width)).applyInArrow(
            _exact_links(least), "node long, links long, root long"
        )
    )
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = written(connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    linked = written(
        distinct.select("key", "node", "copies", "vec_id")
        .join(roots, "node", "left")
        .join(counts, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    least_id = written(linked.groupBy("root").agg(F.min("vec_id").alias("component_id")))
    groups = written(
        linked.join(least_id, "root").select(
            "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
        )
    )
    group = F.coalesce("component_id", "vec_id")
    return coded.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        group.alias("component_id"),
        F.coalesce(F.col("vec_id") == group, F.lit(False)).alias("kept"),
    )


def _tasks(cells: DataFrame, vectors: DataFrame) -> GroupedData:
    """The rows of ``cells`` with what ``vectors`` holds on them, whole cells in tasks of bounded size."""
    tasks = max(1, -(-cells.count() // TASK_ROWS))
    return cells.join(vectors, "node").groupBy(F.pmod("cell", F.lit(tasks)).alias("task"), "width")
