"""Near-duplicate documents by min-hashed word shingles.

One-permutation signatures with optimal densification are cut into bands; documents
that agree on a band share a bucket. A bucket gives star-shaped candidates only: each
member against a few centres, the members that share most buckets with others (in a
group of edited copies, those closest to the original). Candidates are confirmed on
whole shingle sets, so no link is wrong. In buckets that still hold several groups, every
pair of members from different groups is then compared inside tasks, so no link between
members of a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.scratch import written
from tripmart.llm.shingles import (
    band_keys,
    one_permutation_signature,
    probe_table,
    set_key,
    shingle_set,
)

#: 24 bands of 5 values: a pair with similarity 0.8 shares no band once in 14,000 times.
BANDS = 24
BAND_ROWS = 5
#: Centres per bucket, each the best of its share of the members.
CENTRES = 4
#: Members of a bucket compared with as many others at once, and rows of one task.
CHUNK_ROWS = 512
TASK_ROWS = 2000


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """Per document: its shingle set's size and key, and its band keys (null without words)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = probe_table(BANDS * BAND_ROWS, 512)
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                if len(shingles):
                    signature = one_permutation_signature(shingles, BANDS * BAND_ROWS, probes)
                    keys.append(set_key(shingles))
                    bands.append(band_keys(signature, BAND_ROWS))
                else:
                    keys.append(None)
                    bands.append(None)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scan, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def shared_buckets(sets: DataFrame) -> DataFrame:
    """``(bucket, set_key, n_shingles, members)`` for each bucket with two or more ``members``."""
    members = sets.select("set_key", "n_shingles", F.explode("bands").alias("bucket"))
    shared = written(members.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"))
    return written(members.join(shared, "bucket"))


def central_members(members: DataFrame) -> DataFrame:
    """``(bucket, centre)``: the members of each bucket that share most buckets with others."""
    company = written(members.groupBy("set_key").agg(F.sum("members").alias("company")))
    best = F.max(F.struct("company", "set_key", "n_shingles", "root"))
    return _centres(members.drop("members").join(company, "set_key"), F.xxhash64("set_key"), best)


def untested_cells(members: DataFrame, centres: DataFrame) -> DataFrame:
    """``(cell, stray, set_key, group)``: what is left to compare in each bucket.

    Centres have met all members of their bucket. If the others are in several groups, those
    outside the largest one are strays. A cell holds a chunk of a bucket's strays and a chunk
    of its members, the strays among them.
    """
    met = centres.select("bucket", F.col("centre.set_key").alias("set_key"))
    others = written(
        members.join(met, ["bucket", "set_key"], "left_anti").select("bucket", "set_key", F.xxhash64("root").alias("group"))
    )
    groups = others.groupBy("bucket", "group").agg(F.count("*").alias("size"))
    split = written(
        groups.groupBy("bucket")
        .agg(
            F.max(F.struct("size", "group")).alias("largest"),
            F.sum("size").alias("members"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
        .select(
            "bucket",
            F.col("largest.group").alias("largest"),
            F.ceil(F.col("members") / CHUNK_ROWS).alias("chunks"),
            F.ceil((F.col("members") - F.col("largest.size")) / CHUNK_ROWS).alias("stray_chunks"),
        )
    )
    placed = others.join(split, "bucket")

    def dealt(rows: DataFrame, stray: bool, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        rows = rows.withColumn("mine", F.pmod(F.xxhash64("set_key"), own)).withColumn("theirs", every)
        place = ("mine", "theirs") if stray else ("theirs", "mine")
        return rows.select(F.xxhash64("bucket", *place).alias("cell"), F.lit(stray).alias("stray"), "set_key", "group")

    strays = dealt(placed.filter("group != largest"), True, "stray_chunks", "chunks")
    return written(strays.unionByName(dealt(placed, False, "chunks", "stray_chunks")))


def _cell_links(keys: list, stray: np.ndarray, group: np.ndarray, sets: list, percent: int) -> Iterator[tuple]:
    """Links between strays and members of one cell, one for each two groups that they join."""
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    rows = np.flatnonzero(~stray)
    member_ids = np.concatenate([ids[ends[r] - sizes[r] : ends[r]] for r in rows])
    starts = np.cumsum(sizes[rows]) - sizes[rows]
    held = np.zeros(len(ids), np.int32)
    for x in np.flatnonzero(stray):
        own = ids[ends[x] - sizes[x] : ends[x]]
        held[own] = 1
        both = np.add.reduceat(held[member_ids], starts)
        held[own] = 0
        close = both * 100 >= (sizes[x] + sizes[rows] - both) * percent
        for y in rows[close & (group[rows] != group[x])]:
            if group[y] != group[x]:
                yield keys[x], keys[y]
                group[group == group[y]] = group[x]


def remaining_links(cells: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the groups of ``cells`` wherever two members overlap enough."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["cell"].to_numpy(), kind="stable"))).combine_chunks()
        keys = table["set_key"].to_pylist()
        stray, group = np.array(table["stray"].to_pylist()), table["group"].to_numpy().copy()
        sets = [s.values.to_numpy() for s in table["shingles"]]
        edges = np.flatnonzero(np.diff(table["cell"].to_numpy())) + 1
        links = []
        for start, end in zip([0, *edges], [*edges, len(table)]):
            part = slice(start, end)
            links += _cell_links(keys[part], stray[part], group[part], sets[part], percent)
        return pa.table([pa.array([x[i] for x in links], pa.binary()) for i in (0, 1)], names=["a", "b"])

    tasks = max(1, -(-cells.count() // TASK_ROWS))
    return (
        cells.join(whole, "set_key")
        .groupBy(F.pmod("cell", F.lit(tasks)).alias("task"))
        .applyInArrow(compare, "a binary, b binary")
    )


def _centres(members: DataFrame, deal: Column, choice: Column) -> DataFrame:
    """One ``choice`` from each of ``CENTRES`` shares of a bucket's members."""
    shares = members.groupBy("bucket", F.pmod(deal, F.lit(CENTRES)).alias("share"))
    return written(shares.agg(choice.alias("centre")).drop("share"))


def star_pairs(members: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)`` of a bucket's members and centres from different groups.

    Pairs whose sizes alone rule out the overlap are left out.
    """
    size, other = F.col("n_shingles"), F.col("centre.n_shingles")
    return (
        members.join(centres, "bucket")
        .filter(F.col("root") != F.col("centre.root"))
        .filter(F.least(size, other) * 100 >= F.greatest(size, other) * percent)
        .select(
            F.least("set_key", "centre.set_key").alias("a"), F.greatest("set_key", "centre.set_key").alias("b")
        )
        .distinct()
    )


def confirmed(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sets in ``whole(set_key, shingles)`` overlap by ``percent`` or more."""
    return (
        pairs.join(whole.select(F.col("set_key").alias("a"), F.col("shingles").alias("left")), "a")
        .join(whole.select(F.col("set_key").alias("b"), F.col("shingles").alias("right")), "b")
        .withColumn("both", F.size(F.array_intersect("left", "right")))
        .filter(F.col("both") * 100 >= (F.size("left") + F.size("right") - F.col("both")) * percent)
        .select("a", "b")
    )


def whole_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(set_key, shingles)`` of the documents whose ids are in ``wanted(doc_id)``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column("text")]
            yield pa.record_batch(
                [
                    pa.array([set_key(s) for s in sets], pa.binary()),
                    pa.array([s.view("int64") for s in sets], pa.list_(pa.int64())),
                ],
                names=["set_key", "shingles"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    found = rows.select("text").mapInArrow(scan, "set_key binary, shingles array<long>")
    return found.dropDuplicates(["set_key"])


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count and near-duplicate group.

    Two documents are linked if their distinct ``width``-word shingles overlap by at
    least ``percent`` (intersection over union). Returns one row per input row:
    ``doc_id, n_shingles, component_id`` (the smallest doc_id reachable by links, its own
    included) and ``kept`` (whether that is the row's own). Null, empty and blank texts
    have no shingles and no links. Rows that share a doc_id are grouped by their own
    texts. A row without doc_id has the group of its copies, or null, and is not kept.
    """
    prints = written(fingerprints(documents, width))
    sets = written(
        prints.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    members = shared_buckets(sets)
    wanted = written(sets.select("set_key", "doc_id").join(members, "set_key", "left_semi").select("doc_id").distinct())
    whole = written(whole_sets(documents, wanted, width))
    alone = members.withColumn("root", F.col("set_key"))
    centres = central_members(alone)
    links = written(confirmed(written(star_pairs(alone, centres, percent)), whole, percent))
    roots = written(connected_components(links).withColumnRenamed("node", "set_key"))
    grouped = members.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    more = written(remaining_links(untested_cells(grouped, centres), whole, percent))
    if not more.isEmpty():
        roots = written(connected_components(links.unionByName(more)).withColumnRenamed("node", "set_key"))
    linked = sets.select("set_key", "doc_id").join(roots, "set_key", "left")
    linked = written(linked.withColumn("root", F.coalesce("root", "set_key")))
    least = written(linked.groupBy("root").agg(F.min("doc_id").alias("component_id")))
    groups = written(linked.join(least, "root").select("set_key", "component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        prints.drop("bands")
        .join(groups, "set_key", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )
