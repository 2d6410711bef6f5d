"""Ranked word search of a document collection, by dense matrix products.

Every query is a row of term weights, every document a row of term impacts, and a score
is their inner product. Queries are cut into tiles that keep only the terms they use. A
task turns some documents at a time into a dense matrix over such a tile's terms and
multiplies the two. Weights and impacts are whole numbers, and terms are cut so that no
sum reaches 2^53, so the products in double precision are exact. A task remembers the best
documents of each query, equal scores by document id, and hands only those on.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.scratch import written

#: Characters of query text handled in one pass over the documents.
PASS_CHARACTERS = 4_000_000
#: Queries and documents that are multiplied at once.
TILE_ITEMS = 256
TILE_DOCUMENTS = 1024
#: Bytes of a text that are cut into words at once.
PIECE_BYTES = 1 << 20
#: An impact stays below this, and sums of doubles are exact below EXACT.
MOST_IMPACT = 1_000_000
EXACT = 2**53

#: Bytes of a term stay, with A-Z in lower case; all others separate terms. A character
#: beyond ASCII belongs to a term, and so do all its bytes.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, times array<long>"
HIT_SCHEMA = "item_id long, doc_id long, score long"


def words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, some at a time."""
    start = 0
    while start < len(text):
        piece = text[start : start + PIECE_BYTES].translate(TERM_BYTES)
        end = len(piece) if start + PIECE_BYTES >= len(text) else piece.rfind(b" ") + 1
        if not end:  # one term fills the piece: go on to where it ends
            end = next((i for i in range(start, len(text)) if TERM_BYTES[text[i]] == 32), len(text)) - start
            piece = text[start : start + end].translate(TERM_BYTES)
        yield piece[:end].split()
        start += end


def _count_terms(vocabulary):
    """Per document: its number of terms, and how often it has those of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary())):
                found: Counter = Counter()
                for some in words(text.as_py()):
                    found.update(map(number, some))
                total = found.total()
                found.pop(None, None)
                rows.append((doc_id.as_py(), total, list(found), list(found.values())))
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n_terms", "terms", "times"]
            )

    return count


def _tiles(terms_of: dict[int, set[int]], weights: np.ndarray) -> list[tuple]:
    """Queries in tiles: their ids, the terms they use, and where which weight stands."""
    tiles = []
    items = sorted(terms_of)
    for start in range(0, len(items), TILE_ITEMS):
        some = items[start : start + TILE_ITEMS]
        used = np.array(sorted(set().union(*(terms_of[i] for i in some))), dtype=np.int64)
        column = np.repeat(np.arange(len(some)), [len(terms_of[i]) for i in some])
        terms = np.array([t for i in some for t in sorted(terms_of[i])], dtype=np.int64)
        tiles.append((np.array(some), used, np.searchsorted(used, terms), column, weights[terms]))
    return tiles


class _Best:
    """The best documents of each query in a tile, among those seen so far."""

    def __init__(self, items: np.ndarray, k: int):
        self.items, self.k = items, k
        self.least = np.ones(len(items), dtype=np.int64)
        self.found = (np.empty(0, np.int64),) * 3

    def add(self, documents: np.ndarray, scores: np.ndarray) -> None:
        # A score equal to the last one kept may still win by its smaller document id.
        rows, columns = np.nonzero(scores >= self.least)
        if not len(rows):
            return
        new = (columns, documents[rows], scores[rows, columns])
        column, document, score = (np.concatenate(pair) for pair in zip(self.found, new))
        order = np.lexsort((document, -score, column))
        column, document, score = column[order], document[order], score[order]
        rank = np.arange(len(column)) - np.searchsorted(column, column)
        last = rank == self.k - 1
        self.least[column[last]] = score[last]
        kept = rank < self.k
        self.found = (column[kept], document[kept], score[kept])


def _score(tiles, documents: int, terms: int, k: int):
    """Multiply a partition's documents with all tiles; return each query's best."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = []
        for items, used, row, column, weight in tiles.value:
            step = max(1, (EXACT - 1) // (MOST_IMPACT * max(1, int(weight.max(initial=0)))))
            prepared.append((used, row, column, weight, step, _Best(items, k)))
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCUMENTS):
                some = batch.slice(start, TILE_DOCUMENTS)
                ids, lengths = some["doc_id"].to_numpy(), some["n_terms"].to_numpy()
                held = np.repeat(np.arange(len(some)), np.diff(some["terms"].offsets.to_numpy()))
                term = some["terms"].flatten().to_numpy().astype(np.int64)
                times = some["times"].flatten().to_numpy()
                length_part = 10 + 90 * lengths * documents // terms
                impact = 1_000_000_000 * times // (1000 * times + 8 * length_part[held])
                for used, row, column, weight, step, best in prepared:
                    at = np.minimum(np.searchsorted(used, term), len(used) - 1)
                    mine = used[at] == term
                    impacts = np.zeros((len(some), len(used)))
                    impacts[held[mine], at[mine]] = impact[mine]
                    weights = np.zeros((len(used), len(best.items)))
                    weights[row, column] = weight
                    scores = np.zeros((len(some), len(best.items)), dtype=np.int64)
                    for first in range(0, len(used), step):
                        part = slice(first, first + step)
                        scores += (impacts[:, part] @ weights[part]).astype(np.int64)
                    best.add(ids, scores)
        for *_, best in prepared:
            column, document, score = best.found
            yield pa.record_batch(
                [pa.array(best.items[column], pa.int64()), pa.array(document), pa.array(score)],
                names=["item_id", "doc_id", "score"],
            )

    return score


def _search_some(texts: DataFrame, items: list, k: int) -> DataFrame:
    context = texts.sparkSession.sparkContext
    vocabulary: dict[bytes, int] = {}
    terms_of: dict[int, set[int]] = {}
    for item_id, text in items:
        for some in words(text.encode()):
            terms_of.setdefault(item_id, set()).update(vocabulary.setdefault(w, len(vocabulary)) for w in some)
    counts = written(texts.mapInArrow(_count_terms(context.broadcast(vocabulary)), COUNTS_SCHEMA).filter("n_terms > 0"))
    documents, terms = counts.agg(F.count("*"), F.sum("n_terms")).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, found in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = found
    weights = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64
    )
    tiles = context.broadcast(_tiles(terms_of, weights))
    matching = counts.filter("size(terms) > 0")
    return matching.mapInArrow(_score(tiles, documents, terms or 1, k), HIT_SCHEMA)


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ``documents`` for each of ``items``: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with
    A-Z in lower case. A rare term weighs more, and repeats of a term count less and less,
    the sooner the longer the document is. Each term of an item counts once. Only scores
    above 0 are returned; equal ones go by ascending doc_id. Null and empty texts match
    nothing and don't count as documents. Items with the same item_id are one item with
    the terms of all; those without an item_id are left out, as are documents without doc_id.
    """
    texts = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    asked = items.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    passes = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS)
    found = documents.sparkSession.createDataFrame([], HIT_SCHEMA)
    for number in range(passes):
        some = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        found = found.unionByName(_search_some(texts, some, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
