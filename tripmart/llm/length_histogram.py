"""Token counts of a corpus as an exact histogram of document lengths.

The histogram has a row for each length that occurs. Its suffix sums answer what any
context limit keeps and cuts without another look at the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.encoding import broadcast_ranks, encoding
from tripmart.llm.scratch import stored

#: Lengths summed together first, so that no task sees more than this many rows.
BLOCK = 4096


def token_lengths(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Each text's ``length`` in tokens; a null text has none."""
    ranks = broadcast_ranks(documents.sparkSession, ranks_path)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(ranks.value).encode, allowed_special="all")
        for batch in batches:
            lengths = [len(encode(text.as_py())) if text.is_valid else 0 for text in batch.column(0)]
            yield pa.record_batch([pa.array(lengths, pa.int64())], names=["length"])

    return documents.select("text").mapInArrow(measure, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per ``length`` that occurs, with sums over all documents at least that long.

    ``documents`` have exactly this length. ``documents_from`` and ``tokens_from`` sum over
    this length and all greater ones; ``share_up_to`` is the share of documents no longer
    than this (its quantile); ``tokens_kept`` is what is left of the corpus if every
    document is cut to this length.
    """
    counted = lengths.groupBy("length").agg(F.count("*").alias("documents"))
    # Stored, as two sums read it: otherwise every text would be encoded twice.
    counted = stored(
        counted.withColumns(
            {"tokens": F.col("documents") * F.col("length"), "block": F.floor(F.col("length") / BLOCK)}
        )
    )
    blocks = counted.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        *[F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_after") for c in ("d", "t")],
        *[F.sum(c).over(everything).alias(f"{c}_all") for c in ("d", "t")],
    )
    inside = Window.partitionBy("block").orderBy(F.desc("length"))
    summed = counted.join(blocks, "block").withColumns(
        {
            "documents_from": F.sum("documents").over(inside) + F.col("d_after"),
            "tokens_from": F.sum("tokens").over(inside) + F.col("t_after"),
        }
    )
    longer_documents = F.col("documents_from") - F.col("documents")
    longer_tokens = F.col("tokens_from") - F.col("tokens")
    return summed.select(
        "length",
        "documents",
        "documents_from",
        "tokens_from",
        (1 - longer_documents / F.col("d_all")).alias("share_up_to"),
        (F.col("t_all") - longer_tokens + longer_documents * F.col("length")).alias("tokens_kept"),
    )


def kept_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``(limit, tokens_kept)``: what cutting every document to each limit leaves of the corpus."""
    total = F.max("tokens_from")
    columns = []
    for limit in limits:
        longer = F.min_by(
            F.struct("tokens_from", "documents_from"), F.when(F.col("length") > limit, F.col("length"))
        )
        cut = F.when(
            F.min(F.when(F.col("length") > limit, F.col("length"))).isNotNull(),
            longer["tokens_from"] - longer["documents_from"] * limit,
        ).otherwise(0)
        columns.append(F.struct(F.lit(limit).alias("limit"), (total - cut).alias("tokens_kept")))
    return histogram.agg(F.array(*columns).alias("rows")).select(F.inline("rows"))
