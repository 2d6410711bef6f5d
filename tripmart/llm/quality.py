"""Score the quality of documents with an additive model of their writing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.additive_model import AdditiveModel, fit
from tripmart.llm.scratch import stored

#: Most labelled documents that the model is fitted on.
SAMPLE_ROWS = 20_000
#: Scores from this one on predict label 1.
ACCEPTED = 0.7

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SENTENCE = b".,;:?'\"-()"
OTHER = b"!#$%&*+/<=>@[\\]^_`{|}~"

FEATURES = (
    "words (logarithm)",
    "mean word length",
    "share of distinct words",
    "share of the commonest word",
    "share of capitals",
    "share of digits",
    "share of sentence marks",
    "share of other symbols",
    "share of distinct lines",
    "words in a line (logarithm)",
)


def features(text: str | None) -> list[float]:
    """What the model knows of a text, in the order of ``FEATURES``."""
    data = (text or "").encode("utf-8", "replace")
    words, lines, size = data.split(), data.split(b"\n"), max(len(data), 1)
    count = max(len(words), 1)
    share = lambda marks: 1 - len(data.translate(None, marks)) / size if data else 0.0
    often = Counter(words)
    return [
        float(np.log1p(len(words))),
        len(data) / count,
        len(often) / count,
        max(often.values(), default=0) / count,
        share(UPPER),
        share(DIGITS),
        share(SENTENCE),
        share(OTHER),
        len(set(lines)) / len(lines),
        float(np.log1p(len(words) / len(lines))),
    ]


def in_fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document belongs to the fold whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == held_out, F.lit(False))


def fitted(
    documents: DataFrame,
    labels: DataFrame,
    folds: int = 4,
    held_out: int = 2,
    sample_rows: int = SAMPLE_ROWS,
) -> AdditiveModel:
    """Fit the model to documents marked in ``labels(doc_id, quality)``, 1 for good ones.

    It learns from a random sample of at most ``sample_rows`` labels, none from the
    held-out fold. Null labels teach nothing; without any label every score is near 1.
    """
    learned = labels.filter("quality IN (0, 1)").filter(~in_fold(F.col("doc_id"), folds, held_out))
    sample = learned.select("doc_id", F.col("quality").alias("label"))
    sample = stored(sample.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample_rows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("label"), pa.array(rows, pa.list_(pa.float64()))]
            yield pa.record_batch(columns, names=["label", "features"])

    # At most ``sample_rows`` ids of 16 bytes each.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.select(F.col("label").cast("int"), "text")
    known = texts.mapInArrow(scan, "label int, features array<double>").toPandas()
    rows = np.array(known["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(rows, known["label"].to_numpy(dtype=float))


def text_scores(model: AdditiveModel, texts: pa.Array) -> np.ndarray:
    """The model's score of each whole text; a null text counts as empty."""
    rows = [features(text.as_py()) for text in texts]
    return model.scores(np.array(rows, dtype=float).reshape(-1, len(FEATURES)))


def quality_scores(
    documents: DataFrame, model: AdditiveModel, folds: int = 4, held_out: int = 2
) -> DataFrame:
    """Score every document: ``doc_id, held_out, score`` (0 to 1) and ``predicted`` (0 or 1).

    Null texts count as empty and are scored too; repeated rows get equal scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(text_scores(model, batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), scores], names=["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        in_fold(F.col("doc_id"), folds, held_out).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def accepted(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """The rows of ``documents`` that the model predicts to be good, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(model, batch.column("text")) >= ACCEPTED))

    return documents.mapInArrow(keep, documents.schema)
