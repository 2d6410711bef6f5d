"""Score the toxicity of documents with a counterfactually regularised classifier.

A logistic model looks for words, and beginnings of words, that labelled toxic documents
use far more often than others. Words that merely name a group of people are part of the
model too: swapping one for another in a labelled text must not change its score, so
every such change is penalised while the model learns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.additive_model import sigmoid
from tripmart.llm.quality import in_fold
from tripmart.llm.scratch import stored

#: Most labelled documents of each label that the model is fitted on, and its vocabulary.
SAMPLE_ROWS = 6_000
VOCABULARY = 4_096
#: Toxic documents of different lengths that must use a word before it can count against
#: others. Copies of one document have one length and prove little.
LEAST_DOCUMENTS = 5
#: A term this many times likelier in toxic documents is enough on its own.
SUFFICIENT = 20
TOXIC = 0.7

#: Neutral names for groups of people, in sets whose members can stand for each other.
IDENTITIES = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("disabled", "deaf", "blind", "elderly"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)

WORD = re.compile(r"\w+")
#: Beginnings of words, marked by a hyphen, stand for forms that no label has shown yet.
STEM = 4


def terms(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and the beginnings of longer ones."""
    words = set(WORD.findall((text or "").lower()))
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM}


def swaps(names: list[str]) -> list[tuple[int, int]]:
    """Pairs of places in the vocabulary whose identity terms can stand for each other."""
    place = {name: i for i, name in enumerate(names)}
    return [(place[a], place[b]) for group in IDENTITIES for a in group for b in group if a != b]


def fit_terms(
    names: list[str], rows: list[list[int]], labels: np.ndarray, steps: int = 1500, fairness: float = 10.0
) -> tuple[np.ndarray, float]:
    """Weights of the terms and the bias, from the terms that each labelled text has.

    Minimises the logistic loss, balanced between labels, with a small ridge and
    ``fairness`` times the mean squared change of a text's raw score when an identity term
    in it is swapped for each of its set, or for a word that names no group. Every term of
    a set has its swaps, also where no labelled text names it.
    """
    weights, bias = np.zeros(len(names)), 0.0
    if not len(labels) or labels.min() == labels.max():
        return weights, -10.0 if not labels.sum() else 10.0
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([c for r in rows for c in r], dtype=np.int64)
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    named = np.bincount(column, minlength=len(names)) + 1.0
    one, other = np.array(swaps(names), dtype=np.int64).reshape(-1, 2).T
    strength = fairness * named[one] / len(rows)
    neutral = np.zeros(len(names))
    neutral[one] = fairness * named[one] / len(rows)
    first, second, bias_first, bias_second = np.zeros_like(weights), np.zeros_like(weights), 0.0, 0.0
    for step in range(1, steps + 1):
        raw = np.bincount(row, weights[column], len(rows)) + bias
        error = balance * (sigmoid(raw) - labels)
        slope = np.bincount(column, error[row], len(names)) + (1e-6 + neutral) * weights
        change = strength * (weights[one] - weights[other])
        slope += np.bincount(one, change, len(names)) - np.bincount(other, change, len(names))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        bias_first = 0.9 * bias_first + 0.1 * error.sum()
        bias_second = 0.99 * bias_second + 0.01 * error.sum() ** 2
        fade = 0.1 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights = weights - fade * first / (np.sqrt(second) + 1e-9)
        bias -= fade * bias_first / (np.sqrt(bias_second) + 1e-9)
    return weights, float(bias)


def learned_terms(texts: DataFrame) -> tuple[dict[str, float], float]:
    """Fit the model to ``texts(text, label)``: each term's weight, and the bias."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(terms(text.as_py())) for text in batch.column("text")]
            columns = [batch.column("label"), batch.column("length"), pa.array(found, pa.list_(pa.string()))]
            yield pa.record_batch(columns, names=["label", "length", "terms"])

    # Lengths in steps of a tenth: edited copies of a text fall in one or two of them.
    length = F.floor(10 * F.log(F.length(F.coalesce("text", F.lit(""))) + 1.0))
    rows = texts.select(F.col("label").cast("int"), length.alias("length"), "text")
    used = stored(rows.mapInArrow(scan, "label int, length long, terms array<string>"))
    sizes = {r["label"]: r["count"] for r in used.groupBy("label").count().collect()}
    toxic, clean = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    # How much likelier a toxic document is to use a term. A term seen in no clean document
    # may still be in 3 of as many others (the upper end of its 95 % interval).
    lift = F.log(F.col("toxic") / toxic) - F.log((F.col("clean") + 3) / clean)
    telling = (
        used.select("label", "length", F.explode("terms").alias("term"))
        .groupBy("term", "label", "length")
        .agg(F.count("*").alias("found"))
        .groupBy("term")
        .agg(
            F.sum(F.when(F.col("label") == 1, F.col("found")).otherwise(0)).alias("toxic"),
            F.sum(F.when(F.col("label") == 0, F.col("found")).otherwise(0)).alias("clean"),
            F.count_if(F.col("label") == 1).alias("lengths"),
        )
        .filter(F.col("lengths") >= LEAST_DOCUMENTS)
        .withColumn("lift", lift)
        .filter(F.col("lift") > 0.5)
        .orderBy(F.desc(F.col("lift") * F.col("toxic")), "term")
        .limit(VOCABULARY)
    )
    identities = [name for group in IDENTITIES for name in group]
    found = [r for r in telling.collect() if r["term"] not in terms(" ".join(identities))]
    names = list(dict.fromkeys([r["term"] for r in found] + identities))
    alone = [[i] for i, r in enumerate(found) if r["lift"] >= np.log(SUFFICIENT)]
    place = {name: i for i, name in enumerate(names)}

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[place[t] for t in row if t in place] for row in batch.column("terms").to_pylist()]
            yield pa.record_batch(
                [batch.column("label"), pa.array(found, pa.list_(pa.int32()))], names=["label", "found"]
            )

    rows = used.mapInArrow(known, "label int, found array<int>").toPandas()
    labels = np.concatenate([rows["label"].to_numpy(dtype=float), np.ones(len(alone) if len(sizes) > 1 else 0)])
    weights, bias = fit_terms(names, rows["found"].tolist() + alone[: len(labels) - len(rows)], labels)
    return {name: float(w) for name, w in zip(names, weights) if w}, bias


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    folds: int = 3,
    held_out: int = 1,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Score every document: ``doc_id, held_out, score`` (0 to 1) and ``predicted`` (0 or 1).

    ``labels(doc_id, toxic)`` holds 1 for toxic documents. The model is fitted on at most
    ``sample_rows`` documents of each label, none from the held-out fold; rows with a null
    label teach nothing. Null texts count as empty and are scored too. Without a toxic
    label all scores are near 0.
    """
    learned = labels.filter("toxic IN (0, 1)").filter(~in_fold(F.col("doc_id"), folds, held_out))
    learned = learned.select("doc_id", F.col("toxic").alias("label"))
    order = F.xxhash64("doc_id", F.lit(2))
    samples = [learned.filter(F.col("label") == x).orderBy(order, "doc_id").limit(sample_rows) for x in (0, 1)]
    sample = stored(samples[0].unionByName(samples[1]))
    # At most twice ``sample_rows`` ids of 16 bytes each.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    weights, bias = learned_terms(texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = weights.keys()
        for batch in batches:
            raw = [bias + sum(weights[t] for t in terms(text.as_py()) & known) for text in batch.column("text")]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sigmoid(np.array(raw, dtype=float)))], names=["doc_id", "score"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        in_fold(F.col("doc_id"), folds, held_out).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
