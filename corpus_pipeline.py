"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept. Stages are written to the
shared folder in ``spark.checkpoint.dir`` and read again, so a lost executor or a
restarted stage never repeats the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import line_templates, minhash, mixing, packing, quality
from tripmart.llm.scratch import ensure_checkpoint_dir
from tripmart.workspace import new_workspace


def keep_good_writing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality.fitted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.accepted(docs, model)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents of which nothing else is left."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.filter(r"n_dropped = 0 OR text RLIKE '\\S'").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    others = minhash.near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice each, to even out the sources."""
    readings = mixing.mixed(docs).groupBy("doc_id").agg((F.max("epoch") + 1).alias("readings"))
    times = F.sequence(F.lit(1), F.coalesce("readings", F.lit(1)))
    repeated = docs.join(readings, "doc_id", "left").withColumn("reading", F.explode(times))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_writing),
    ("line_templates", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the placed pieces."""
    ensure_checkpoint_dir(spark)
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
