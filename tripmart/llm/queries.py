"""Queries over the corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    binary_codes,
    length_histogram,
    lexical_search,
    line_templates,
    minhash,
    mixing,
    packing,
    quality,
    secret_scan,
    top_products,
    toxicity,
    url_rules,
    whitening,
)


#: Hosts and paths that are blocked or, within a blocked part, allowed.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in 64ths."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long"), top_products.whole_numbers(F.col("embedding")).alias("vector")
    )
    return top_products.top_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of same-label vectors with a cosine of 0.98 or more."""
    return binary_codes.near_vectors(read_table(spark, folder, "embeddings"), least=0.98)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of known formats, and random tokens, in every document."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    documents = read_table(spark, folder, "documents")
    return line_templates.drop_recurring_lines(documents.select("doc_id", "text"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per token length, with what every context limit keeps."""
    documents = read_table(spark, folder, "documents")
    return length_histogram.length_histogram(length_histogram.token_lengths(documents))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of a document in a mix where no source repeats more than twice."""
    return mixing.mixed(read_table(spark, folder, "documents"), most_repeats=2.0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    documents = read_table(spark, folder, "documents")
    model = quality.fitted(documents, read_table(spark, folder, "labels"))
    return quality.quality_scores(documents, model)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    return toxicity.toxicity_scores(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the longest rule that fits them, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).drop("url")


def benchmark_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most words with each benchmark item, rare words first."""
    return lexical_search.search(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 32 strongest principal components, one row per component."""
    vector = top_products.whole_numbers(F.col("embedding"))
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.transform(vector, lambda x: x + 1_000_000).alias("vector")
    )
    placed = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")
    return whitening.whiten(vectors, count=32).select(
        "vec_id", "n", F.col("deviation").cast("long"), "identity_error", placed
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("found.whitened").alias("whitened"),
        F.col("found.explained").alias("explained"),
        "identity_error",
    )
