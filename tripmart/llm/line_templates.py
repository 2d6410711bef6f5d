"""Drop lines that recur across documents, word for word or as a form that is filled in.

A line recurs word for word once the documents that share it hold enough of its text
together, so the shorter a line, the more documents it takes to tell it from chance.

Forms are found by a tree of fixed depth: a line's number of words, then its leading words
with every number as a wildcard. Lines at one leaf are compared word by word. A word that
stands in the same place in many of them belongs to the form, all others are what was
filled in. Such a line may still say something new, so a form needs many documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.scratch import written

#: Bytes of a line that all documents with it must hold together: 75 in each of two, or the
#: 20 of "All rights reserved." in each of eight.
EVIDENCE = 150
#: Lines that must agree on a word, and documents that must share a form.
FORM_DOCUMENTS = 20
#: Most leading words that lead to a leaf. Of short lines, half the words do.
DEPTH = 4
#: A word with a digit. It is only looked for where a word begins.
NUMBER = r"(?<!\S)[^\s0-9]*+[0-9]\S*"


def _lines(text: str) -> Column:
    return F.split(text, "\n", -1)


def _parsed(documents: DataFrame) -> DataFrame:
    """Each document's different lines: their hash, bytes, number of words and leaf.

    Left out are lines without a letter, such as rules, brackets and rows of numbers, which
    only shape a text or hold nothing but data.
    """
    lines = documents.filter("doc_id IS NOT NULL").select("doc_id", F.explode(F.array_distinct(_lines("text"))).alias("line"))
    words = lines.filter(F.col("line").rlike(r"\p{L}")).withColumn(
        "words", F.length("line") - F.length(F.translate("line", " ", "")) + 1
    )
    leading = F.expr(f"substring_index(line, ' ', int(least({DEPTH}, (words + 1) div 2)))")
    return words.select(
        "doc_id",
        "line",
        F.xxhash64("line").alias("hash"),
        F.octet_length("line").alias("bytes"),
        "words",
        F.xxhash64("words", F.regexp_replace(leading, NUMBER, "<*>")).alias("leaf"),
    )


def _same_lines(parsed: DataFrame) -> DataFrame:
    """``hash`` of each line that recurs word for word, and the ``first`` document with it."""
    shared = parsed.groupBy("hash").agg(
        F.count("*").alias("found"), F.min("doc_id").alias("first"), F.first("bytes").alias("bytes")
    )
    return shared.filter(f"found > 1 AND found * bytes >= {EVIDENCE}").select("hash", "first")


def _filled_forms(parsed: DataFrame) -> DataFrame:
    """``hash`` of each line that fills in a recurring form, and the ``first`` document with it."""
    crowded = (
        parsed.groupBy("leaf")
        .agg(F.count("*").alias("found"), F.min("hash").alias("least"), F.max("hash").alias("most"))
        .filter(f"found >= {FORM_DOCUMENTS} AND least != most")
        .select("leaf")
    )
    lines = written(parsed.join(crowded, "leaf").select("doc_id", "leaf", "hash", "words", "line"))
    different = lines.groupBy("leaf", "hash", "words").agg(F.first("line").alias("line"))
    places = written(different.select("leaf", "hash", "words", F.posexplode(F.split("line", " ", -1)).alias("place", "word")))
    common = places.groupBy("leaf", "place", "word").count().filter(f"count >= {FORM_DOCUMENTS}").drop("count")
    forms = (
        places.join(common, ["leaf", "place", "word"])
        .groupBy("leaf", "hash", "words")
        .agg(
            F.bit_xor(F.xxhash64("place", "word")).alias("form"),
            F.count("*").alias("fixed"),
            F.sum(F.octet_length("word")).alias("bytes"),
        )
        .filter("fixed * 2 > words")
    )
    filled = written(lines.select("doc_id", "leaf", "hash").join(forms, ["leaf", "hash"]))
    recurring = (
        filled.groupBy("leaf", "form")
        .agg(F.count_distinct("doc_id").alias("found"), F.min("doc_id").alias("first"), F.first("bytes").alias("bytes"))
        .filter(f"found >= {FORM_DOCUMENTS} AND found * bytes >= {EVIDENCE}")
    )
    return filled.join(recurring, ["leaf", "form"]).select("hash", "first").distinct()


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that recur across them.

    The document with the smallest doc_id keeps a recurring line, or its filling of a form.
    Keeps all rows and columns, and adds ``n_lines`` and ``n_dropped`` in place of columns with
    these names. Null texts stay null and empty ones empty. Rows without doc_id keep their
    lines, and rows with the same doc_id count as one document. ``n_chars``, where present, is
    counted anew for texts that lose a line.
    """
    added = ("n_lines", "n_dropped")
    documents = documents.drop(*added)
    parsed = written(_parsed(documents))
    recurring = _same_lines(parsed).unionByName(_filled_forms(parsed)).groupBy("hash").agg(F.min("first").alias("first"))
    dropped = (
        parsed.select("doc_id", "hash")
        .join(recurring, "hash")
        .filter("doc_id != first")
        .groupBy(F.col("doc_id").alias("dropped_doc_id"))
        .agg(F.collect_set("hash").alias("dropped_hashes"))
    )
    own = F.struct(*documents.columns).alias("own")
    joined = documents.select(own).join(dropped, F.col("own.doc_id") == F.col("dropped_doc_id"), "left")
    # Only documents that lose a line are split again.
    kept = F.filter(_lines("own.text"), lambda line: ~F.array_contains("dropped_hashes", F.xxhash64(line)))
    cleaned = joined.select("own", F.when(F.col("dropped_hashes").isNotNull(), kept).alias("kept"))
    text = F.coalesce(F.array_join("kept", "\n"), "own.text")
    n_lines = F.coalesce(F.regexp_count("own.text", F.lit("\n")) + 1, F.lit(0)).cast("long")
    changed = {"text": text}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("kept").isNotNull(), F.length(text)).otherwise(F.col("own.n_chars")).cast(kind)
    return cleaned.select(
        *[changed.get(c, F.col("own")[c]).alias(c) for c in documents.columns],
        n_lines.alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_dropped"),
    )
