"""Mix sources to tempered weights.

A source's weight is its share of all tokens to a power between 0 (all sources alike)
and 1 (as they are). The power is searched so that no source repeats more often than
allowed. Each source then runs through its documents in a random order of blocks, again
and again until its part of the token budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.scratch import stored

#: Blocks in a source's order of documents.
BLOCKS = 1024
#: Powers tried at once, and how often the interval between two of them is searched again.
TRIES = 64
SEARCHES = 3


def word_count(text: Column) -> Column:
    """Tokens of a text for budgeting: runs of characters that aren't white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def tempered_weights(
    sizes: DataFrame, most_repeats: float = 2.0, least_entropy: float | None = None, budget: int | None = None
) -> DataFrame:
    """Adds ``weight`` (they sum to 1) and ``quota`` (tokens to draw) to ``sizes(source, tokens)``.

    Of the powers that meet the target the search takes the lowest that repeats no source
    more than ``most_repeats`` times or, if ``least_entropy`` (in nats) is given, the highest
    that mixes with that entropy. Without ``budget`` the mix is as small as it can be
    with every document in it at least once.
    """
    positive = sizes.filter("tokens > 0")
    low, high = 0.0, 1.0
    for _ in range(SEARCHES):
        powers = F.array(*[F.lit(low + (high - low) * i / TRIES) for i in range(TRIES + 1)])
        tried = positive.select("tokens", F.explode(powers).alias("power"))
        part = F.pow(F.col("tokens").cast("double"), "power")
        sums = tried.groupBy("power").agg(
            F.sum(part).alias("all"),
            F.sum(part * F.log(part)).alias("logs"),
            F.max(part / F.col("tokens")).alias("most"),
            F.min(part / F.col("tokens")).alias("least"),
        )
        size = F.lit(float(budget)) / F.col("all") if budget else 1 / F.col("least")
        if least_entropy is None:
            meets = F.col("most") * size <= most_repeats * (1 + 1e-9)
        else:
            meets = F.log("all") - F.col("logs") / F.col("all") < least_entropy
        found = sums.agg(
            F.max(F.when(~meets, F.col("power"))).alias("low"), F.min(F.when(meets, F.col("power"))).alias("high")
        ).first()
        if found["high"] is None:  # not even the sources as they are meet it
            low = high = 1.0
        elif found["low"] is None:
            low = high = 0.0
        else:
            low, high = found["low"], found["high"]
        if low == high:
            break
    power = high if least_entropy is None else low
    part = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(power))).otherwise(0.0)
    totals = sizes.select(part.alias("part"), "tokens").agg(
        F.sum("part").alias("all"), F.min(F.when(F.col("tokens") > 0, F.col("part") / F.col("tokens"))).alias("least")
    ).first()
    everything, least = totals["all"] or 1.0, totals["least"] or 1.0
    total = float(budget) if budget else everything / least
    weight = part / F.lit(everything)
    return sizes.withColumn("weight", weight).withColumn("quota", F.round(weight * total).cast("long"))


def mixed(documents: DataFrame, seed: int = 0, **target) -> DataFrame:
    """Which documents a training run reads, how often and in which order.

    ``documents`` has ``doc_id, source, text``; ``target`` goes to ``tempered_weights``.
    Returns a row for each time that a document is read: ``doc_id, source, tokens, epoch``
    (from 0), ``weight`` of its source, and ``position`` (from 0 to 1): reading in this
    order keeps the mix near its weights all along. A source's last epoch is cut at
    the document that uses up its quota. Rows with a null source form a source;
    documents without words count no tokens and are read in every started epoch.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS))
    sized = stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("tokens")).withColumn("block", block)
    )
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("tokens").alias("in_block")))
    sizes = stored(blocks.groupBy("source").agg(F.sum("in_block").alias("tokens")))
    weights = stored(tempered_weights(sizes, **target).withColumnRenamed("tokens", "in_source"))
    before = F.coalesce(
        F.sum("in_block").over(
            Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    placed = blocks.withColumn("before", before).alias("b").join(
        weights.alias("w"), F.expr("b.source <=> w.source")
    )
    worded = F.col("in_source") > 0
    epochs = F.when(worded, F.floor(F.col("quota") / F.col("in_source"))).otherwise(1)
    left = F.when(worded, F.col("quota") - F.col("epochs") * F.col("in_source") - F.col("before"))
    placed = stored(
        placed.withColumn("epochs", epochs)
        .withColumn("left", F.coalesce(left, F.lit(0)))
        .select(F.col("b.source").alias("of"), F.col("block").alias("at"), "in_block", "before", "in_source", "weight", "quota", "epochs", "left")
    )
    joined = sized.join(placed, F.expr("source <=> of AND block = at")).drop("of", "at")
    # In the block where a quota ends, documents count one by one.
    ending = "left > 0 AND left < in_block"
    order = (
        Window.partitionBy("source", "block")
        .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    used = F.coalesce(F.sum("tokens").over(order), F.lit(0))
    read = joined.filter(f"NOT ({ending})").withColumn("again", F.expr("left > 0")).unionByName(
        joined.filter(ending).withColumn("again", used < F.col("left"))
    )
    times = F.col("epochs") + F.col("again").cast("int")
    start = F.col("epoch") * F.col("in_source") + F.col("before")
    return (
        read.filter(times > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)))
        .select(
            "doc_id",
            "source",
            "tokens",
            F.col("epoch").cast("int"),
            "weight",
            F.coalesce(start / F.nullif("quota", F.lit(0)), F.lit(0.0)).alias("position"),
        )
    )
