"""Find secrets in texts: known formats by pattern, others by tests of randomness.

A long token is taken for a random secret if it passes a battery of tests against
random characters of its encoding (how evenly the alphabet is used, runs of low and
high characters, correlation of neighbours) and if ordinary text would hardly look so
even. What "hardly" means is set over all tokens of similar length at once, so that
the expected share of ordinary tokens among the findings stays below a limit: short
tokens, which look random by chance, need stronger evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.scratch import stored

#: Pattern of each known kind, in order of precedence, with the group and characters it needs.
KINDS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]++", 0, 20),
    # Runs are whole, so shorter ones need not be matched at all.
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
)
RANDOM = "random"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

#: Characters of each encoding in the order of their values, and how likely two characters
#: of ordinary text in it are equal.
ENCODINGS = {
    "hex": ("0123456789abcdef", 0.10),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.060),
}
#: A test rejects randomness below this probability.
SIGNIFICANCE = 0.001
#: Expected share of ordinary tokens among the random ones found.
FALSE_DISCOVERIES = 0.01


def pieces(text: Column, pattern: str) -> Column:
    """Each match in order, as its string and the number of code points since the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(found, between, lambda m, g: F.struct(m.alias("value"), F.length(g).alias("gap")))
    # The text after the last match has no match of its own.
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())
    return F.when(F.size(found) > 0, pairs)


def spans(found: DataFrame) -> DataFrame:
    """``row, rank, kind, start, end, value`` of every match in the ``pieces`` columns of ``found``.

    Positions count code points; the end is exclusive. A match lies behind all gaps and
    matches of its kind before it, so running sums give the positions, in one pass however
    many matches a text has.
    """
    every = None
    for rank, kind in enumerate([name for name, *_ in KINDS] + [RANDOM]):
        one = found.select("row", F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.posexplode(kind).alias("place", "piece"))
        every = one if every is None else every.unionByName(one)
    so_far = Window.partitionBy("row", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("piece.value")
    end = F.sum(F.col("piece.gap") + length).over(so_far).cast("int")
    placed = every.withColumn("end", end).select(
        "row", "rank", "kind", (F.col("end") - length).alias("start"), "end", F.col("piece.value").alias("value")
    )
    for name, pattern, group, least in KINDS:
        enough = F.length(F.regexp_extract("value", pattern, group)) >= least
        placed = placed.filter((F.col("kind") != name) | enough)
    return placed


def apart(placed: DataFrame) -> DataFrame:
    """``placed`` without the random tokens that touch a match of a known kind."""
    # Of the matches that begin before a token ends, the one that reaches furthest decides.
    is_token = F.col("kind") == RANDOM
    turn = F.when(is_token, 2 * F.col("end") - 1).otherwise(2 * F.col("start"))
    before = Window.partitionBy("row").orderBy(turn).rowsBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(~is_token, F.col("end"))).over(before)
    return placed.withColumn("reach", reach).filter(~is_token | F.col("reach").isNull() | (F.col("reach") <= F.col("start"))).drop("reach")


def _tail(z: Column) -> Column:
    """The probability of a standard normal value above ``z``, to three digits."""
    return 1 / (1 + F.exp(F.lit(0.07056) * z * z * z + F.lit(1.5976) * z))


def battery(tokens: DataFrame) -> DataFrame:
    """Adds to ``tokens(value)``: ``random`` (no test rejects) and ``ordinary`` (how likely
    ordinary text uses its characters as evenly)."""
    encoding = (
        F.when(F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
        .when(F.col("value").rlike("^[A-Z2-7]+$"), "base32")
        .otherwise("base64")
    )

    def per_encoding(pick) -> Column:
        out = F.lit(pick("base64"))
        for name in ("base32", "hex"):
            out = F.when(F.col("encoding") == name, F.lit(pick(name))).otherwise(out)
        return out

    plain = F.when(F.col("encoding") == "hex", F.lower("value")).otherwise(F.translate("value", "-_", "+/"))
    n, k = F.col("n"), F.col("k")
    rows = tokens.withColumn("encoding", encoding).withColumns(
        {
            "plain": plain,
            "alphabet": per_encoding(lambda e: ENCODINGS[e][0]),
            "alike": per_encoding(lambda e: ENCODINGS[e][1]),
            "k": per_encoding(lambda e: float(len(ENCODINGS[e][0]))),
            "n": F.length("value").cast("double"),
        }
    )
    characters = F.split("plain", "")
    codes = F.transform(characters, lambda c: (F.instr(F.col("alphabet"), c) - 1).cast("double"))
    rows = rows.withColumn("codes", codes).withColumn(
        "squares",
        F.aggregate(
            F.array_distinct(characters),
            F.lit(0.0),
            lambda total, c: total + F.pow(n - F.length(F.replace("plain", c, F.lit(""))), F.lit(2.0)),
        ),
    )
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    rows = rows.withColumn("mean", total(F.col("codes")) / n)
    following = F.slice("codes", 2, F.size("codes"))
    current = F.slice("codes", 1, F.size("codes") - 1)
    centred = F.zip_with(current, following, lambda a, b: (a - F.col("mean")) * (b - F.col("mean")))
    changes = F.zip_with(current, following, lambda a, b: ((a < k / 2) != (b < k / 2)).cast("double"))
    high = total(F.transform("codes", lambda x: (x >= k / 2).cast("double")))
    rows = rows.withColumns(
        {
            "spread": total(F.transform("codes", lambda x: F.pow(x - F.col("mean"), F.lit(2.0)))),
            "neighbours": total(centred),
            "runs": total(changes) + 1,
            "high": high,
        }
    )
    degrees = k - 1
    chi = F.col("squares") * k / n - n
    uneven = (F.pow(chi / degrees, F.lit(1 / 3)) - (1 - 2 / (9 * degrees))) / F.sqrt(2 / (9 * degrees))
    expected = 2 * F.col("high") * (n - F.col("high")) / n + 1
    deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    runs = F.abs(F.col("runs") - expected) / deviation
    serial = F.abs(F.col("neighbours") / F.greatest("spread", F.lit(1e-9))) * F.sqrt(n)
    alike = n * (n - 1) * F.col("alike")
    even = (F.col("squares") - n - alike) / F.sqrt(2 * alike)
    passes = (
        (_tail(uneven) >= SIGNIFICANCE)
        & (2 * _tail(runs) >= SIGNIFICANCE)
        & (2 * _tail(serial) >= SIGNIFICANCE)
    )
    return rows.select(*tokens.columns, passes.alias("random"), _tail(-even).alias("ordinary"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Where each whole text holds secrets.

    Returns one row per document: ``doc_id``, the matches of each known kind (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256`` (of their joined ``kind:start:end``),
    ``spans`` (the same for all findings, with random tokens that touch no other finding)
    and ``n_random``. Positions count code points. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = [(name, pattern) for name, pattern, *_ in KINDS] + [(RANDOM, TOKEN)]
    found = stored(
        documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            *[pieces(text, pattern).alias(name) for name, pattern in patterns],
        )
    )
    placed = stored(apart(spans(found)))
    tokens = battery(placed.filter(F.col("kind") == RANDOM).drop("kind", "rank"))
    # Evidence in steps of a tenth of a decade, lengths in doublings: a small table at any scale.
    evidence = F.least(F.floor(-10 * F.log10(F.greatest("ordinary", F.lit(1e-30)))), F.lit(300))
    tokens = stored(
        tokens.select(
            "row", "start", "end", "random", evidence.alias("evidence"), F.floor(F.log2(F.length("value"))).alias("size")
        )
    )
    steps = tokens.groupBy("size", "evidence").agg(
        F.count("*").alias("tokens"), F.count_if("random").alias("random")
    )
    stronger = Window.partitionBy("size").orderBy(F.desc("evidence"))
    all_tokens = F.sum("tokens").over(Window.partitionBy("size"))
    chance = F.pow(F.lit(10.0), -F.col("evidence") / 10) * all_tokens
    limits = (
        steps.withColumn("false_share", chance / F.nullif(F.sum("random").over(stronger), F.lit(0)))
        .filter(F.col("false_share") <= FALSE_DISCOVERIES)
        .groupBy("size")
        .agg(F.min("evidence").alias("least"))
    )
    secrets = (
        tokens.filter("random")
        .join(F.broadcast(limits), "size")  # a row for each doubling of length
        .filter("evidence >= least")
        .select("row", "start", F.lit(len(KINDS)).alias("rank"), "end", F.lit(RANDOM).alias("kind"))
    )
    base = placed.filter(F.col("kind") != RANDOM).select("row", "start", "rank", "end", "kind")
    of_document = base.unionByName(secrets).groupBy("row").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind, _ in patterns],
        F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("all"),
    )
    listed = lambda column: F.array_join(
        F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    joined = found.select("doc_id", "row").join(of_document, "row", "left").withColumn("all", F.coalesce("all", nothing))
    count = lambda kind: F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}")
    return joined.select(
        "doc_id",
        *[count(name) for name, *_ in KINDS],
        F.sha2(listed(F.filter("all", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        listed(F.col("all")).alias("spans"),
        count(RANDOM),
    )
