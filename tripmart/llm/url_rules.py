"""Allow and block lists for URLs, matched by host and path.

A rule names a host and the start of a path. It fits that host and its subdomains, and
of all rules that fit a URL the longest one decides. The rules form a trie: host labels
from the last to the first, then path segments. Every worker holds the whole trie, so a
URL is judged by a walk along its own labels and segments, whatever the number of rules.
Lists too long for that are joined instead.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest list, in rules and in characters, that is sent to the workers as a trie.
TRIE_RULES = 500_000
TRIE_CHARACTERS = 32_000_000

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host in lower case and its path; both empty for null or without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, HOST_AND_PATH, i), F.lit("")) for i in (1, 2))
    return _lower(host), path


class Trie:
    """Rules by host label, last label first, then by path segment.

    The last part of a rule's path may end within a segment, so each node keeps the
    beginnings that the next segment may have.
    """

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            *folders, start = path.split("/")
            labels = ["." + label for label in reversed(host.split("."))] if host else []
            node = self.root
            for step in labels + ["/" + folder for folder in folders]:
                node = node.setdefault(step, {})
            starts, lengths = node.setdefault("starts", ({}, set()))
            starts[start] = (len(host) + len(path), len(host), host + path, verdict)
            lengths.add(len(start))

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The text and verdict of the longest rule that fits."""
        segments = path.split("/")
        best: tuple = (-1, 0, None, None)
        node = self.root
        for label in [None, *reversed(host.split("."))]:
            if label is not None:
                node = node.get("." + label)
            if node is None:
                break
            inner = node
            for segment in segments:
                starts, lengths = inner.get("starts", ({}, ()))
                for length in lengths:
                    best = max(best, starts.get(segment[:length], best), key=lambda rule: rule[:2])
                inner = inner.get("/" + segment)
                if inner is None:
                    break
        return best[2:]


def _by_trie(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    trie = parsed.sparkSession.sparkContext.broadcast(Trie([tuple(r) for r in rules.collect()]))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [trie.value.longest(host, path) for host, path in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    return parsed.withColumn("judged", judge("host", "path"))


def _by_join(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    urls = parsed.select("host", "path").distinct()
    labels, segments = F.split("host", r"\."), F.split("path", "/")

    def ends(i: Column) -> Column:
        return F.array_join(F.slice(labels, i, F.size(labels)), ".")

    def folders(i: Column) -> Column:
        return F.concat(F.array_join(F.slice(segments, 1, i), "/"), F.lit("/"))

    hosts = F.array_union(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(labels)), ends))
    within = F.filter(F.sequence(F.lit(0), F.size(segments) - 1), lambda i: i > 0)
    steps = urls.withColumn("rule_host", F.explode(hosts)).withColumn(
        "folder", F.explode(F.array_union(F.array(F.lit("")), F.transform(within, folders)))
    )
    keyed = rules.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.regexp_extract("path", r"(?s)^(?:.*/)?", 0).alias("folder"),
        "verdict",
    )
    text = F.concat("rule_host", "rule_path")
    longest = F.max_by(F.struct(text.alias("rule"), "verdict"), F.struct(F.length(text), F.length("rule_host")))
    fitting = steps.join(keyed, ["rule_host", "folder"]).filter(F.startswith("path", "rule_path"))
    return parsed.join(fitting.groupBy("host", "path").agg(longest.alias("judged")), ["host", "path"], "left")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with the ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits a URL
    whose host is the rule's or ends in it after a dot, and whose path starts with the
    rule's; an empty host fits every URL. The longest rule decides, counted in characters
    of host and path, then of the host alone. If the same rule is in both lists, it blocks.
    Where none fits, ``rule`` is null and the verdict is ``otherwise``. Rules with a null
    count as having an empty text there. All rows stay, and columns of ``pages`` with the
    new names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    parsed = pages.drop(*added).withColumns({"host": host, "path": path})
    rules = (
        rules.select(_lower(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    size = rules.agg(F.count("*"), F.sum(F.length("host") + F.length("path"))).first()
    small = size[0] <= TRIE_RULES and (size[1] or 0) <= TRIE_CHARACTERS
    judged = _by_trie(parsed, rules) if small else _by_join(parsed, rules)
    kept = [c for c in pages.columns if c not in added]
    return judged.select(
        *kept,
        "host",
        "path",
        F.col("judged.rule").alias("rule"),
        F.coalesce("judged.verdict", F.lit(otherwise)).alias("verdict"),
    )
