"""URL rules, ranked word search and whitening against brute force, with odd rows among the input."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import lexical_search, url_rules, whitening

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("Shop.example.net", "/en/sale", "block"),
    ("example.com", "", "block"),
    ("example.com", "/de/a/", "allow"),
    ("example.com", "/de/a/", "block"),
    ("org", "/a.b", "allow"),
]
URLS = [
    None,
    "",
    "no scheme example.net/en/",
    "http://net",
    "http://net/",
    "http://a.example.NET/en/x?q=://b.org/",
    "http://a.example.net/en",
    "https://shop.example.net/en/sales#top",
    "https://xexample.com/de/a/",
    "https://m.example.com/de/a/b",
    "https://example.com?x=/de/a/",
    "http://w.org/a.bc/d",
    "http://w.org/a/.b",
    "://.net/\n",
    "http:///en/",
    "http://a.example.net/en/" + "deep/" * 3000,
]


def judged(url):
    head, found, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = (-1, 0, None, "allow")
    for rule_host, start, verdict in RULES:
        rule_host = rule_host.lower()
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(start):
            best = max(best, (len(rule_host + start), len(rule_host), rule_host + start, verdict))
    return (host, path, *best[2:])


@pytest.mark.parametrize("trie_rules", [100, 1])
def test_longest_rule_decides(spark, monkeypatch, trie_rules):
    monkeypatch.setattr(url_rules, "TRIE_RULES", trie_rules)
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS[3:6])], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, rules)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert [tuple(r)[2:] for r in sorted(found.collect(), key=lambda r: r.page_id)] == [judged(u) for u in URLS + URLS[3:6]]
    assert url_rules.judge_urls(pages, rules.limit(0)).filter("rule IS NULL AND verdict = 'allow'").count() == len(URLS) + 3
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best_documents(texts, items, k):
    counts = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    documents, total = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(word for c in counts.values() for word in c)
    rows = []
    for item, words in sorted(items.items()):
        scores = []
        for doc, found in counts.items():
            m = 10 + 90 * found.total() * documents // total
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1)))
                * (10**9 * found[w] // (1000 * found[w] + 8 * m))
                for w in words
            )
            scores += [(-score, doc)] * (score > 0)
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_brute_force(spark, monkeypatch, small):
    if small:  # several passes, tiles, pieces and term cuts
        monkeypatch.setattr(lexical_search, "PASS_CHARACTERS", 400)
        monkeypatch.setattr(lexical_search, "TILE_ITEMS", 3)
        monkeypatch.setattr(lexical_search, "TILE_DOCUMENTS", 7)
        monkeypatch.setattr(lexical_search, "PIECE_BYTES", 16)
        monkeypatch.setattr(lexical_search, "EXACT", 2**34)
    rng = random.Random(4)
    vocabulary = ["Über", "naïve", "x1", "日本", "co-op"] + ["w" + str(i) for i in range(60)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [None, "", " -- ", "z" * 70 + " w1", "w1", "w1", "W1!", text(9000)] + [text(rng.randrange(1, 80)) for _ in range(120)]
    asked = [(i, text(12)) for i in range(20)] + [(3, "w1 more"), (50, None), (51, "unseen"), (None, "w1"), (52, "w1")]
    items = {}
    for item, words in asked:
        if item is not None and words:
            items.setdefault(item, set()).update(terms(words))
    documents = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    benchmark = spark.createDataFrame(asked, "item_id int, text string")
    found = lexical_search.search(documents, benchmark, k=6)
    assert sorted(map(tuple, found.collect())) == best_documents(texts, items, 6)
    assert lexical_search.search(documents.limit(0), benchmark).count() == 0
    assert lexical_search.search(documents, benchmark.limit(0)).count() == 0


VECTORS = "vec_id long, vector array<long>, n string"


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 50
    mixed[:, 5] = 8  # no spread here, and one column repeated
    mixed[:, 7] = mixed[:, 2]
    whole = np.floor(mixed).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(whole)] + [(900, None, "x"), (901, [], "x"), (902, [1, 2], "x")]
    found = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, VECTORS), count=32).collect()}
    assert sorted(found) == list(range(400))
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    values, vectors = values[::-1][:10], vectors[:, ::-1][:, :10]
    expected = centred @ vectors / np.sqrt(values)
    got = np.array([found[i].whitened for i in range(400)])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(found[0].explained, values / np.trace(centred.T @ centred / 400))
    assert found[0].n == 400 and found[0].identity_error < 1e-9
    exact = [sum((400 * x - s) ** 2 for x, s in zip(v.tolist(), whole.sum(axis=0).tolist())) for v in whole]
    assert [int(found[i].deviation) for i in range(400)] == exact


def test_whitening_stops_early_on_a_steep_spectrum(spark):
    rng = np.random.default_rng(5)
    steep = rng.standard_normal((300, 40)) * 10_000 * 0.5 ** np.arange(40)
    rows = [(i, v, "x") for i, v in enumerate(np.floor(steep).astype(int).tolist())]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), count=3).collect()
    centred = np.floor(steep) - np.floor(steep).mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / 300)[::-1]
    assert np.allclose(found[0].explained, values[:3] / values.sum(), rtol=1e-9)
    assert all(len(r.whitened) == 3 and r.identity_error < 1e-9 for r in found)


@pytest.mark.parametrize("rows", [[], [(1, [3, 4], "x")], [(1, [3, 4], "x")] * 3])
def test_whitening_without_any_spread(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == len(rows) and all(r.whitened == [] and r.deviation == 0 for r in found)
