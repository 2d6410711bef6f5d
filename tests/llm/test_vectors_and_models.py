"""Vector searches against brute force; classifiers on held-out rows and swapped terms."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import binary_codes, quality, toxicity
from tripmart.llm.components import connected_components
from tripmart.llm.top_products import top_products, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = [(rng.standard_normal(16) * rng.uniform(0.1, 3)).astype(np.float32).tolist() for _ in range(150)]
    close = [(np.array(rows[0]) + rng.standard_normal(16) * 0.03 * i / 20).tolist() for i in range(40)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    every = rows + close + odd + [rows[5], rows[5], [x * 2 for x in rows[5]]]
    return [(i, v, None if i % 29 == 7 else i // 120) for i, v in enumerate(every)]


def usable(vector):
    return vector and all(x is not None and np.isfinite(x) for x in vector)


def test_top_products_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr("tripmart.llm.top_products.CHUNK_ROWS", 40)
    table = spark.createDataFrame(vectors, SCHEMA).select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector")
    )
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 64) for i, v, _ in vectors if usable(v)}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:20]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    found = top_products(table, table.filter("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_products(table.limit(0), table).count() == 0


def test_near_vectors_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr("tripmart.llm.binary_codes.CHUNK_ROWS", 16)
    unit = {
        i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float))
        for i, v, label in vectors
        if usable(v) and any(v) and label is not None
    }
    labels = {i: label for i, _, label in vectors}
    links = {i: {j for j in unit if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98} for i in unit}
    expected = []
    for i in labels:
        reached, new = {i}, [i]
        while new:
            new = [j for j in links.get(new.pop(), ()) if j not in reached] + new
            reached |= set(new)
        expected.append((i, len(links.get(i, ())), min(reached), min(reached) == i))
    table = spark.createDataFrame(vectors, SCHEMA)
    assert sorted(map(tuple, binary_codes.near_vectors(table).collect())) == expected
    assert binary_codes.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("width, cosine", [(3, 0.98), (64, 0.98), (64, 0.5), (600, 0.98)])
def test_estimates_from_codes_are_unbiased(width, cosine):
    rng = np.random.default_rng(4)
    one, other = (binary_codes.unit_rows(rng.standard_normal((2000, width))) for _ in range(2))
    aside = binary_codes.unit_rows(other - np.einsum("ij,ij->i", one, other)[:, None] * one)
    units = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * aside])
    positive = units @ binary_codes.rotations(width).T >= 0
    factors = np.stack([np.einsum("ij,ij->i", h, units) for h in binary_codes.halves(positive * 2.0 - 1, width)], axis=1)
    found = binary_codes.Estimates(np.packbits(positive, axis=1), factors, width)
    a, b = np.arange(2000), np.arange(2000, 4000)
    estimate = np.einsum("ij,ij->i", found.first[a], found.second[b])
    assert abs(estimate.mean() - cosine) < 0.02
    assert found.may_reach(a, b, 0.98).all() == (cosine == 0.98)
    assert cosine == 0.98 or not found.may_reach(a, b, 0.98).any()


def test_components_of_a_long_chain(spark):
    numbers = list(range(60))
    random.Random(1).shuffle(numbers)
    links = spark.createDataFrame([*zip(numbers, numbers[1:]), (70, 71), (5, 5), (None, 3)], "a int, b int")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(60)}, 70: 70, 71: 70}


def documents(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_quality_model_separates_held_out_rows(spark):
    rng = random.Random(7)
    words = "a calm river runs past the old mill where we met last summer".split()
    texts, good = [], []
    for i in range(400):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(20, 90)))
        good.append(int(i % 4 > 0))
        texts.append(text + "." if good[-1] else text.upper().replace(" ", "!! "))
    table = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame(list(enumerate(good)) + [(401, None)], "doc_id long, quality int")
    model = quality.fitted(table, labels)
    rows = sorted(quality.quality_scores(table, model).collect())
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert [r.predicted for r in rows[:400]] == good
    assert quality.accepted(table, model).filter("doc_id < 400").count() == sum(good)
    nothing = quality.fitted(table, labels.limit(0))
    assert quality.accepted(table, nothing).count() == 402


def test_toxicity_ignores_swapped_names_of_groups(spark):
    rng = random.Random(9)
    words = "we saw them walk home and talk about the weather in town".split()
    texts, toxic = [], []
    for i in range(600):
        sentence = [rng.choice(words) for _ in range(rng.randrange(8, 60))]
        toxic.append(int(i % 3 == 0))
        if toxic[-1]:
            # Insults are paired with one group only, so that the labels are biased against it.
            sentence[rng.randrange(7)] = "blockhead"
            sentence[-1] = "women"
        texts.append(" ".join(sentence))
    probes = ["we saw women walk home", "we saw men walk home", "what a blockhead", None, ""]
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    rows = sorted(toxicity.toxicity_scores(documents(spark, texts + probes), labels).collect())
    assert [r.predicted for r in rows[:600]] == toxic
    women, men, insult, null, empty = (r.score for r in rows[600:])
    assert abs(women - men) < 0.05 and women < 0.5 and insult >= 0.7 and null == empty < 0.5
    calm = toxicity.toxicity_scores(documents(spark, texts), labels.limit(0))
    assert calm.filter("predicted = 1").count() == 0
