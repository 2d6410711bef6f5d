"""The chain from documents to packed sequences, on made-up documents."""

import random

import corpus_pipeline

WORDS = "calm river runs past old mill where we met last summer and found two letters near stone bridge".split()


def test_pipeline_places_what_its_stages_keep(spark, tmp_path):
    rng = random.Random(6)
    notice = "Every text on these pages may be copied freely as long as this notice stays with it"
    texts = [" ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(60)) + "." for _ in range(240)]
    bad = set(range(0, 240, 6))
    texts = [t.upper().replace(" ", "!! ") if i in bad else f"{t}\n{notice}" for i, t in enumerate(texts)]
    copies = {240: 2, 241: 3}
    texts += [texts[i].split("\n")[0] + " really" for i in copies.values()] + [None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i not in bad), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    lines = corpus_pipeline.drop_recurring_lines(spark, documents, str(tmp_path))
    assert lines.columns == documents.columns and lines.filter(lines.text.contains(notice)).count() == 1
    alone = corpus_pipeline.drop_near_duplicates(spark, lines, str(tmp_path))
    assert alone.columns == documents.columns
    assert {r.doc_id for r in lines.collect()} - {r.doc_id for r in alone.collect()} == set(copies)

    placed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(240)) - bad <= placed and not placed & (bad | set(copies))
