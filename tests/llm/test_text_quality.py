"""The quality classifier on made-up texts, judged on texts that it didn't learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import text_quality


def made_texts() -> list[tuple]:
    random = np.random.default_rng(8)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = []
    for number in range(400):
        said = random.choice(words, random.integers(20, 60))
        bad = number % 4
        text = " ".join(said) + "."
        if bad == 0:
            text = " ".join(f"{w}$$$" for w in said) if number % 8 else " ".join([w for w in said[:3] for _ in range(15)])
        rows.append((number, text, int(bad > 0)))
    return rows


def test_unseen_texts_are_told_apart(spark):
    rows = spark.createDataFrame(made_texts(), "doc_id long, text string, quality int").repartition(3)
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, " \n"), (None, "a row without an id"), (1003, "long " * 300_000)], "doc_id long, text string")
    docs = rows.select("doc_id", "text").unionByName(odd).withColumns({"score": F.lit("x"), "quality": F.lit(None)})
    labels = rows.select("doc_id", "quality").unionByName(spark.createDataFrame([(None, 1), (3, None), (5000, 1)], "doc_id long, quality int"))
    model = text_quality.train(docs, labels.filter("doc_id is null or doc_id % 5 != 0"))
    got = {r.doc_id: r.score for r in text_quality.score_quality(docs, model).collect()}
    unseen = [(got[i] >= 0.5) == bool(good) for i, _, good in made_texts() if i % 5 == 0]
    assert np.mean(unseen) > 0.95 and len(got) == 405
    assert all(0 <= s <= 1 for s in got.values()) and got[1000] == got[1001] == got[1002]


def test_without_labels_nothing_is_told_apart(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert text_quality.train(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality"))) is None
    assert [r.score for r in text_quality.score_quality(docs, None).collect()] == [0.5, 0.5]
    assert text_quality.train(docs.limit(0), docs.select("doc_id", F.lit(1).alias("quality"))) is None
