"""The quality score on texts made up for these tests: broken ones end their words in signs."""

import random

import numpy as np
import pyarrow as pa

from airlock.llm.quality import fit, train, with_quality

SCHEMA = "doc_id long, text string, score string"


def made_up(i):
    rng = random.Random(i)
    words = ["".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "sé"], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
    return " ".join(w + rng.choice(["###", "%%", "&&&"]) if i % 4 == 0 else w for w in words)


def test_unseen_texts_are_told_apart(spark):
    rows = [(i, made_up(i), None) for i in range(600)]
    odd = [(601, None, None), (602, "", None), (603, "ka", None), (604, "lo mi " * 200_000, None), (599, made_up(599), None)]
    docs = spark.createDataFrame([*rows, *odd], SCHEMA)
    labels = spark.createDataFrame([*[(i, int(i % 4 > 0)) for i in range(400)], (None, 1), (601, 1), (5, None)], "doc_id long, quality int")
    got = with_quality(docs, train(docs, labels)).collect()
    assert len(got) == 605 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 4 > 0) for r in got if 400 <= r.doc_id < 600]) > 0.97
    assert {r.score for r in got if r.doc_id in (601, 602)} == {next(r.score for r in got if r.doc_id == 601)}


def test_labels_of_one_class_and_none(spark):
    texts = pa.array(["ka lo", "mi", "ne"])
    assert fit(texts, [1, 1, 1]).scores(texts).tolist() == [0.8] * 3
    docs = spark.createDataFrame([(1, "ka", "a")], SCHEMA)
    model = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in with_quality(docs, model).collect()] == [0.5]
    assert with_quality(docs.limit(0), model).count() == 0
