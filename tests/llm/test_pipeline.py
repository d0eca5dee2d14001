"""All stages of the corpus pipeline together, on small tables made up for this test."""

import random

import corpus_pipeline
from tests.llm.test_corpus import sentence


def test_pipeline_keeps_every_clean_text(spark, tmp_path):
    rng = random.Random(8)
    clean = [sentence(rng, 80) for _ in range(200)]
    toxic = [f"{sentence(rng, 40)} grumpfel {sentence(rng, 40)}" for _ in range(60)]
    rows = [*enumerate(clean), *enumerate(toxic, 1000)]
    labels = [(i, int(i >= 1000)) for i, _ in rows if i % 5]
    # Different texts with a shared id or none, one of them a copy and one a near copy of others.
    others = [sentence(rng, 80) for _ in range(4)]
    rows += [(7, others[0]), (7, clean[3]), (7, clean[4] + " end"), (None, others[1]), (None, others[2]), (None, clean[5]), (8, clean[8])]
    rows += [(2000, f"{others[3]} who wrote hamlet?"), (2001, f"{sentence(rng, 9)} {others[3]}")]
    tables = {
        "documents": spark.createDataFrame([(i, "web", "aa", t) for i, t in rows], "doc_id long, source string, lang string, text string"),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, others[3] + " who")], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole, expected = {r.text for r in found if r.taken >= 80}, {*clean, *others[:3]}
    # The mix has as many words as its only source, to half a block, so it may cut one text.
    assert whole <= expected and len(expected - whole) <= 1
