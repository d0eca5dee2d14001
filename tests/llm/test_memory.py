"""Memory and work that tasks take for their texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from airlock.llm import suffix_tree
from airlock.llm.repeated_bytes import has_factor, string_ranks, without_repeated_bytes
from airlock.llm.suffix_tree import canonical, distinct_grams, grams


def peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_comparing_strings_takes_little_memory():
    data = np.random.default_rng(3).integers(97, 120, 4_000_000).astype(np.uint8)
    data[2_000_000:3_000_000] = data[:1_000_000]
    found = []
    assert peak(lambda: found.append(string_ranks(data, 400))) < 26 * len(data)
    assert peak(lambda: found.append(has_factor(found[0]))) < 24 * len(data)
    assert found[1][: len(data) - 399].sum() == 1_000_000 - 399


def test_scoring_takes_little_memory_however_many_texts_come():
    # Words made up for the test.
    words = np.random.default_rng(4).integers(97, 120, (1_000_000, 6)).astype(np.uint8)
    words[:, 5] = 32
    texts = pa.array([row.tobytes().decode() for row in words.reshape(1000, -1)])

    def read() -> None:
        for _, _, data, bounds in canonical(texts):
            np.unique(grams(data, bounds), return_inverse=True)

    assert peak(read) < 100_000_000


def test_texts_are_cut_into_stretches_once(spark):
    docs = spark.createDataFrame([(1, "ab" * 300), (2, "ab" * 250)], "doc_id long, text string")
    left = without_repeated_bytes(docs)
    assert left.count() == 2
    assert " cut(" not in left._jdf.queryExecution().executedPlan().toString()


def test_grams_are_merged_a_few_times_only(monkeypatch):
    # Words made up for the test.
    words = np.random.default_rng(5).integers(97, 120, (1_500_000, 4)).astype(np.uint8)
    words[:, 3] = 32
    texts = pa.chunked_array([pa.array([row.tobytes().decode() for row in words.reshape(1000, -1)])])
    merged, tally = [], suffix_tree._tally
    monkeypatch.setattr(suffix_tree, "_tally", lambda keys, counts: merged.append(sum(map(len, keys))) or tally(keys, counts))
    key, count = distinct_grams(texts)
    found = np.concatenate([grams(data, bounds) for _, _, data, bounds in canonical(texts.chunk(0))])
    expected, n = np.unique(found.byteswap(), return_counts=True)
    assert np.array_equal(key, expected) and np.array_equal(count, n)
    assert np.array_equal(distinct_grams(texts, counted=False)[0], expected)
    assert sum(merged) < 1.5 * len(found)
