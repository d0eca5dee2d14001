"""Spelling variants against comparisons of all pairs, on words made up for these tests."""

import random
from collections import Counter

from airlock.llm.spelling import neighbours, spelling_forms, words_of


def one_edit(a, b):
    """Whether one letter added, left out or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[p + (len(a) == len(b)) :] == b[p + 1 :]


def test_neighbours_are_all_pairs_one_edit_apart(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)}
    long = "".join(rng.choices("xyz", k=2500))
    words |= {long, long[:1200] + long[1201:], long + "x", "y" + long[1:], long[:-2], "aaaaaaaaaa", "aaaaaaaaa"}
    found = neighbours(spark.createDataFrame([(w, 1) for w in words], "word string, n long"))
    got = Counter((r.word, r.other) for r in found.collect())
    assert got == Counter((a, b) for a in words for b in words if one_edit(a, b))


def test_forms_lead_to_the_most_frequent_word(spark):
    counts = {"walking": 40, "walkin": 12, "walkn": 3, "walling": 21, "wälking": 20, "talking": 40, "zebra": 5, "cat": 9, "rare": 2, "rarest": 2}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 4
    got = {r.word: tuple(r)[1:] for r in spelling_forms(spark.createDataFrame(rows, "word string, n string")).collect()}
    assert got == {
        "walking": (None, "walking", 40, 4, None), "talking": (None, "talking", 40, 1, None),
        "walkin": ("walking", "walking", 12, 2, 40), "walkn": ("walkin", "walking", 3, 1, 12),
        "walling": (None, "walling", 21, 1, None), "wälking": ("walking", "walking", 20, 1, 40),
        "zebra": (None, "zebra", 5, 0, None),
    }


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été, ÀB-c\n7x", "k"), (2, None, "k"), (3, "", "k")], "id long, text string, word string")
    assert [tuple(r) for r in words_of(docs).collect()] == [(1, "Été"), (1, "Àb"), (1, "c"), (1, "x")]


def test_no_words(spark):
    for rows in ([], [("single",)] * 3):
        got = spelling_forms(spark.createDataFrame(rows, "word string")).collect()
        assert [(r.word, r.root, r.n_near) for r in got] == [("single", "single", 0)] * bool(rows)
