"""The corpus operators against plain-Python answers, on small texts made up for these tests."""

import random
from collections import Counter

import numpy as np
import pytest

from airlock.llm import repeated_bytes
from airlock.llm.decontamination import distance, matches, without_matches
from airlock.llm.exact_copies import exact_copies
from airlock.llm.language import Network, train as train_language, with_language
from airlock.llm.main_text import main_text
from airlock.llm.mixing import apportion, mixed_words, targets
from airlock.llm.near_copies import near_copies
from airlock.llm.repeated_bytes import without_repeated_bytes
from airlock.llm.substrings import without_repeated_sequences
from airlock.llm.suffix_tree import scored
from airlock.llm.toxicity import train, with_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, length long, id long"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sé") for b in ("", "d", "n", "st", "vo", "pa")]


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, periodic and blank texts, and a null."""
    rng = random.Random(4)
    passage = sentence(rng, 130)
    found = [sentence(rng, rng.randint(1, 90)) for _ in range(25)]
    found += [f"{sentence(rng, 20)}\n{passage}\t{sentence(rng, k)}" for k in range(12)]
    for base in found[25:29]:
        words = base.split(" ")
        words[5] = "changed"
        found += [" ".join(words), base, base.upper()]
    return [*found, "la " * 400, "", " \n", None, "x", found[3], found[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "aa", f"s{i % 3}" if i % 7 else None, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_exact_copies(docs, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for row in exact_copies(docs).collect():
        own = groups[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))


def test_word_sequences(docs, texts):
    split = [(t or "").encode().split() for t in texts]
    first = {}
    for i, words in enumerate(split):
        for p in range(len(words) - 12):
            first.setdefault(tuple(words[p : p + 13]), i)
    for row in without_repeated_sequences(docs).collect():
        words = split[row.doc_id]
        gone = {q for p in range(len(words) - 12) if first[tuple(words[p : p + 13])] < row.doc_id for q in range(p, p + 13)}
        kept = b" ".join(w for q, w in enumerate(words) if q not in gone)
        assert (row.n_words, row.n_removed, bytes(row.kept)) == (len(words), len(gone), kept)


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_bytes", [8_000_000, 500])
def test_repeated_bytes(docs, texts, keep_first, most_bytes, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "MOST_BYTES", most_bytes)
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[p : p + 400] for t in data for p in range(len(t) - 399))
    first = {}
    for i, t in enumerate(data):
        for p in range(len(t) - 399):
            first.setdefault(t[p : p + 400], (i, p))
    for row in without_repeated_bytes(docs, keep_first=keep_first).collect():
        t = data[row.doc_id]
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - 399):
            if seen[t[p : p + 400]] > 1 and not (keep_first and first[t[p : p + 400]] == (row.doc_id, p)):
                gone[p : p + 400] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(t), gone.sum(), spans, kept)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 60)])
def test_near_copies(docs, texts, size, percent):
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[p : p + size]) for p in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in near_copies(docs, size=size, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_apportion_hands_out_by_highest_quotient():
    rng = np.random.default_rng(2)
    for _ in range(50):
        weights, seats = rng.integers(1, 50, 6).astype(float), int(rng.integers(0, 60))
        most = rng.integers(1, 30, 6)
        slow = np.zeros(6, int)
        for _ in range(min(seats, most.sum())):
            slow[np.argmax(np.where(slow < most, weights / (2 * slow + 1), -1))] += 1
        fast = apportion(weights, seats, most)
        assert fast.sum() == slow.sum() and (fast <= most).all()
        assert sorted(weights / (2 * fast + 1)) == pytest.approx(sorted(weights / (2 * slow + 1)))


def test_mix(docs, texts):
    assert targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    got = mixed_words(docs, [5, 2, 1]).toPandas()
    assert len(got) == len(texts) and (got.taken <= 3 * got["size"]).all() and (got.taken >= 0).all()
    assert got["size"].tolist() == [len((texts[i] or "").split()) for i in got.doc_id]
    sums = got.groupby(["source_size", "target"]).taken.sum()
    assert all(abs(taken - target) <= 100 for (_, target), taken in sums.items())


def test_edit_distance_and_matches(spark, docs, texts):
    assert [distance("kitten", t) for t in ("a kitten!", "sitting", "", "kiten")] == [0, 2, 6, 1]
    item = " ".join(texts[25].split()[22:60])
    edited = item.replace("lo", "l0", 1)
    items = spark.createDataFrame([(1, item), (2, edited.upper()), (3, None), (4, "x"), (5, "not in any of the documents here")], "item_id long, text string")
    found = matches(docs, items)
    rows = {(r.doc_id, r.item_id): r.edits for r in found.collect()}
    assert rows[25, 1] == 0 and rows[25, 2] == 1 and {i for _, i in rows} == {1, 2, 4}
    assert {d for d, i in rows if i == 4} == {texts.index("x")}
    left = {r.doc_id for r in without_matches(docs, items).collect()}
    assert left == set(range(len(texts))) - {d for d, _ in rows}


def test_short_items_match_as_whole_words(spark):
    texts = ["So: who  wrote HAMLET?", "who wrote hamlets?", "who wrote hamlet", "who wrote hamlt?", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, None), (3, " "), (4, "hamlet?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in matches(docs, items).collect()} == {(0, 1, 0), (2, 1, 0), (0, 4, 0)}
    assert {r.doc_id for r in without_matches(docs, items).collect()} == {1, 3, 4, 5}


def test_scores_of_texts(docs, texts):
    split = [[*(t or "").encode().lower().split(), None] for t in texts]
    seen = Counter(w for i, words in enumerate(split) if i % 5 for w in words)
    total = sum(seen.values())
    for row in scored(docs, docs.doc_id % 5 != 0).collect():
        words = split[row.doc_id]
        base = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_scores_learn_rare_and_long_contexts(spark):
    """A context seen ten times counts however large the corpus is, and one of six bytes tells more than its last five."""
    rng = random.Random(3)
    filler = [(i, sentence(rng, 40_000)) for i in range(80)]
    planted = [(100, "jjqwxyz1 hhqwxyz2 " * 40 + "ka"), (101, "9876 " * 10)]
    asked = ["jjqwxyz1", "jjqwxyz2", "hhqwxyz2", "hhqwxyz1", "9876", "9678"]
    docs = spark.createDataFrame([*filler, *planted, *enumerate(asked, 200)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in scored(docs, docs.doc_id < 200).where("doc_id >= 200").collect()}
    assert all(got[likely] > got[other] + 1 for likely, other in ((200, 201), (202, 203), (204, 205)))


def test_toxicity_finds_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 40) + (" grumpfel " if i % 4 == 0 else " ") + sentence(rng, 40), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, 0), (401, "", 0)], "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 300").select("doc_id", "toxic")
    got = with_toxicity(docs.drop("toxic"), train(docs.drop("toxic"), labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in got if 300 <= r.doc_id < 400)
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got)


def test_language_gradients_and_unseen_texts(spark):
    network = Network.new(["a", "b", "c"])
    for name in ("table", "turn", "out", "bias"):
        setattr(network, name, getattr(network, name).astype(float))
    rng = np.random.default_rng(0)
    data, language, real = rng.integers(0, 5, (4, 6)).astype(np.uint8), np.array([0, 1, 2, 0]), rng.random((4, 6)) < 0.8
    for name, gradient in zip(("table", "turn", "out", "bias"), network.gradients(data, language, real)[1], strict=True):
        weights, at = getattr(network, name), np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-3, -2e-3):
            weights[at] += step
            losses.append(network.gradients(data, language, real)[0])
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(gradient[at], rel=1e-2)
    sides = {"aa": "kalomine", "bb": "strüvgöß"}
    rows = [(i, "".join(random.Random(i).choices(sides[k] + " ", k=200)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "ka", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in with_language(docs, train_language(docs.where("doc_id < 80"))).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows) and got[900].lang_pred == got[901].lang_pred == "und"


def test_main_text(spark):
    page = (
        "<html><head><title>no</title></head><body><header>no</header><nav><a href='/'>no</a></nav><div class='cookie-notice'>no</div>"
        "<article><h1>A &amp; b</h1><p>one <b>t</b>wo<br>three<p>four\n five</p>{}<div id=comments>no</div></article><aside>no</aside></body>"
    )
    rows = [(1, "http://a.b/1", page.format("<script>'</p>'</script>")), (2, "http://a.b/2", page.format("<ul><li>six</ul>")), (3, None, None), (4, "", "plain")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & b one two three four five", 2: "A & b one two three four five six", 3: "", 4: "plain"}


def test_main_text_in_nested_containers(spark):
    pages = spark.createDataFrame([(1, "http://a.b/1", "<article><div><div><p>one</p></div></div><p>two</p></article>")], "page_id long, url string, html string")
    assert [r.text for r in main_text(pages).collect()] == ["one two"]


def test_main_text_of_mixed_layouts(spark):
    bodies = ["<article>one</article>", "<main>two</main>", "<div>three</div>"]
    rows = [(i, url, body) for i, (url, body) in enumerate([(u, b) for u in ("http://a.b/", None) for b in bodies])]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == ["one", "two", "three"] * 2


def test_main_text_without_texts_of_the_site(spark):
    page = "<article><p>Join our club today</p><p>{}</p><p>{}</p></article>"
    rows = [(i, f"http://a.b/{i}", page.format(f"story {i}", "shared" if i < 3 else f"end {i}")) for i in range(8)]
    rows += [(10 + i, f"http://c.d/{i}", page.format("same story", "same end")) for i in range(8)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(8)] == [f"story {i} {'shared' if i < 3 else f'end {i}'}" for i in range(8)]
    assert {got[10 + i] for i in range(8)} == {"Join our club today same story same end"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for found in (
        exact_copies(none), without_repeated_sequences(none), without_repeated_bytes(none), near_copies(none),
        mixed_words(none, [1]), scored(none, none.doc_id > 0), with_language(none, train_language(none)),
        with_toxicity(none, train(none, spark.createDataFrame([], "doc_id long, toxic int"))),
    ):
        assert found.count() == 0
