"""Spelling variants: words that differ by one letter, and the likely right form of each.

All words form a trie, stored as a table of edges that any number of tasks can
join with.  A state says how far a word has been followed, at which node, and
whether an edit was used.  All states advance together: each round joins them
with the edges of their nodes, and states that reach the end of another word
after one edit make the two neighbours.

One edit leaves at least one half of a word as it is.  So words are followed
both forwards and backwards, each time from the middle on: few words share
half of their letters, which keeps the states few.  Edges span all letters up
to the next fork, so long words need no more rounds than short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlock.operators.positions import written

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word takes the form of a neighbour that is at least this many times as frequent.
MARGIN = 2


def words_of(docs: DataFrame, text: str = "text", word: str = "word") -> DataFrame:
    """One row for each run of letters of each text, with A-Z lower-cased; a null text has none."""
    found = F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(WORD), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text, word)], F.explode(found).alias(word))


def _after(text: str, place: Column | str) -> Column:
    return F.substring(text, F.col(place) + 1 if isinstance(place, str) else place + 1, F.length(text))


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """First states, edges and ends of a trie of all words, forwards and backwards.

    A node is a hash of the letters that lead to it.  Only the middle of a word, its
    end, and places where words part become nodes.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    sides = words.select("word", "n", F.lit(False).alias("back"), F.col("word").alias("text"), half.alias("middle")).union(
        words.select("word", "n", F.lit(True), F.reverse("word"), F.length("word") - half)
    )
    steps = sides.withColumn("place", F.explode(F.sequence("middle", F.length("text")))).select(
        "*",
        F.xxhash64("back", F.substring("text", F.lit(1), F.col("place"))).alias("node"),
        F.substring("text", F.col("place") + 1, F.lit(1)).alias("letter"),
    )
    # The end of a word counts as an empty letter.
    nodes = (
        steps.groupBy("node").agg(F.collect_set("letter").alias("letters"), F.max(F.col("place") == F.col("middle")).alias("first"))
        .where(F.col("first") | (F.size("letters") > 1) | F.array_contains("letters", "")).drop("first")
    )
    stops = (
        steps.join(nodes, "node").groupBy("text", "back", "word", "n", "middle")
        .agg(F.array_sort(F.collect_list(F.struct("place", "node", "letters"))).alias("stops"))
    )
    paths = written(stops, "trie")
    states = paths.select("word", "n", "text", F.col("middle").alias("place"), F.col("stops")[0]["node"].alias("node"), F.lit(False).alias("edited"))
    pairs = F.arrays_zip(
        F.slice("stops", F.lit(1), F.size("stops") - 1).alias("a"), F.slice("stops", F.lit(2), F.size("stops")).alias("b")
    )
    edges = paths.where(F.size("stops") > 1).select("text", F.explode(pairs).alias("edge")).select(
        F.col("edge.a.node").alias("node"),
        F.expr("substring(text, edge.a.place + 1, edge.b.place - edge.a.place)").alias("label"),
        F.col("edge.b.node").alias("child"), F.col("edge.b.letters").alias("letters"),
    ).dropDuplicates(["node", "child"]).withColumn("letter", F.substring("label", 1, 1))
    ends = paths.select(F.element_at("stops", -1)["node"].alias("node"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return states, written(edges, "trie"), ends


def _advanced(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow one edge from every state, in every way that uses one edit at most.

    Of two words of equal length, the one with the smaller letter finds the other; of
    two lengths, the shorter word finds the longer.  An edit is made where the words part.
    """
    rest, long = _after("text", "place"), F.length("label")
    same = F.startswith(rest, F.col("label"))
    start, shorter = F.substring(rest, F.lit(1), long), F.substring(rest, F.lit(1), long - 1)
    replaced = ~same & (F.col("label") > start) & (F.length(start) == long) & (F.levenshtein("label", start, 1) == 1)
    added = ~same & (F.length(shorter) == long - 1) & (F.levenshtein("label", shorter, 1) == 1)

    def step(when: Column, length: Column, edited: bool) -> Column:
        return F.when(when, F.struct((F.col("place") + length).alias("place"), F.lit(edited).alias("edited")))

    fresh = states.where("not edited").join(edges, "node").withColumn(
        "next", F.explode(F.array_compact(F.array(step(same, long, False), step(replaced, long, True), step(added, long - 1, True))))
    )
    edited = (
        states.where("edited").withColumn("letter", F.substring("text", F.col("place") + 1, F.lit(1)))
        .join(edges, ["node", "letter"]).where(same)
        .withColumn("next", F.struct((F.col("place") + long).alias("place"), F.lit(True).alias("edited")))
    )
    columns = ["word", "n", "text", "next.place", F.col("child").alias("node"), "next.edited"]
    # After the edit, a state only lives on if its next letter leads on from its node.
    alive = ~F.col("next.edited") | F.array_contains("letters", F.substring("text", F.col("next.place") + 1, F.lit(1)))
    return fresh.where(alive).select(columns).union(edited.where(alive).select(columns))


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of ``word`` and ``other`` that differ by one letter added, left out or replaced.

    ``words`` has each ``word`` once, with a number ``n`` that is passed on.  Each pair
    comes in both orders.
    """
    states, edges, ends = _trie(words)
    found = []
    while not states.isEmpty():
        states = written(_advanced(states, edges), "states")
        done = F.col("edited") & (F.col("place") == F.length("text"))
        found.append(states.where(done).select("word", "n", "node"))
        states = states.where(~done)
    if not found:
        return words.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n")).limit(0)
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    # Nodes are hashes, so the words themselves are compared once more.
    pairs = every.join(ends, "node").where(F.levenshtein("word", "other", 1) == 1).drop("node").distinct()
    return written(pairs.union(pairs.select("other", "other_n", "word", "n")), "neighbours")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word has no form: each round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = longer.select("word", "root")
        if longer.where("next is not null").isEmpty():
            return roots


def spelling_forms(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Count the words of the column ``word`` and name the likely right form of each.

    Words shorter than ``least_length`` letters or rarer than ``least_count`` are left out,
    nulls too.  ``form`` is the most frequent neighbour (of equals, the first in code-point
    order) if it is at least MARGIN times as frequent, else null; ``root`` is where forms
    lead in the end, the word itself if it has none.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = written(counts.where(F.col("n") >= least_count), "words")
    best = (
        neighbours(counts).groupBy("word", "n")
        .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best"))
    )
    clear = -F.col("best.col1") >= MARGIN * F.col("n")
    near = written(best.select(
        "word", "n_near", F.when(clear, F.col("best.other")).alias("form"), F.when(clear, -F.col("best.col1")).alias("form_n")
    ), "forms")
    return (
        counts.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
