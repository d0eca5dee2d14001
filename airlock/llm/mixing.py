"""Mixing sources to target weights, in blocks of equally many words.

Blocks are apportioned by the method of Sainte-Laguë: each goes to whoever has
the highest quotient of weight by two times the blocks so far plus one.  They
are dealt twice, to the sources by target and then to each source's shards by
size.  Within a shard, documents stand in a seeded random order on a line of
words, which is taken from the start, and again from the start if the quota
is longer than the line.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlock.llm.tables import table

WORD = r"[^\x20\x09-\x0D]+"
#: How often the words of a source may be taken.
MOST_REPEATS = 3
#: Words of a block.  A source is off its target by about half a block.
BLOCK_WORDS = 50
#: Words of a shard, about: what one task puts in order at a time.
SHARD_WORDS = 1_000_000


def apportion(weights: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats for each weight by Sainte-Laguë's highest quotients, none above its ``most``.

    Handing out seats one by one ends where every quotient still unserved is
    below some value.  That value is found by halving; only the last seats,
    one per weight at most, are handed out singly.  Ties go to the first.
    """
    weights, most = np.asarray(weights, float), np.asarray(most, np.int64)
    seats = min(int(seats), int(most[weights > 0].sum()))

    def given(quotient: float) -> np.ndarray:
        # The k-th seat, counted from 0, has the quotient weight / (2 k + 1).
        return np.minimum(np.floor((weights / quotient + 1) / 2), most).astype(np.int64)

    low, high = weights[weights > 0].min(initial=1) / (2.0 * seats + 3), 2 * weights.max(initial=1)
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    found = given(high)
    while (left := seats - int(found.sum())) > 0:
        quotients = np.where(found < most, weights / (2 * found + 1), -1)
        found[np.argsort(-quotients, kind="stable")[: min(left, int((quotients > 0).sum()))]] += 1
    return found


def targets(sizes: Sequence[int], weights: Sequence[float], repeats: float = MOST_REPEATS) -> np.ndarray:
    """Share the sum of ``sizes`` by weight, no share above ``repeats`` times its size.

    What a source can't take is shared again among the others, by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    found, full, left = np.zeros(len(sizes)), np.zeros(len(sizes), bool), sizes.sum()
    while True:
        share = np.where(full, 0, weights)
        found = np.where(full, repeats * sizes, left * share / max(share.sum(), 1e-300))
        over = ~full & (found > repeats * sizes)
        if not over.any():
            return found
        full |= over
        left = sizes.sum() - repeats * sizes[full].sum()


def mixed_words(
    docs: DataFrame,
    weights: Sequence[float],
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 17,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How many words of each row a mix with the given source weights takes.

    Sources take the weights in turn, in code-point order with null last; the
    mix has as many words as the corpus.  Returns one row per input row: the
    id, ``size``, ``source_size``, ``target`` (of the source) and ``taken``,
    at most three times ``size``.  A row is taken whole but for the last of a
    shard.  Null and blank texts have no words, and none are taken.  Rows with
    a null or repeated id are rows like others.  Reruns take the same words.
    The corpus's list of sources is held by one task.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size"))
    place = F.xxhash64(F.lit(seed), "id", "size")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))

    def quotas(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("source", key=lambda c: c.map(_code_points), na_position="last")
        turn = np.resize(np.asarray(weights, float), len(group))
        group["target"] = targets(group["source_size"], turn)
        group["blocks"] = apportion(
            group["target"], round(group["source_size"].sum() / BLOCK_WORDS),
            -(-MOST_REPEATS * group["source_size"] // BLOCK_WORDS),
        )
        return group[["source", "source_size", "target", "blocks"]]

    sources = totals.groupBy().applyInPandas(
        quotas, "source string, source_size long, target double, blocks long"
    )
    shard = F.pmod(place, F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words))
    placed = _with_source(rows, sources).withColumn("shard", shard).withColumn("place", place)

    def shares(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("shard")
        group["quota"] = BLOCK_WORDS * apportion(
            group["words"], group["blocks"].iloc[0], -(-MOST_REPEATS * group["words"] // BLOCK_WORDS)
        )
        return group[["source", "shard", "words", "quota"]]

    shards = (
        placed.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
        .groupBy("source").applyInPandas(shares, "source string, shard long, words long, quota long")
    )
    line = Window.partitionBy("source", "shard").orderBy("place", "id", "size")
    before = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, -1))
    quota = F.least("quota", MOST_REPEATS * F.col("words"))
    rounds = F.floor(quota / F.greatest("words", F.lit(1)))
    rest = quota - rounds * F.col("words") - F.coalesce("before", F.lit(0))
    ordered = placed.withColumn("before", before)
    return _with_source(ordered, shards, "shard").select(
        F.col("id").alias(id), "size", "source_size", "target",
        (rounds * F.col("size") + F.least(F.greatest(rest, F.lit(0)), "size")).cast("long").alias("taken"),
    )


def _code_points(name: str | None) -> bytes | None:
    return None if name is None else name.encode()


def _with_source(rows: DataFrame, by: DataFrame, *more: str) -> DataFrame:
    """Join on the source, null included, and on further columns."""
    by = by.select(*[F.col(c).alias(f"{c} of it") if c in ("source", *more) else F.col(c) for c in by.columns])
    same: Column = rows["source"].eqNullSafe(by["source of it"])
    for c in more:
        same &= rows[c] == by[f"{c} of it"]
    return rows.join(by, same).drop(*[f"{c} of it" for c in ("source", *more)])


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix with source weights 5, 2, 1 in turn takes of every document."""
    return mixed_words(table(spark, folder, "documents"), [5, 2, 1])
