"""Insert-or-skip on a key (ON CONFLICT ... DO NOTHING) and first holders.

The first row in input order holding a key wins; every later row holding it
is skipped, whatever its other values.  Keys with a null part never collide.

Plan shape: the key's first holder is found by a grouped ``min`` (partial
aggregation on the map side, so a key held by a third of all rows costs one
small partial row per task), and only keys held more than once are joined
back.  These are written first: they are usually few, and once their size is
known they are broadcast, leaving the rows unshuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlock.operators.positions import written

STORED_RANK = -(2**63)  # a stored row ranks before every row of the batch


def _all_present(key) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def first_holders(df: DataFrame, key, order: str, stored: DataFrame | None = None) -> DataFrame:
    """One row per non-null key: ``_first`` (smallest order), ``_holders``."""
    key = list(key)
    rows = df.where(_all_present(key)).select(*key, F.col(order).cast("bigint").alias("_first"))
    if stored is not None:
        rows = rows.unionByName(
            stored.where(_all_present(key)).select(*key, F.lit(STORED_RANK).cast("bigint").alias("_first"))
        )
    return rows.groupBy(*key).agg(F.min("_first").alias("_first"), F.count(F.lit(1)).alias("_holders"))


def _contested(df: DataFrame, key, order: str, stored: DataFrame | None) -> DataFrame:
    """The first holder of every key that is held more than once."""
    return written(first_holders(df, key, order, stored).where("_holders > 1").drop("_holders"), "contested")


def collisions(df: DataFrame, key, order: str, stored: DataFrame | None = None) -> DataFrame:
    """Rows holding a key that an earlier row (or a stored row) holds.

    Returns the rows of ``df`` with ``_first``, the earliest holder's order
    (``STORED_RANK`` when the key is already stored).
    """
    key = list(key)
    taken = _contested(df, key, order, stored)
    return df.join(taken, key, "inner").where(F.col(order) > F.col("_first"))


def flag_skipped(
    df: DataFrame, key, order: str, stored: DataFrame | None = None, name: str = "_skipped"
) -> DataFrame:
    """Add boolean ``name``: the row loses its conflict key to an earlier holder."""
    if not key:
        return df.withColumn(name, F.lit(False))
    key = list(key)
    taken = _contested(df, key, order, stored)
    return (
        df.join(taken, key, "left")
        .withColumn(name, F.coalesce(F.col(order) > F.col("_first"), F.lit(False)))
        .drop("_first")
    )


def skip_conflicts(df: DataFrame, key, order: str, stored: DataFrame | None = None) -> DataFrame:
    """Keep the rows that do not lose their conflict key (insert-or-skip)."""
    return flag_skipped(df, key, order, stored).where(~F.col("_skipped")).select(*df.columns)


def _claims(df: DataFrame, keys, order: str) -> DataFrame:
    """``(_line, _claim)`` for every key without nulls that a row holds."""
    claims = [F.when(_all_present(k), F.to_json(F.struct(F.lit(i).alias("_key"), *k))) for i, k in enumerate(keys)]
    return df.select(F.col(order).cast("bigint").alias("_line"), F.explode(F.array_compact(F.array(*claims))).alias("_claim"))


def flag_skipped_any(df: DataFrame, keys, order: str, stored: DataFrame | None = None) -> DataFrame:
    """Add ``_skipped``: in input order, a kept row holds one of the row's ``keys``; and ``_blocked_by``.

    Only kept rows take keys, so a row's fate depends on the fates of earlier
    ones.  They are settled in rounds: a row is kept once no undecided earlier
    row shares a key with it, and all that share a key with a kept row are
    skipped.  Most rows share no key at all and take no part.  ``stored`` holds
    rows kept before, with their own ``order``.  ``_blocked_by`` is the smallest
    ``order`` among the kept rows that hold a key of a skipped one.
    """
    claims = _claims(df, keys, order)
    held = _claims(stored, keys, order) if stored is not None else claims.limit(0)
    both = claims.withColumn("_new", F.lit(True)).unionByName(held.withColumn("_new", F.lit(False)))
    shared = both.groupBy("_claim").agg(F.count("*").alias("_n"), F.max("_new").alias("_asked")).where("_n > 1 and _asked")
    contested = written(both.join(shared.select("_claim"), "_claim"), "claims")
    asked = contested.where("_new").select("_line", "_claim")
    kept = contested.where("not _new").select("_claim", F.col("_line").alias("_by"))
    undecided, holders = asked, [kept]
    while True:
        # Rows that share a key with one just kept are out; of the others, the first at all of their keys stay.
        out = undecided.join(kept.select("_claim").distinct(), "_claim").select("_line").distinct()
        undecided = written(undecided.join(out, "_line", "left_anti"), "claims")
        if undecided.isEmpty():
            break
        first = undecided.groupBy("_claim").agg(F.min("_line").alias("_first"))
        winners = (
            undecided.join(first, "_claim").groupBy("_line").agg(F.bool_and(F.col("_line") == F.col("_first")).alias("_wins"))
            .where("_wins").select("_line")
        )
        won = written(undecided.join(winners, "_line"), "claims")
        kept = won.select("_claim", F.col("_line").alias("_by"))
        holders.append(kept)
        undecided = undecided.join(won.select("_line").distinct(), "_line", "left_anti")
    taken = reduce(DataFrame.unionByName, holders).groupBy("_claim").agg(F.min("_by").alias("_by"))
    old = reduce(DataFrame.unionByName, holders[1:], holders[0].limit(0)).select(F.col("_by").alias("_line")).distinct()
    blocked = asked.join(old, "_line", "left_anti").join(taken, "_claim").groupBy("_line").agg(F.min("_by").alias("_blocked_by"))
    rows = df.join(blocked.withColumnRenamed("_line", order), order, "left")
    return rows.withColumn("_skipped", F.col("_blocked_by").isNotNull())
