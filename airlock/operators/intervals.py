"""Overlapping intervals within a group, without comparing every pair.

Two half-open intervals [s1, e1) and [s2, e2) overlap when s1 < e2 and
s2 < e1.  A self-join on the group alone would compare every pair of a
group, which explodes when one group (an airframe, a crew member) holds a
large share of the rows.  Instead each interval is copied into the fixed-width
time buckets it covers, pairs are compared only within a (group, bucket), and
a pair is kept only in the bucket holding the later of the two starts.  That
instant lies inside both intervals, so every overlapping pair meets in exactly
that bucket, and is emitted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(
    df: DataFrame,
    group: str,
    ident: str,
    start: str,
    end: str,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """``(group, <ident>_a, <ident>_b)`` for overlapping intervals, ``a < b``.

    Rows need a non-null group and id and ``start < end`` (instants).  Rows
    with equal ``(group, ident)`` are taken once.
    """
    us = F.lit(bucket_seconds * 1_000_000)
    start_us, end_us = F.unix_micros(F.col("_s")), F.unix_micros(F.col("_e"))
    spans = (
        df.where(F.col(group).isNotNull() & F.col(ident).isNotNull() & (F.col(start) < F.col(end)))
        .select(group, ident, F.col(start).alias("_s"), F.col(end).alias("_e"))
        .dropDuplicates([group, ident])
        .withColumn(
            "_bucket",
            F.explode(F.sequence(F.floor(start_us / us), F.floor((end_us - 1) / us))),
        )
    )
    a = spans.select(
        F.col(group), F.col("_bucket"), F.col(ident).alias("_ia"), F.col("_s").alias("_sa"), F.col("_e").alias("_ea")
    )
    b = spans.select(
        F.col(group), F.col("_bucket"), F.col(ident).alias("_ib"), F.col("_s").alias("_sb"), F.col("_e").alias("_eb")
    )
    later_start = F.greatest(F.col("_sa"), F.col("_sb"))
    return (
        a.join(b, [group, "_bucket"])
        .where(
            (F.col("_ia") < F.col("_ib"))
            & (F.col("_sa") < F.col("_eb"))
            & (F.col("_sb") < F.col("_ea"))
            & (F.floor(F.unix_micros(later_start) / us) == F.col("_bucket"))
        )
        .select(group, F.col("_ia").alias(f"{ident}_a"), F.col("_ib").alias(f"{ident}_b"))
    )
