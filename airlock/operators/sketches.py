"""Approximate aggregates with stated error, in bounded memory per task.

* :func:`approx_distinct` - HyperLogLog++ per group (``approx_count_distinct``):
  relative standard error ``rsd``; each group's sketch has a fixed size.
* :func:`approx_quantiles` - Greenwald-Khanna summaries per group
  (``percentile_approx``): the answer is a value of the data whose rank is
  within ``n / accuracy`` of the exact one.
* :func:`heavy_hitters` - frequent items: candidates from ``freqItems``
  (Karp-Schenker-Papadimitriou, at most ``1 / support`` counters per task),
  then an exact count of just those candidates in a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """``(group, estimate)``: approximate distinct non-null ``value`` per group.

    A sketch takes some 10 KB, far more than most groups' values.  So the values
    are brought together first, and a task holds the sketches of its own groups only.
    """
    return df.select(group, value).repartition(group).groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities, accuracy: int = 10_000) -> DataFrame:
    """``(group, q_0, q_1, ...)``: approximate quantiles of non-null ``value`` per group."""
    qs = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(qs.alias("_q"))
    return out.select(group, *[F.col("_q")[i].cast("double").alias(f"q_{i}") for i in range(len(probabilities))])


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """``(column, share)`` for every value holding at least ``support`` of all rows.

    Rows with a null value count in the total only.  Candidates are the
    frequent items at half the support among non-null rows (a superset of
    the heavy values); their shares are then counted exactly, so no value
    below ``support`` is reported.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{column} {df.schema[column].dataType.simpleString()}, share double")
    present = df.where(F.col(column).isNotNull()).select(column)
    found = present.stat.freqItems([column], support / 2).first()[0]
    candidates = [c for c in found if c is not None]
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{column} {df.schema[column].dataType.simpleString()}, share double")
    return (
        present.where(F.col(column).isin(candidates))
        .groupBy(column)
        .agg((F.count(F.lit(1)) / F.lit(total)).alias("share"))
        .where(F.col("share") >= support)
    )
