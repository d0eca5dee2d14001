"""Ordered surrogate keys (serial and identity columns).

Every row draws a key: ``start + (rows before it in input order)``.  A global
``row_number()`` would pull the whole batch into one task, and
``monotonically_increasing_id`` leaves gaps, so keys are drawn in two steps:

* Dense fast path.  When the order column is unique (checked, or promised by
  the feed) and ``count == max - min + 1``, a row's position is simply
  ``order - min``: no shuffle at all.
* Otherwise the rows are cut into ranges with limits from a sample, and the
  number of rows per range gives each row its position (``with_positions``).
  Copies of one line are told apart, so a line resent for a large share of the
  batch is spread over many tasks, and a far-off value moves no limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlock.operators.positions import with_positions

INT32_MAX = 2**31 - 1


class KeyRangeError(OverflowError):
    """Drawing the keys of a batch would pass the 32-bit range."""


@dataclass(frozen=True)
class Numbered:
    df: DataFrame
    rows: int


def number_rows(
    df: DataFrame,
    order: str,
    name: str = "_pos",
    start: int = 1,
    unique_order: bool = False,
) -> Numbered:
    """Add ``name`` = start + position of the row in ``order`` (a bigint).

    Rows tying on ``order`` get consecutive positions in an arbitrary order,
    so ties must be identical copies or the caller must give a tie-free order.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi")
    ).first()
    n, lo, hi = int(stats["n"]), stats["lo"], stats["hi"]
    if n == 0:
        return Numbered(df.withColumn(name, F.lit(None).cast("bigint")), 0)
    lo, hi = int(lo), int(hi)
    if hi - lo + 1 == n:
        dense = unique_order or df.select(order).distinct().count() == n
        if dense:
            return Numbered(df.withColumn(name, (F.col(order) - F.lit(lo) + F.lit(start)).cast("bigint")), n)
    # Copies are told apart by where they stand in the input.
    tied = df.withColumns({"_tie": F.xxhash64(*df.columns), "_copy": F.monotonically_increasing_id()})
    return Numbered(with_positions(tied, [order, "_tie", "_copy"], name, start).drop("_tie", "_copy"), n)


def with_key(
    df: DataFrame,
    column: str,
    order: str,
    start: int = 1,
    always: bool = False,
    unique_order: bool = False,
) -> Numbered:
    """Draw a 32-bit serial (or, with ``always``, identity) key in input order.

    An identity key may not be supplied.  A supplied serial column is kept as
    given and draws nothing, so the counter does not move (``rows`` is 0); an
    explicit null there is left for the not-null rule.
    """
    if column in df.columns:
        if always:
            raise ValueError(f"{column} is always generated and cannot be supplied")
        return Numbered(df, 0)
    numbered = number_rows(df, order, "_key", start, unique_order)
    if start + numbered.rows - 1 > INT32_MAX:
        raise KeyRangeError(f"keys up to {start + numbered.rows - 1} exceed the 32-bit range")
    return Numbered(numbered.df.withColumn(column, F.col("_key").cast("int")).drop("_key"), numbered.rows)
