"""Positions of rows in an order, worked out by many tasks at once.

A ``row_number()`` over all rows would pull them into one task.  Here the rows
are cut into ranges of about equal size, with limits taken from a sample of
the order columns, and written out in order, each with its place in its range.
The number of rows per range (one number per task) then turns places into
positions.  A value far from all others moves no limit.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlock.session import fresh_dir

#: ``monotonically_increasing_id`` keeps a row's place below this bit and its task above it.
PLACE_BITS = 33


def written(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the files, so a lost executor never repeats what led
    to them, and the planner knows how large the table is.
    """
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_positions(df: DataFrame, order: list[str], name: str = "_pos", start: int = 0) -> DataFrame:
    """Add ``name``: ``start`` plus the number of rows before a row in ``order``, nulls first.

    Rows that tie on ``order`` get positions of their own in no fixed order.  They
    all go to one task, so add columns that tell many such rows apart.  ``df`` is
    evaluated twice, once for the sample of limits: write costly columns first.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(ordered.withColumn("_place", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_place", PLACE_BITS)
    sizes = sorted((r[0], r[1]) for r in rows.groupBy(task).count().collect())
    before = accumulate((n for _, n in sizes[:-1]), initial=start)
    offsets = df.sparkSession.createDataFrame(
        [(t, b - (t << PLACE_BITS)) for (t, _), b in zip(sizes, before, strict=False)], "_task long, _offset long"
    )
    return (
        rows.withColumn("_task", task).join(F.broadcast(offsets), "_task")
        .withColumn(name, F.col("_place") + F.col("_offset")).drop("_task", "_place", "_offset")
    )
