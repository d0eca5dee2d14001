"""Reading insert feeds and literal rows as ordered batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet feed with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def from_rows(
    spark: SparkSession,
    columns: Sequence[str],
    rows: Iterable[Sequence],
    schema: T.StructType | str | None = None,
    order: str = "ord",
) -> DataFrame:
    """Turn literal tuples into an ordered batch.

    Values are kept exactly as given (nulls, spaces and case included) and
    ``order`` numbers the tuples from 1 in the order supplied; repeated tuples
    stay separate rows.  This is the VALUES list of an INSERT, so it is meant
    for rows that already sit on the driver.
    """
    numbered = [(i, *row) for i, row in enumerate(rows, start=1)]
    if schema is None:
        struct = None
    elif isinstance(schema, str):
        struct = T._parse_datatype_string(schema)
    else:
        struct = schema
    if struct is not None:
        struct = T.StructType([T.StructField(order, T.LongType(), False), *struct.fields])
        return spark.createDataFrame(numbered, struct)
    return spark.createDataFrame(numbered, [order, *columns])
