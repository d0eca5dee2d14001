"""The tables that the corpus jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written once to the shared work folder and read from there, which cuts their plan."""
    place = fresh_dir(rows.sparkSession, "rows")
    rows.write.parquet(place)
    return rows.sparkSession.read.schema(rows.schema).parquet(place)


def share(column: Column | str, fraction: float, seed: int) -> Column:
    """Whether a row is among a given fraction of rows, chosen by a hash: the same on every run."""
    parts = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), column), F.lit(parts)) < int(fraction * parts)


def remainder(column: Column | str, parts: int) -> Column:
    """The CRC-32 of a value's text, modulo ``parts``: splits rows into fixed folds."""
    return F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string")) % parts
