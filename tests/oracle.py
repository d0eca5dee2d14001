"""Compare a Spark query with a DuckDB statement over the same Parquet feeds."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(feed_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{feed_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        if t.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{n}") AS "{n}"')
        elif t == "DATE":
            exprs.append(f'CAST("{n}" AS VARCHAR) AS "{n}"')
        else:
            exprs.append(f'"{n}"')
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df: DataFrame, con, sql: str, label: str = "") -> None:
    names, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (label, df.columns, names)
    got = spark_rows(df)
    if got != expected:
        missing = list((expected - got).elements())[:5]
        extra = list((got - expected).elements())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(expected.values())}; "
                             f"missing {missing}; unexpected {extra}")
