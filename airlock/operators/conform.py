"""Conform a DataFrame to a table: align columns, fill defaults, convert types.

The result keeps the order column, every supplied or defaulted target column
converted to its target type, and ``_rules``: the row-level rules the row
breaks (``conversion:<column>``, ``not_null:<column>``, ``check:<name>``).
Everything here is a narrow projection of built-in expressions, so it runs in
one codegen stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlock.functions import to_char, to_decimal, to_instant, to_integer, to_varchar
from airlock.spec import NOW
from airlock.spec import Column as Col
from airlock.spec import Table

RULES = "_rules"


class AlignmentError(ValueError):
    """The offered columns cannot be mapped onto the table."""


def align(df: DataFrame, table: Table, order: str = "line_no") -> DataFrame:
    """Map the offered columns onto the table's columns by name.

    Columns may come in any order.  A name that is no target column, a
    supplied always-generated (identity) key, or an omitted column that has
    neither a default nor a generated value fails the whole batch.
    """
    offered = [c for c in df.columns if c != order]
    unknown = [c for c in offered if c not in table.names]
    if unknown:
        raise AlignmentError(f"{table.name}: no such target column(s) {unknown}")
    for c in table.columns:
        if c.kind == "identity" and c.name in offered:
            raise AlignmentError(f"{table.name}: {c.name} is always generated and cannot be supplied")
    missing = [c.name for c in table.columns if c.name not in offered and not c.generated and c.default is None]
    if missing:
        raise AlignmentError(f"{table.name}: no value and no default for {missing}")
    return df.select(order, *[c for c in table.names if c in offered])


def with_defaults(df: DataFrame, table: Table, now: dt.datetime | None = None) -> DataFrame:
    """Fill omitted columns with their declared defaults.

    Only an absent column takes its default; an offered column keeps every
    value, nulls included.  ``now`` is the batch's one load instant: captured
    once here (or injected), never per row.
    """
    missing = [c for c in table.columns if c.name not in df.columns and c.default is not None]
    if not missing:
        return df
    if now is None and any(c.default is NOW for c in missing):
        now = dt.datetime.now(dt.timezone.utc)
    fills = {}
    for c in missing:
        value = now if c.default is NOW else c.default
        fills[c.name] = F.lit(value).cast(c.spark_type)
    return df.withColumns(fills)


def convert(raw: Column, column: Col, source: T.DataType) -> tuple[Column, Column]:
    """Convert one value to the column's target type: ``(value, failed)``."""
    k = column.kind
    if k in ("varchar",):
        return to_varchar(raw.cast("string"), column.length)
    if k == "char":
        return to_char(raw.cast("string"), column.length)
    if k in ("int", "serial", "identity"):
        return to_integer(raw, 32, source)
    if k == "bigint":
        return to_integer(raw, 64, source)
    if k == "decimal":
        return to_decimal(raw, column.precision, column.scale, source)
    if k == "timestamp":
        return to_instant(raw, source)
    raise ValueError(f"unknown column kind {k}")


def conform(
    df: DataFrame,
    table: Table,
    order: str = "line_no",
    now: dt.datetime | None = None,
    checks: bool = True,
) -> DataFrame:
    """Align, default and convert ``df``; collect each row's broken row rules.

    A value that fails conversion is reported as ``conversion:<column>`` and
    tested no further: it is null afterwards, and a check fails only when it
    is false, never when null.  ``not_null`` tests the value as given, so an
    empty string is a value.
    """
    df = with_defaults(align(df, table, order), table, now)
    source = {f.name: f.dataType for f in df.schema.fields}
    given = [c for c in table.columns if c.name in df.columns]
    # Values come first, so that the rules read them instead of converting again.
    values = [convert(F.col(c.name), c, source[c.name])[0].alias(c.name) for c in given]
    out = df.select(order, *values, *[F.col(c.name).isNull().alias(f"_no_{c.name}") for c in given])
    broken = []
    for c in given:
        missing = F.col(f"_no_{c.name}")
        broken += [(~missing & F.col(c.name).isNull(), f"conversion:{c.name}"), (missing, f"not_null:{c.name}")]
    present = {c.name for c in given}
    for ch in table.checks if checks else ():
        if _refs_present(ch.expr, table, present):
            broken.append((~F.coalesce(F.expr(ch.expr), F.lit(True)), f"check:{ch.name}"))
    return out.select(order, *[c.name for c in given], _names(broken).alias(RULES))


def _names(broken: list[tuple[Column, str]]) -> Column:
    """The names of those in ``broken`` that apply; only rows with any take the time to gather them."""
    none = F.array().cast("array<string>")
    if not broken:
        return none
    names = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for applies, name in broken]))
    return F.when(reduce(or_, [applies for applies, _ in broken]), names).otherwise(none)


def _refs_present(expr: str, table: Table, present: set[str]) -> bool:
    import re

    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", expr))
    return all(n in present for n in table.names if n in words)
