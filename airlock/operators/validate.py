"""Validators: each returns the violations of a batch as a DataFrame.

A violation row is ``(order, rule)``; the caller adds ``table_name``.  Row
rules (conversion, not-null, check) come from :func:`conform`; this module
adds key repeats and orphan references, which need shuffles, and assembles
the full set in the order a database applies them: rows skipped by the
conflict target get no key or reference violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlock.operators.conflicts import collisions
from airlock.operators.conform import RULES
from airlock.operators.positions import written
from airlock.spec import Table


def row_violations(conformed: DataFrame, order: str) -> DataFrame:
    """One row per broken row rule (conversion, not_null, check)."""
    return conformed.where(F.size(RULES) > 0).select(order, F.explode(RULES).alias("rule"))


def null_violations(df: DataFrame, columns, order: str) -> DataFrame:
    """``(order, column_name)`` for each missing value; an empty string is a value."""
    parts = [df.where(F.col(c).isNull()).select(order, F.lit(c).alias("column_name")) for c in columns]
    return reduce(DataFrame.unionByName, parts)


def key_violations(
    df: DataFrame,
    key,
    order: str,
    stored: DataFrame | None = None,
    rule: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Rows repeating a non-null key held by an earlier row or a stored row.

    ``order`` ranks the rows; ``report`` (default ``order``) names them in
    the output, with ``_first``, the earliest holder's rank.
    """
    name = rule or "unique:" + ",".join(key)
    return collisions(df, key, order, stored).select(report or order, F.lit(name).alias("rule"), "_first")


def orphan_violations(
    df: DataFrame, column: str, parent_keys: DataFrame, order: str, rule: str | None = None, eager: bool = False
) -> DataFrame:
    """Rows whose non-null ``column`` is no key of the parent.

    The distinct referenced values are anti-joined with the parent's keys
    first: hot references collapse in the partial aggregate, and the (usually
    tiny) set of missing values is then matched back to the rows.  ``eager``
    writes that set at once.  Its size is then known, and the batch's rows
    need no shuffle to be matched with it.
    """
    name = rule or f"foreign_key:{column}"
    ref = F.col(column).cast("bigint")
    pk = parent_keys.select(F.col(parent_keys.columns[0]).cast("bigint").alias("_ref"))
    missing = _distinct_values(df, ref).join(pk, "_ref", "left_anti")
    if eager:
        missing = written(missing, "missing")
    return (
        df.withColumn("_ref", ref)
        .join(missing, "_ref", "left_semi")
        .select(order, F.lit(name).alias("rule"), ref.alias("value"))
    )


def _distinct_values(df: DataFrame, value: Column) -> DataFrame:
    """The bigints that occur, as ``_ref``.

    They are gathered as bits, 64 neighbouring values to a group, so tasks
    hold few groups where references lie close together.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(F.lit(63)).cast("int"))
    words = df.where(value.isNotNull()).groupBy(F.shiftright(value, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    each = words.select("_word", "_bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_at"))
    return each.where("getbit(_bits, _at) = 1").select((F.col("_word") * 64 + F.col("_at")).alias("_ref"))


def batch_violations(
    flagged: DataFrame,
    table: Table,
    order: str,
    stored: DataFrame | None = None,
    parents: dict[str, DataFrame] | None = None,
    report: str | None = None,
    fresh_keys: bool = True,
) -> DataFrame:
    """Every ``(report, rule)`` a conformed, skip-flagged batch breaks.

    ``order`` ranks rows for key repeats; ``report`` (default ``order``)
    identifies them in the output.

    ``parents`` maps a foreign-key column to its parent's keys; references
    whose parent is not given are not tested.  Key and reference rules apply
    to rows the conflict target does not skip.
    """
    report = report or order
    parts = [row_violations(flagged, report)]
    unskipped = flagged.where(~F.col("_skipped"))
    for key in table.checked_keys(fresh_keys):
        if all(k in flagged.columns for k in key):
            parts.append(key_violations(unskipped, key, order, stored, report=report).drop("_first"))
    for fk in table.foreign_keys:
        if parents and fk.column in parents:
            parts.append(orphan_violations(unskipped, fk.column, parents[fk.column], report, eager=True).drop("value"))
    return reduce(DataFrame.unionByName, parts)
