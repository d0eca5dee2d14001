"""The airline feeds seen through the target rules, before anything is stored.

:class:`AirlineFeeds` reads each feed with its declared schema and derives,
lazily and as plain DataFrames, the conformed lines, the conflict-skip flags
and the violations of every rule.  Queries that report on rules
(``violation_report``, ``conflict_skip_report``, ``orphan_cascade`` ...) and
the loaders share these plans, so one rule is written once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.operators.conflicts import flag_skipped
from airlock.operators.conform import RULES, conform
from airlock.operators.validate import batch_violations
from airlock.plans.airline import AIRLINE, ALL_FEEDS, FEED_TABLES, FEEDS, REPEATED_LINES
from airlock.sources.feeds import read_feed

VIOLATION_COLUMNS = ("table_name", "line_no", "rule")


class AirlineFeeds:
    """The airline feeds under ``feed_dir`` (``<name>.parquet`` each)."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir.rstrip("/")
        self._cache: dict = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        """The feed as delivered, resends and repeated lines included."""
        return self._memo(("raw", name), lambda: read_feed(self.spark, f"{self.feed_dir}/{name}.parquet", ALL_FEEDS[name]))

    def lines(self, name: str) -> DataFrame:
        """One row per feed line: identical copies of a repeated line count once."""
        if name in REPEATED_LINES:
            return self._memo(("lines", name), lambda: self.raw(name).dropDuplicates(["line_no"]))
        return self.raw(name)

    def conformed(self, name: str) -> DataFrame:
        """Lines converted to target types, with ``_rules``: broken row rules."""
        return self._memo(("conformed", name), lambda: conform(self.lines(name), AIRLINE[name], "line_no"))

    def flagged(self, name: str) -> DataFrame:
        """Conformed lines with ``_skipped``: the conflict target drops the line."""
        return self._memo(
            ("flagged", name),
            lambda: flag_skipped(self.conformed(name), AIRLINE[name].conflict_target(), "line_no"),
        )

    def unskipped(self, name: str) -> DataFrame:
        """Line numbers of lines the conflict target keeps: the keys a parent offers."""
        return self.flagged(name).where(~F.col("_skipped")).select(F.col("line_no").alias("key"))

    def parents(self, name: str) -> dict[str, DataFrame]:
        """Parent keys per tested reference: unskipped lines of the parent feed."""
        return {fk.column: self.unskipped(fk.parent) for fk in AIRLINE[name].foreign_keys if fk.parent in FEEDS}

    def violations(self, name: str) -> DataFrame:
        """``(table_name, line_no, rule)`` for every rule a line of ``name`` breaks."""
        v = batch_violations(self.flagged(name), AIRLINE[name], "line_no", parents=self.parents(name))
        return v.select(F.lit(name).alias("table_name"), F.col("line_no").cast("bigint"), "rule")

    def row_rule_failures(self, name: str) -> DataFrame:
        """Lines breaking a conversion, not-null or check rule."""
        return self.conformed(name).where(F.size(RULES) > 0)


def violation_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every rule each feed line breaks, across all twelve feeds."""
    feeds = AirlineFeeds(spark, feed_dir)
    return reduce(DataFrame.unionByName, [feeds.violations(n) for n in FEED_TABLES])


def violation_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per table and rule: how many lines break it and the first of them."""
    return (
        violation_report(spark, feed_dir)
        .groupBy("table_name", "rule")
        .agg(F.count_distinct("line_no").alias("lines"), F.min("line_no").alias("first_line"))
    )


def conflict_skip_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per table with a conflict target: lines skipped, how many differ from their winner, keys involved.

    Each skipped line is compared with the winning line of its key on every
    converted column but line_no, nulls equal.  The comparison joins each
    key's winner back to the losers by key, so only colliding keys move.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    parts = []
    for name in FEED_TABLES:
        spec = AIRLINE[name]
        target = spec.conflict_target()
        if not target:
            continue
        flagged = feeds.flagged(name)
        others = [c for c in spec.names if c in flagged.columns and c not in target]
        content = F.struct(*[F.col(c) for c in others]) if others else F.lit(None)
        rows = flagged.select(*target, "line_no", "_skipped", content.alias("_content"))
        winners = rows.where(~F.col("_skipped")).select(*target, F.col("_content").alias("_win"))
        losers = rows.where(F.col("_skipped"))
        judged = losers.join(winners, list(target), "inner")
        parts.append(
            judged.agg(
                F.count(F.lit(1)).alias("skipped"),
                F.count(F.when(~F.col("_content").eqNullSafe(F.col("_win")), 1)).alias("differing"),
                F.count_distinct(F.struct(*target)).alias("keys"),
            ).select(F.lit(name).alias("table_name"), "skipped", "differing", "keys")
        )
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------- reference SQL
# DuckDB statements over the feeds registered as views under their names,
# generated from the same table specs; tests compare the queries above with them.


def _converted_sql(name: str, distinct: bool = True) -> str:
    """The feed's lines (copies once unless ``distinct`` is false), converted and raw."""
    from airlock.plans import sqlparts as S

    spec, feed = AIRLINE[name], {f.name: f.dataType.simpleString() for f in ALL_FEEDS[name].fields}
    cols = ["line_no"]
    for c in spec.columns:
        if c.name not in feed:
            continue
        raw, src = c.name, feed[c.name]
        if c.kind == "varchar":
            conv = S.as_varchar(raw, c.length)
        elif c.kind == "char":
            conv = S.as_char(raw, c.length)
        elif c.kind == "int" and src == "string":
            conv = S.as_int(raw)
        elif c.kind == "decimal" and src == "string":
            conv = S.as_money(raw)
        elif c.kind == "decimal":
            conv = f"try_cast({raw} AS DECIMAL({c.precision},{c.scale}))"
        elif c.kind == "timestamp" and src == "string":
            conv = S.as_instant(raw)
        elif c.kind in ("serial", "int") and src == "bigint":
            conv = f"try_cast({raw} AS INTEGER)"
        else:
            conv = raw
        cols += [f"{conv} AS {c.name}", f"{raw} AS raw_{c.name}"]
    source = f"(SELECT DISTINCT * FROM {name})" if distinct else name
    return f"SELECT {', '.join(cols)} FROM {source}"


def _flagged_sql(name: str) -> str:
    target = AIRLINE[name].conflict_target()
    if not target:
        return f"SELECT *, false AS skipped FROM ({_converted_sql(name)})"
    present = " AND ".join(f"{k} IS NOT NULL" for k in target)
    return (
        f"SELECT *, coalesce({present} AND line_no > min(line_no) OVER (PARTITION BY {', '.join(target)}), false)"
        f" AS skipped FROM ({_converted_sql(name)})"
    )


def _violations_sql(name: str, parent_keys=None) -> str:
    """Every (line_no, rule) of a feed; ``parent_keys(parent)`` is the SQL of a parent's usable keys."""
    parent_keys = parent_keys or (lambda parent: f"SELECT line_no FROM f_{parent} WHERE NOT skipped")
    spec = AIRLINE[name]
    feed = {f.name for f in FEEDS[name].fields}
    parts = []
    base = f"f_{name}"
    for c in spec.columns:
        if c.name not in feed:
            continue
        parts.append(f"SELECT line_no, 'conversion:{c.name}' AS rule FROM {base} "
                     f"WHERE raw_{c.name} IS NOT NULL AND {c.name} IS NULL")
        parts.append(f"SELECT line_no, 'not_null:{c.name}' FROM {base} WHERE raw_{c.name} IS NULL")
    for ch in spec.checks:
        expr = ch.expr.replace("timestamp_seconds(", "to_timestamp(")
        parts.append(f"SELECT line_no, 'check:{ch.name}' FROM {base} WHERE NOT ({expr})")
    for key in spec.checked_keys():
        present = " AND ".join(f"{k} IS NOT NULL" for k in key)
        parts.append(
            f"SELECT line_no, 'unique:{','.join(key)}' FROM (SELECT line_no, min(line_no) OVER "
            f"(PARTITION BY {', '.join(key)}) AS first FROM {base} WHERE NOT skipped AND {present}) WHERE line_no > first"
        )
    for fk in spec.foreign_keys:
        if fk.parent in FEEDS:
            parts.append(
                f"SELECT line_no, 'foreign_key:{fk.column}' FROM {base} WHERE NOT skipped AND {fk.column} IS NOT NULL "
                f"AND {fk.column} NOT IN ({parent_keys(fk.parent)})"
            )
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, * FROM ({p})" for p in parts)


_FLAGGED_CTES = "WITH " + ",\n".join(f"f_{n} AS ({_flagged_sql(n)})" for n in FEED_TABLES)

VIOLATION_REPORT_SQL = _FLAGGED_CTES + "\n" + "\nUNION ALL\n".join(_violations_sql(n) for n in FEED_TABLES)

VIOLATION_SUMMARY_SQL = (
    "SELECT table_name, rule, count(DISTINCT line_no) AS lines, min(line_no) AS first_line FROM ("
    + VIOLATION_REPORT_SQL
    + ") GROUP BY table_name, rule"
)


def _conflict_sql(name: str) -> str:
    spec = AIRLINE[name]
    target = spec.conflict_target()
    feed = {f.name for f in FEEDS[name].fields}
    others = [c for c in spec.names if c in feed and c not in target]
    same = " AND ".join(f"l.{c} IS NOT DISTINCT FROM w.{c}" for c in others) or "true"
    on = " AND ".join(f"l.{k} = w.{k}" for k in target)
    return (
        f"SELECT '{name}' AS table_name, count(*) AS skipped, count(*) FILTER (WHERE NOT ({same})) AS differing, "
        f"count(DISTINCT ({', '.join('l.' + k for k in target)},)) AS keys "
        f"FROM f_{name} l JOIN f_{name} w ON {on} AND NOT w.skipped WHERE l.skipped"
    )


CONFLICT_SKIP_REPORT_SQL = _FLAGGED_CTES + "\n" + "\nUNION ALL\n".join(
    _conflict_sql(n) for n in FEED_TABLES if AIRLINE[n].conflict_target()
)
