"""Merging a feed that arrives in successive batches.

Each batch is one consecutive line_no range, merged onto what the earlier
batches left: valid lines are stored, invalid ones quarantined, and lines
whose conflict key an earlier valid line holds are skipped.  The keys of
earlier batches' valid lines are kept as state in the dataset, so the
outcome of every line is the same however the feed is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.plans.airline import AIRLINE
from airlock.plans.loads import QUARANTINE_LOAD_SQL
from airlock.plans.rules import AirlineFeeds
from airlock.session import fresh_dir
from airlock.sources.dataset import Dataset

DEFAULT_CUTS = (0.1, 0.35, 0.7)


def line_ranges(feed: DataFrame, cuts: Sequence[float]) -> list[tuple[int, int]]:
    """Consecutive ``[lo, hi)`` line_no ranges, cut at the given fractions of the line span."""
    stats = feed.agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).first()
    if stats["lo"] is None:
        return []
    lo, hi = int(stats["lo"]), int(stats["hi"]) + 1
    bounds = [lo] + sorted({lo + int((hi - lo) * c) for c in cuts if 0 < c < 1}) + [hi]
    return [(a, b) for a, b in zip(bounds, bounds[1:]) if b > a]


def merge_batches(ds: Dataset, table: str, feed: DataFrame, ranges: Sequence[tuple[int, int]], run: str | None = None) -> DataFrame:
    """Merge ``feed`` into ``table`` one line range at a time; per-line outcomes of the table."""
    for lo, hi in ranges:
        ds.insert_valid(table, feed.where((F.col("line_no") >= lo) & (F.col("line_no") < hi)), run=run or "")
    return ds.outcomes().where(F.col("table_name") == table).select("line_no", "outcome")


def passengers_incremental_merge(
    spark: SparkSession, feed_dir: str, cuts: Sequence[float] = DEFAULT_CUTS, location: str | None = None
) -> DataFrame:
    """Merge the passengers feed in batches cut at ``cuts``; insert-or-skip on passport."""
    feed = AirlineFeeds(spark, feed_dir).raw("passengers")
    ds = Dataset.reset(spark, AIRLINE, location or fresh_dir(spark, "passengers-merge"), name="merge")
    return merge_batches(ds, "passengers", feed, line_ranges(feed, cuts))


# A merge in any batching equals one quarantining load of the whole feed.
PASSENGERS_INCREMENTAL_MERGE_SQL = (
    "SELECT line_no, outcome FROM (" + QUARANTINE_LOAD_SQL + ") WHERE table_name = 'passengers'"
)
