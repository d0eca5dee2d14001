"""Exact duplicate texts, found by progressive refinement with DataFrame functions only.

Texts are told apart by the cheapest property that does it: first their
length, then a hash of their beginning, and only where both repeat a hash of
the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.llm.tables import table

#: Characters at the beginning of a text that the second step hashes.
PREFIX_CHARS = 256
#: Slots of the sieve that carries the first two steps' outcome to the third.
#: It is broadcast, so this bounds the broadcast at any size of the corpus.
SIEVE_SLOTS = 1 << 18


def exact_copies(
    docs: DataFrame, id: str = "doc_id", text: str = "text", carry: dict[str, Column] | None = None
) -> DataFrame:
    """Group rows of equal text and choose the row with the largest id of each group.

    Returns one row per input row: the id, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and the columns of ``carry``, which are worked
    out on the input row.  Texts never leave the task that reads them.

    A null text equals an empty one.  Rows with a null id stay only where no
    row of their group has an id; then all of them stay, with a null
    ``keep_id``.  Rows that repeat an id and its text all count towards
    ``group_size`` and are kept or dropped together.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id).alias("id"),
        content.alias("content"),
        F.octet_length(content).alias("length"),
        F.xxhash64(F.substring(content, 1, PREFIX_CHARS)).alias("prefix"),
        *[column.alias(f"carried {name}") for name, column in (carry or {}).items()],
    )
    carried = [c for c in rows.columns if c.startswith("carried ")]

    # Lengths that only one row has need no look at the text.
    lengths = rows.groupBy("length").count().where("count > 1").select("length")
    prefixed = rows.select("length", "prefix").join(lengths, "length", "left_semi")
    slot = F.pmod(F.xxhash64("length", "prefix"), F.lit(SIEVE_SLOTS))
    sieve = (
        prefixed.groupBy("length", "prefix").count().where("count > 1")
        .select(slot.alias("slot")).distinct().withColumn("repeats", F.lit(True))
    )
    hashed = (
        rows.withColumn("slot", slot)
        .join(F.broadcast(sieve), "slot", "left")
        .select("id", "length", "prefix", *carried, F.when(F.col("repeats"), F.sha2("content", 256)).alias("full"))
    )
    key = ["length", "prefix", "full"]
    groups = (
        hashed.where("full is not null").groupBy(key)
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    alone = F.col("group_size").isNull()
    return hashed.join(groups, key, "left").select(
        F.col("id").alias(id),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        *[F.col(c).alias(c.removeprefix("carried ")) for c in carried],
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays of it."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return exact_copies(table(spark, folder, "documents"), carry={"text_sha256": digest})
