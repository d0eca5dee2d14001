"""The corpus pipeline: from raw documents to a training mix.

Each stage takes the session, the documents that the stage before kept, and
the folder of the input tables.  Its result is written as Parquet and read
again, so a lost executor never sets back more than one stage.

Rows are told apart by id and text together, so different texts that share an
id, or have none, are documents of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.llm.decontamination import without_matches
from airlock.llm.exact_copies import exact_copies
from airlock.llm.mixing import WORD, mixed_words
from airlock.llm.near_copies import near_copies
from airlock.llm.tables import table
from airlock.llm.toxicity import THRESHOLD, train, with_toxicity
from airlock.session import work_dir

#: Weights that the sources take in turn.
SOURCE_WEIGHTS = (5, 2, 1)
#: Column that tells rows apart while a stage works.
KEY = "row key"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic, by a model fitted on the labelled ones."""
    model = train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    scored = with_toxicity(docs, model, score="toxicity score")
    return scored.where(F.col("toxicity score") < THRESHOLD).drop("toxicity score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text; rows that repeat an id and its text go as well."""
    copies = exact_copies(_keyed(docs), id=KEY).where("not kept")
    return _without(docs, copies).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return _without(docs, near_copies(_keyed(docs), id=KEY).where(F.col("component_id") != F.col(KEY)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_matches(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix out: one row each time a document is taken, cut where its quota ends.

    ``taken`` is the number of words of the row.  Documents that the mix
    leaves out have no row.
    """
    taken = (
        mixed_words(_keyed(docs), SOURCE_WEIGHTS, id=KEY).where("taken > 0")
        .select(KEY, "size", F.col("taken").alias("total")).dropDuplicates([KEY])
    )
    rounds = F.sequence(F.lit(0), F.ceil(F.col("total") / F.col("size")) - 1)
    rows = _keyed(docs).join(taken, KEY).withColumn("round", F.explode(rounds))
    here = F.least("size", F.col("total") - F.col("round") * F.col("size")).cast("int")
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1))
    text = F.when(here < F.col("size"), F.array_join(F.slice(words, F.lit(1), here), " ")).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns], here.cast("long").alias("taken"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return _keyed(docs).join(dropped.select(KEY).distinct(), KEY, "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the mix.

    Results of the stages stay in a new folder below ``spark.checkpoint.dir``.
    """
    place = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
