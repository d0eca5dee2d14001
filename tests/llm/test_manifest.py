"""Merkle manifests against a plain-Python tree, on small rows made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from airlock.llm.manifest import folded, leaf, manifest


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("levels", [4, 1])
def test_roots_and_witnesses(spark, levels):
    """The same tree comes out however many levels a task builds."""
    sizes = {None: 1, "": 2, "a": 8, "b": 65, "é": 200}
    rows = [(f"{tree}{i}", i, tree, "x", 1) for tree, n in sizes.items() for i in range(n)]
    rows += [("é7", 7, "é", "x", 1)]  # a repeated row
    docs = spark.createDataFrame(rows, "text string, n long, lang string, root string, size int").repartition(5)
    got = manifest(docs.withColumn("leaf", leaf(F.col("n"), F.col("text"))), "lang", "n", most=levels)
    assert got.columns == ["text", "n", "lang", "size", "leaf", "witness", "subroot", "root"]
    wrong = F.sha2(F.lit("another row"), 256)
    got = got.withColumns({"folded": folded(F.col("leaf"), F.col("witness")), "wrong": folded(wrong, F.col("witness"))}).collect()
    expected = {}
    for tree in sizes:
        own = sorted((r for r in rows if r[2] == tree), key=lambda r: r[1])
        expected[tree] = top([digest([f"{len(str(v).encode())}:{v}" for v in (r[1], r[0])]) for r in own])
    root = top(list(expected.values()))
    assert len(got) == len(rows)
    assert all((r.subroot, r.root, r.folded) == (expected[r.lang], root, root) and r.wrong != root for r in got)


def test_leaves_tell_null_from_text(spark):
    rows = spark.createDataFrame([(None, "ab"), ("-", "ab"), ("", "ab"), ("a", "b"), ("", None)], "a string, b string")
    assert rows.select(leaf(F.col("a"), F.col("b")).alias("leaf")).distinct().count() == 5


def test_empty_and_single(spark):
    schema = "n long, lang string, leaf string"
    assert manifest(spark.createDataFrame([], schema), "lang", "n").count() == 0
    row = manifest(spark.createDataFrame([(None, None, "ab")], schema), "lang", "n").first()
    assert (row.witness, row.subroot, row.root) == ([], "ab", "ab")
