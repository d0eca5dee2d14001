"""How rows enter a table: names, defaults, literal rows and keys, on rows made up for these tests."""

import pytest
from pyspark.sql import functions as F

from airlock.operators.conform import RULES, AlignmentError, align, conform
from airlock.operators.keys import INT32_MAX, KeyRangeError, with_key
from airlock.operators.positions import with_positions
from airlock.plans.airline import AIRLINE
from airlock.sources.feeds import from_rows

TRIP = "line_no long, flight_id int, aircraft_id int, departure_time string, arrival_time string"
TIMES = ("2026-05-01 10:00:00+00", "2026-05-01 12:00:00+00")


def test_unknown_and_missing_names_are_refused(spark):
    models = AIRLINE["aircraft_models"]
    rows = spark.createDataFrame([(9, "A1", 1, "Arrow")], "capacity int, model_name string, line_no long, manufacturer string")
    assert align(rows, models).columns == ["line_no", "manufacturer", "model_name", "capacity"]
    with pytest.raises(AlignmentError, match="wings"):
        align(rows.withColumn("wings", F.lit(2)), models)
    with pytest.raises(AlignmentError, match="capacity"):
        align(rows.drop("capacity"), models)


def test_only_an_omitted_column_takes_its_default(spark):
    trips = AIRLINE["flight_instances"]
    omitted = spark.createDataFrame([(1, 1, 1, *TIMES)], TRIP)
    row = conform(omitted, trips).first()
    assert row.status == "Scheduled" and row[RULES] == []
    row = conform(omitted.withColumn("status", F.lit(None).cast("string")), trips).first()
    assert row.status is None and row[RULES] == ["not_null:status"]


def test_literal_rows_keep_their_order_and_values(spark):
    given = [(" b", None), ("a", 2), ("a", 2)]
    for schema in (None, "name string, n int"):
        rows = from_rows(spark, ["name", "n"], given, schema)
        assert [tuple(r) for r in rows.orderBy("ord").collect()] == [(i, *row) for i, row in enumerate(given, 1)]


def test_keys_end_at_32_bits(spark):
    rows = spark.createDataFrame([(1,), (2,)], "line_no long")
    assert with_key(rows, "id", "line_no", INT32_MAX - 1).df.agg(F.max("id")).first()[0] == INT32_MAX
    with pytest.raises(KeyRangeError):
        with_key(rows, "id", "line_no", INT32_MAX)


def test_a_far_off_value_leaves_the_ranges_even(spark):
    """Positions follow the order, and no range of the written table holds much more than its share."""
    values = [*range(4999), 10**15]
    rows = spark.createDataFrame([(v,) for v in reversed(values)], "n long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = with_positions(rows, ["n"])
        files = [r["count"] for r in placed.groupBy(F.input_file_name()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [tuple(r) for r in placed.orderBy("n").collect()] == [(v, i) for i, v in enumerate(values)]
    assert len(files) == 8 and max(files) < 2 * 5000 / 8
