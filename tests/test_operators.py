"""Operators and conversions on small rows built here, checked against plain-Python answers."""

import datetime as dt
import decimal
import itertools
import os
import random
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlock.functions import to_char, to_decimal, to_instant, to_integer, to_varchar
from airlock.operators.conflicts import flag_skipped
from airlock.operators.intervals import overlapping_pairs
from airlock.operators.keys import number_rows, with_key
from airlock.operators.sketches import approx_distinct

UTC = dt.timezone.utc


def _convert(spark, fn, values, *args):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    value, failed = fn(F.col("v"), *args)
    return {r["i"]: (r["value"], r["failed"]) for r in df.select("i", value.alias("value"), failed.alias("failed")).collect()}


def test_to_integer_accepts_trimmed_digits_only(spark):
    values = [" 12 ", "12a4", "2.7", "-0", "", "007", "2147483647", "2147483648", "\t-5\n", None, "1 2"]
    got = _convert(spark, to_integer, values)
    expected = [(12, False), (None, True), (None, True), (0, False), (None, True), (7, False),
                (2147483647, False), (None, True), (-5, False), (None, False), (None, True)]
    assert [got[i] for i in range(len(values))] == expected


def test_to_decimal_rounds_half_away_from_zero(spark):
    values = ["1.005", "-1.005", "-0.004", "12,50", "N/A", "1e3", " 7.5 ", "99999999.995", "99999999.994", "", None, ".5"]
    got = _convert(spark, to_decimal, values, 10, 2)
    d = decimal.Decimal
    expected = [(d("1.01"), False), (d("-1.01"), False), (d("0.00"), False), (None, True), (None, True),
                (d("1000.00"), False), (d("7.50"), False), (None, True), (d("99999999.99"), False),
                (None, True), (None, False), (d("0.50"), False)]
    assert [got[i] for i in range(len(values))] == expected


def test_to_varchar_and_char_cut_only_spaces(spark):
    values = ["abc", "abc   ", "abcd", "ab", "ábc", None]
    got = _convert(spark, to_varchar, values, 3)
    assert [got[i] for i in range(6)] == [("abc", False), ("abc", False), (None, True), ("ab", False),
                                         (None, True), (None, False)]
    got = _convert(spark, to_char, values, 3)
    assert got[3] == ("ab ", False) and got[1] == ("abc", False) and got[2] == (None, True)


def test_to_instant_applies_the_offset(spark):
    values = ["2026-03-01 10:00:00+05", "2026-03-01T10:00:00-07:00", " 2026-03-01 10:00:00 -07:00",
              "2026-03-01 10:00:00Z", "2026-03-01 10:00:00.250+00", "2026-03-01 10:00:00", "TBD", "",
              "2026-02-30 10:00:00+00", None]
    got = _convert(spark, to_instant, values)
    want = [dt.datetime(2026, 3, 1, 5, tzinfo=UTC), dt.datetime(2026, 3, 1, 17, tzinfo=UTC),
            dt.datetime(2026, 3, 1, 17, tzinfo=UTC), dt.datetime(2026, 3, 1, 10, tzinfo=UTC),
            dt.datetime(2026, 3, 1, 10, 0, 0, 250000, tzinfo=UTC), dt.datetime(2026, 3, 1, 10, tzinfo=UTC)]
    for i, w in enumerate(want):
        value, failed = got[i]
        assert not failed and value.replace(tzinfo=UTC) == w, (values[i], value)
    assert [got[i] for i in range(6, 10)] == [(None, True), (None, True), (None, True), (None, False)]


def test_number_rows_matches_sorting_when_order_has_gaps(spark):
    rng = random.Random(7)
    orders = rng.sample(range(1, 10_000), 3_000)
    df = spark.createDataFrame([(o,) for o in orders], "o long")
    got = {r["o"]: r["_pos"] for r in number_rows(df, "o", start=5).df.collect()}
    assert got == {o: i + 5 for i, o in enumerate(sorted(orders))}


def test_number_rows_spreads_a_line_resent_for_a_third_of_the_rows(spark):
    # Made-up feed: line 50 arrives 700 times, identical each time; other lines once or twice.
    rows = [(o, f"v{o}") for o in range(1, 1001) if o != 50] + [(o, f"v{o}") for o in range(1, 400, 7)]
    rows += [(50, "v50")] * 700
    df = spark.createDataFrame(rows, "o long, v string").repartition(8)
    out = number_rows(df, "o", start=1).df.collect()
    got = sorted((r["_pos"], r["o"], r["v"]) for r in out)
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(o, v) for _, o, v in got] == sorted(rows)


def test_with_key_refuses_a_supplied_identity_key(spark):
    df = spark.createDataFrame([(1, 10)], "line_no long, passenger_id int")
    with pytest.raises(ValueError):
        with_key(df, "passenger_id", "line_no", always=True)
    kept = with_key(df, "passenger_id", "line_no")
    assert kept.rows == 0 and kept.df.collect()[0]["passenger_id"] == 10


def test_flag_skipped_keeps_the_first_holder(spark):
    # Made-up rows: one key held by a third of the rows, null parts, and keys already stored.
    rng = random.Random(3)
    rows = []
    for n in range(1, 601):
        a = "hot" if n % 3 == 0 else rng.choice(["x", "y", "z", None, f"u{n}"])
        b = rng.choice([1, 2, None])
        rows.append((n, a, b))
    stored = [("y", 1), ("u5", 2)]
    df = spark.createDataFrame(rows, "n long, a string, b int")
    stored_df = spark.createDataFrame(stored, "a string, b int")
    got = {r["n"]: r["_skipped"] for r in flag_skipped(df, ["a", "b"], "n", stored_df).collect()}
    seen = set(stored)
    expected = {}
    for n, a, b in rows:
        if a is None or b is None:
            expected[n] = False
            continue
        expected[n] = (a, b) in seen
        seen.add((a, b))
    assert got == expected


def test_overlapping_pairs_equal_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(400):
        group = "hot" if i % 2 == 0 else f"g{i % 7}"
        start = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 10))
        end = start + dt.timedelta(minutes=rng.choice([-30, 0, 45, 300, 60 * 30, 60 * 24 * 3]))
        rows.append((group, i, start, end))
    rows.append(("hot", 0, rows[0][2], rows[0][3]))  # a repeated id, taken once
    df = spark.createDataFrame(rows, "g string, id int, s timestamp, e timestamp")
    got = sorted(tuple(r) for r in overlapping_pairs(df, "g", "id", "s", "e", bucket_seconds=3600).collect())
    spans = {(g, i): (s, e) for g, i, s, e in rows if s < e}
    expected = sorted(
        (g1, i1, i2)
        for ((g1, i1), (s1, e1)), ((g2, i2), (s2, e2)) in itertools.combinations(sorted(spans.items()), 2)
        if g1 == g2 and i1 < i2 and s1 < e2 and s2 < e1
    )
    assert got == expected


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lines=st.lists(st.tuples(st.integers(1, 60), st.sampled_from(["a", "b", "c", None])), min_size=1, max_size=80),
    parts=st.integers(1, 7),
)
def test_skip_and_number_match_a_row_by_row_model(spark, lines, parts):
    # Made-up batches: line numbers may repeat (as identical copies) and keys repeat or are null.
    by_line = {}
    for n, key in lines:
        by_line.setdefault(n, key)
    rows = [(n, by_line[n]) for n, _ in lines]
    df = spark.createDataFrame(rows, "n long, k string").repartition(parts)
    numbered = number_rows(df, "n").df
    got = sorted((r["_pos"], r["n"], r["k"], r["_skipped"]) for r in flag_skipped(numbered, ["k"], "_pos").collect())
    seen, expected = set(), []
    for pos, (n, k) in enumerate(sorted(rows, key=lambda r: r[0]), start=1):
        expected.append((pos, n, k, k is not None and k in seen))
        if k is not None:
            seen.add(k)
    assert got == expected


def test_distinct_estimate_moves_values_instead_of_sketches(spark, capsys):
    rows = spark.range(4000).selectExpr("id % 40 as route", "id % 1000 as passenger")
    found = approx_distinct(rows, "route", "passenger")
    assert {r["route"]: r["estimate"] for r in found.collect()} == {k: pytest.approx(25, abs=1) for k in range(40)}
    found.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    # Printed from the last step to the first: sketches are made after the only exchange.
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
