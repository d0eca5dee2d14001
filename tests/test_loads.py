"""All-or-nothing loads, reruns and resumes on small clean feeds built here."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from airlock.plans import checks
from airlock.plans.airline import AIRLINE, FEEDS
from airlock.plans.loads import key_gaps
from airlock.sources.dataset import Dataset

# Made-up feeds: a fleet of two models, three airframes (one resent tail
# number), four seats (one resent seat) and three passengers (one resent passport).
ROWS = {
    "aircraft_models": [(1, "Boeing", "737-800", 189), (2, "Airbus", "A320", 150)],
    "aircrafts": [(1, 1, "UP-B3701"), (2, 2, "UP-A3201"), (3, 1, "UP-B3701")],
    "seats": [(1, 1, "1A", "Business"), (2, 1, "1B", "Economy"), (3, 2, "1A", "Economy"), (4, 1, "1A", "Economy")],
    "passengers": [
        (1, "Aigerim", "Sadykova", "M40718256", "a.sadykova@example.com"),
        (2, "Timur", "Bekov", "M59320174", "t.bekov@example.com"),
        (3, "Aigerim", "Sadykova", "M40718256", "aigerim@example.com"),
    ],
}


def _feeds(spark, rows=ROWS):
    return {name: spark.createDataFrame(r, FEEDS[name]) for name, r in rows.items()}


def _report(df):
    return {r["table_name"]: (r["offered"], r["skipped"], r["stored"], r["refused"]) for r in df.collect()}


def _tables(ds):
    return {t: sorted(tuple(r) for r in ds.read(t).collect()) for t in ROWS}


@pytest.fixture
def location():
    return tempfile.mkdtemp(prefix="airlock-load-", dir="/tmp")


def test_clean_feeds_are_stored_with_keys_in_input_order(spark, location):
    ds = Dataset.reset(spark, AIRLINE, location)
    _, report = ds.load(_feeds(spark))
    assert _report(report) == {
        "aircraft_models": (2, 0, 2, False),
        "aircrafts": (3, 1, 2, False),
        "seats": (4, 1, 3, False),
        "passengers": (3, 1, 2, False),
    }
    tables = _tables(ds)
    assert [r[0] for r in tables["aircrafts"]] == [1, 2]
    assert [(r[0], r[2]) for r in tables["seats"]] == [(1, "1A"), (2, "1B"), (3, "1A")]
    assert [r[3] for r in tables["passengers"]] == ["M40718256", "M59320174"]


def test_one_bad_line_refuses_its_batch_and_orphans_the_children(spark, location):
    rows = dict(ROWS, aircrafts=ROWS["aircrafts"] + [(4, 1, "UP-THIS-TAIL-IS-TOO-LONG")])
    ds = Dataset.reset(spark, AIRLINE, location)
    _, report = ds.load(_feeds(spark, rows))
    got = _report(report)
    assert got["aircrafts"] == (4, 1, 0, True)
    assert got["seats"][2:] == (0, True)  # every seat now references a missing airframe
    assert got["aircraft_models"] == (2, 0, 2, False) and got["passengers"] == (3, 1, 2, False)
    assert ds.read("aircrafts").count() == 0


def test_resume_after_a_stop_equals_one_uninterrupted_load(spark, location):
    whole = Dataset.reset(spark, AIRLINE, tempfile.mkdtemp(prefix="airlock-whole-", dir="/tmp"))
    _, expected = whole.load(_feeds(spark))

    stopped = Dataset.reset(spark, AIRLINE, location)
    feeds = _feeds(spark)
    order = AIRLINE.order(feeds)
    run, _ = stopped.load({n: feeds[n] for n in order[:2]})
    resumed = Dataset(spark, AIRLINE, location)
    _, report = resumed.load(feeds, run=run)
    assert _report(report) == _report(expected)
    assert _tables(resumed) == _tables(whole)
    _, again = Dataset(spark, AIRLINE, location).load(feeds, run=run)
    assert _report(again) == _report(expected)
    assert _tables(Dataset(spark, AIRLINE, location)) == _tables(whole)


def test_rerun_without_reset_skips_stored_keys_and_continues_counters(spark, location):
    ds = Dataset.reset(spark, AIRLINE, location)
    feeds = _feeds(spark)
    ds.load(feeds)
    _, report = ds.load(feeds)
    got = _report(report)
    # aircraft_models has no conflict target: stored again in full under new keys
    assert got["aircraft_models"] == (2, 0, 2, False)
    assert sorted(r[0] for r in ds.read("aircraft_models").collect()) == [1, 2, 3, 4]
    # every tail number, seat and passport is already stored
    assert got["aircrafts"] == (3, 3, 0, False)
    assert got["seats"] == (4, 4, 0, False)
    assert got["passengers"] == (3, 3, 0, False)


def test_default_now_is_one_instant_per_batch(spark, sf001):
    before = dt.datetime.now(dt.timezone.utc).replace(microsecond=0) - dt.timedelta(seconds=1)
    df = checks.default_now(spark, sf001)
    stats = df.agg(F.count_distinct("booking_date"), F.min("booking_date"), F.count("*")).first()
    after = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=1)
    assert stats[0] == 1 and stats[2] == spark.read.parquet(f"{sf001}/bookings.parquet").count()
    assert before <= stats[1].replace(tzinfo=dt.timezone.utc) <= after
    fixed = dt.datetime(2026, 5, 1, 12, 30, tzinfo=dt.timezone.utc)
    injected = checks.default_now(spark, sf001, now=fixed).select("booking_date").distinct().collect()
    assert [r[0].replace(tzinfo=dt.timezone.utc) for r in injected] == [fixed]


def test_every_copy_of_a_resent_line_takes_a_position(spark, location):
    # Made-up scans: line 3 is delivered three times, identical each time.
    rows = [(1, 11, 1), (2, 12, 2), (3, 13, 3), (3, 13, 3), (3, 13, 3), (4, 14, 4), (5, 15, 5)]
    ds = Dataset.reset(spark, AIRLINE, location)
    result = ds.insert("boarding_passes", spark.createDataFrame(rows, FEEDS["boarding_passes"]))
    assert (result.offered, result.skipped, result.stored, result.refused) == (7, 2, 5, False)
    stored = sorted((r["pass_id"], r["ticket_id"]) for r in ds.read("boarding_passes").collect())
    assert stored == [(1, 11), (2, 12), (3, 13), (6, 14), (7, 15)]


MODELS = FEEDS["aircraft_models"]


def test_a_stopped_batch_leaves_nothing_behind(spark, location, monkeypatch):
    # Made-up models; the first insert stops after its rows are written.
    ds = Dataset.reset(spark, AIRLINE, location)
    bad = spark.createDataFrame([(1, "Arrow", "A1", 0)], MODELS)
    good = spark.createDataFrame([(1, "Arrow", "A1", 90)], MODELS)
    other = spark.createDataFrame([(1, "Bolt", "B1", 80), (2, "Bolt", "B2", 70)], MODELS)
    for stopped in (bad, good):
        with monkeypatch.context() as patch:
            patch.setattr(Dataset, "_record", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                ds.insert("aircraft_models", stopped)
        assert Dataset(spark, AIRLINE, location).read("aircraft_models").count() == 0
    ds = Dataset(spark, AIRLINE, location)
    result = ds.insert("aircraft_models", other)
    assert (result.offered, result.stored, result.refused) == (2, 2, False)
    assert sorted(r.model_name for r in ds.read("aircraft_models").collect()) == ["B1", "B2"]
    assert spark.table(f"{ds.name}.aircraft_models").count() == 2


def test_datasets_of_one_model_have_catalog_tables_of_their_own(spark, location):
    first = Dataset.reset(spark, AIRLINE, f"{location}/one")
    first.insert("aircraft_models", spark.createDataFrame([(1, "Arrow", "A1", 90)], MODELS))
    second = Dataset.reset(spark, AIRLINE, f"{location}/two")
    assert spark.table(f"{first.name}.aircraft_models").count() == 1
    assert spark.table(f"{second.name}.aircraft_models").count() == 0


def test_supplied_keys_may_not_repeat(spark, location):
    # Made-up roles with keys of their own.
    ds = Dataset.reset(spark, AIRLINE, location)
    schema = "line_no long, role_id int, role_name string"
    twice = spark.createDataFrame([(1, 2, "Pilot"), (2, 2, "Steward")], schema)
    assert ds.insert("roles", twice).refused
    assert not ds.insert("roles", spark.createDataFrame([(1, 1, "Pilot")], schema)).refused
    drawn = spark.createDataFrame([(1, "Steward")], "line_no long, role_name string")
    assert ds.insert("roles", drawn).refused


def test_quarantining_load_keys_rows_by_line_number(spark, location):
    # Made-up feeds; the models' second line is missing.
    ds = Dataset.reset(spark, AIRLINE, location)
    ds.insert_valid("aircraft_models", spark.createDataFrame([(1, "Arrow", "A1", 90), (3, "Bolt", "B1", 80)], MODELS))
    result = ds.insert_valid("aircrafts", spark.createDataFrame([(1, 3, "UP-1")], FEEDS["aircrafts"]))
    assert result.stored == 1 and sorted(r[0] for r in ds.read("aircraft_models").collect()) == [1, 3]


def test_key_gaps_count_lines_without_moving_them(spark):
    lines = [("seats", n, "stored" if n % 5 else "skipped") for n in (*range(1, 41), 32768, 32769, 70000, 70000)]
    lines += [("flights", n, "stored") for n in (7, 9)] + [("flights", None, "quarantined")]
    found = key_gaps(spark.createDataFrame(lines, "table_name string, line_no bigint, outcome string"))
    assert {tuple(r) for r in found.collect()} == {("seats", 43, 34, 9, 5, 70000), ("flights", 2, 2, 0, None, 9)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and not any("line_no" in line for line in moved)


def test_only_lines_asked_for_are_turned_into_text(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "line_no bigint, city string")
    rows = spark.createDataFrame([(2, None), (3, "as it came")], "line_no bigint, _line string")
    found = Dataset._with_content(rows, lines, "line_no")
    assert {tuple(r) for r in found.collect()} == {(2, '{"city":"b"}'), (3, "as it came")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("AS _raw") < plan.index("LeftSemi")
