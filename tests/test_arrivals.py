"""Loads whose outcome must not depend on batches, on small feeds made up for these tests."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from airlock.plans.airline import AIRLINE, ALL_FEEDS, FEEDS
from airlock.plans.loads import ANY_KEY_MODEL
from airlock.sources.dataset import  Dataset


@pytest.fixture
def location():
    return tempfile.mkdtemp(prefix="airlock-arrivals-", dir="/tmp")


def outcomes(ds, table):
    return {r.line_no: (r.outcome, *r.reasons) for r in ds.outcomes().where(F.col("table_name") == table).collect()}


def test_any_key_takes_lines_one_after_another(spark, location):
    """Made-up people with few passports and addresses, loaded at once and in three batches."""
    rng = random.Random(8)
    rows = [(i, "A", "B", rng.choice([f"P{rng.randint(1, 40)}"] * 9 + [None]), f"{rng.randint(1, 40)}@example.com") for i in range(1, 121)]
    expected, passports, emails = {}, {}, {}
    for line, _, _, passport, email in rows:
        if passport is None:
            expected[line] = ("quarantined", None)
            continue
        blocking = [taken[v] for taken, v in ((passports, passport), (emails, email)) if v in taken]
        expected[line] = ("skipped", min(blocking)) if blocking else ("stored", None)
        if not blocking:
            passports[passport] = emails[email] = line
    for cuts in ([0, 120], [0, 35, 36, 120]):
        ds = Dataset.reset(spark, ANY_KEY_MODEL, f"{location}/{len(cuts)}")
        for a, b in zip(cuts, cuts[1:]):
            ds.insert_valid("passengers", spark.createDataFrame(rows[a:b], FEEDS["passengers"]))
        got = {r.line_no: (r.outcome, r.blocked_by) for r in ds.outcomes(blocked=True).collect()}
        assert got == expected
        assert ds.read("passengers").count() == sum(o == "stored" for o, _ in expected.values())


def test_supplied_keys_are_kept_and_tested(spark, location):
    """Made-up lists: a role's key listed again is quarantined, a city's is skipped, and a batch sent twice changes nothing."""
    ds = Dataset.reset(spark, AIRLINE, location)
    roles = spark.createDataFrame([(1, 7, "Pilot"), (2, 7, "Steward"), (3, None, "Cook"), (4, 2**40, "Mechanic"), (5, 8, "Pilot")], ALL_FEEDS["roles"])
    ds.insert_valid("roles", roles)
    assert outcomes(ds, "roles") == {
        1: ("stored",), 2: ("quarantined", "unique:role_id"), 3: ("quarantined", "not_null:role_id"),
        4: ("quarantined", "conversion:role_id"), 5: ("skipped",),
    }
    assert [tuple(r) for r in ds.read("roles").collect()] == [(7, "Pilot")] and ds.next_key("roles") == 1
    ds.insert_valid("country", spark.createDataFrame([(1, 3, "Atlantis")], ALL_FEEDS["country"]))
    ds.insert_valid("city", spark.createDataFrame([(1, 5, "Poseidonis", 3), (2, 5, "Other", 3), (3, 6, "Lost", 1)], ALL_FEEDS["city"]))
    assert outcomes(ds, "city") == {1: ("stored",), 2: ("skipped",), 3: ("quarantined", "foreign_key:country_id")}
    models = spark.createDataFrame([(1, "Arrow", "A1", 90), (2, "Bolt", "B1", 80)], FEEDS["aircraft_models"])
    for _ in range(2):
        ds.insert_valid("aircraft_models", models)
    assert sorted(r[0] for r in ds.read("aircraft_models").collect()) == [1, 2]


def test_a_supplied_key_listed_again_is_skipped_by_an_untargeted_clause(spark, location):
    ds = Dataset.reset(spark, AIRLINE, location)
    cities = spark.createDataFrame([(1, 5, "One", 1), (2, 5, "Two", 1)], ALL_FEEDS["city"])
    result = ds.insert("city", cities)
    assert (result.offered, result.skipped, result.stored, result.refused) == (2, 1, 1, False)
