"""Route graph and sketch queries against exact answers."""

import math

import pytest

from airlock.plans import network, reports
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", ["route_reachability", "airport_components", "heavy_hitter_instances"])
def test_exact_network_queries(spark, sf01, con, name):
    assert_same(getattr(network, name)(spark, sf01), con, getattr(network, name.upper() + "_SQL"), name)


def test_distinct_passenger_estimates_within_five_percent(spark, sf01, con):
    exact = dict(con.sql(
        "SELECT flight_id, count(*) FROM (" + reports.TOP_ROUTES_BY_PASSENGERS_SQL.split("WITH c AS (")[0]
        + "SELECT DISTINCT fi.flight_id, b.passenger_id FROM tickets t JOIN bookings b ON b.line_no = t.booking_id "
        "JOIN flight_instances fi ON fi.line_no = t.instance_id "
        "WHERE b.passenger_id IS NOT NULL AND fi.flight_id IS NOT NULL) GROUP BY flight_id").fetchall())
    got = {r["flight_id"]: r["passengers"] for r in network.approx_distinct_passengers_per_route(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_fare_quantiles_within_rank_error(spark, sf01, con):
    fares = {}
    for fid, fare in con.sql(
        "SELECT fi.flight_id, round(t.fare, 2) FROM tickets t JOIN flight_instances fi ON fi.line_no = t.instance_id "
        "JOIN flights f ON f.line_no = fi.flight_id WHERE t.fare IS NOT NULL").fetchall():
        fares.setdefault(fid, []).append(float(fare))
    got = {r["flight_id"]: (r["p50"], r["p90"]) for r in network.approx_fare_quantiles(spark, sf01).collect()}
    assert set(got) == set(fares)
    for fid, values in fares.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9), got[fid]):
            exact_pos = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions, (fid, q, est)
            assert min(abs(p - exact_pos) for p in positions) <= slack, (fid, q, est)
