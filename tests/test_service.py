"""Rebooking and persons against plain-Python versions that take one row after another."""

from collections import Counter, defaultdict

import pytest

from airlock.plans import sqlparts as S
from airlock.plans.airline import FEEDS
from airlock.plans.profiles import passenger_identities
from airlock.plans.service import rebook_cancelled_trips
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


def test_tickets_choose_one_after_another(spark, odd, con):
    trips = con.sql(
        f"SELECT i.line_no, flight_id, epoch_us({S.as_instant('departure_time')}), status, capacity FROM flight_instances i "
        "LEFT JOIN aircrafts a ON a.line_no = i.aircraft_id LEFT JOIN aircraft_models m ON m.line_no = a.model_id"
    ).fetchall()
    tickets = con.sql("SELECT line_no, instance_id FROM tickets").fetchall()
    free = Counter({line: capacity for line, _, _, _, capacity in trips if capacity})
    free.subtract(trip for _, trip in tickets)
    routes, cancelled = defaultdict(list), {}
    for line, flight, departure, status, capacity in trips:
        if status == "Cancelled":
            cancelled[line] = (flight, departure)
        elif status == "Scheduled" and None not in (flight, departure, capacity):
            routes[flight].append((departure, line))
    expected = {}
    for _, ticket, trip in sorted((cancelled[t][1] or 0, n, t) for n, t in tickets if t in cancelled):
        flight, left = cancelled[trip]
        later = (line for at, line in sorted(routes[flight]) if left is not None and at > left and free[line] > 0)
        expected[ticket] = (trip, chosen := next(later, None))
        free[chosen] -= 1
    got = {r.ticket_id: (r.old_instance_id, r.new_instance_id) for r in rebook_cancelled_trips(spark, odd).collect()}
    assert got == expected and any(new for _, new in got.values())


def test_a_trip_may_have_any_number_of_places(spark, tmp_path):
    """Made-up trips: the next one after the cancelled trip has one place left, the last one as many as an integer holds."""
    feeds = {
        "aircraft_models": [(1, "Arrow", "A1", 1), (2, "Bolt", "B1", 2**31 - 1)],
        "aircrafts": [(1, 1, "T1"), (2, 2, "T2")],
        "flight_instances": [
            (n, 1, aircraft, f"2026-05-0{n} 10:00:00+00", f"2026-05-0{n} 12:00:00+00", status)
            for n, aircraft, status in ((1, 1, "Cancelled"), (2, 1, "Scheduled"), (3, 2, "Scheduled"))
        ],
        "tickets": [(n, n, 1, None) for n in (1, 2, 3, 4)],
    }
    for name, rows in feeds.items():
        spark.createDataFrame(rows, FEEDS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.ticket_id: r.new_instance_id for r in rebook_cancelled_trips(spark, str(tmp_path)).collect()}
    assert got == {1: 2, 2: 3, 3: 3, 4: 3}


def test_persons_are_linked_through_other_lines(spark, odd, con):
    person = {}

    def top(node):
        while person.setdefault(node, node) != node:
            node = person[node]
        return node

    lines = con.sql("SELECT line_no, passport_num, email FROM passengers").fetchall()
    for line, *values in lines:
        for kind, value in enumerate(values):
            if value and value.strip():
                person[top(line)] = top((kind, value.strip().lower()))
    members = defaultdict(list)
    for line, *_ in lines:
        members[top(line)].append(line)
    booked = Counter(p for (p,) in con.sql("SELECT passenger_id FROM bookings").fetchall())
    expected = {n: (min(own), len(own), sum(booked[m] for m in own)) for own in members.values() for n in own}
    assert {r.line_no: tuple(r)[1:] for r in passenger_identities(spark, odd).collect()} == expected
