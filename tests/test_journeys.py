"""Earliest arrivals against a scan of all trips, one origin after another."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from airlock.operators.journeys import earliest_arrivals
from airlock.plans import network
from airlock.plans.sqlparts import as_instant
from tests.oracle import duck

START = datetime(2026, 7, 1, tzinfo=UTC)


def scanned(trips, start, transfer_minutes):
    """Trips in order of departure, each taken by whoever is ready for it."""
    best, change = defaultdict(dict), timedelta(minutes=transfer_minutes)
    trips = sorted((t for t in trips if t[2] >= start), key=lambda t: t[2])
    for origin in {src for src, *_ in trips}:
        reached = best[origin]
        for src, dst, departure, arrival in trips:
            if dst != origin and (src == origin or (src in reached and reached[src] + change <= departure)):
                reached[dst] = min(arrival, reached.get(dst, arrival))
    return {(a, b, at.astimezone(UTC).replace(tzinfo=None)) for a, found in best.items() for b, at in found.items()}


def rows(found):
    """Arrivals as text, so that the time zone of this process plays no part."""
    found = found.selectExpr("origin", "destination", "cast(arrival as string) as arrival").collect()
    assert len({(r[0], r[1]) for r in found}) == len(found)
    return {(r[0], r[1], datetime.fromisoformat(r[2])) for r in found}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_timetable_of_the_feeds(spark, folder, request):
    folder = request.getfixturevalue(folder)
    trips = duck(folder).sql(
        f"SELECT * FROM (SELECT f.dep_airport_id a, f.arr_airport_id b, epoch_us({as_instant('i.departure_time')}) d, "
        f"epoch_us({as_instant('i.arrival_time')}) e FROM flight_instances i JOIN flights f ON f.line_no = i.flight_id "
        "WHERE i.status IS DISTINCT FROM 'Cancelled') WHERE a IS NOT NULL AND b IS NOT NULL AND d < e"
    ).fetchall()
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    trips = [(a, b, epoch + timedelta(microseconds=d), epoch + timedelta(microseconds=e)) for a, b, d, e in trips]
    expected = scanned(trips, START, 45)
    assert expected
    assert rows(network.earliest_arrivals(spark, folder)) == expected


def test_changes_at_the_limit_round_trips_and_later_days(spark):
    def at(day, hour, minute=0):
        return START + timedelta(days=day, hours=hour, minutes=minute)

    trips = [
        (1, 2, at(0, 0), at(0, 2)), (1, 2, at(0, 0), at(0, 2)),
        (2, 3, at(0, 2, 44), at(0, 3)), (2, 3, at(0, 2, 45), at(0, 5)),  # a minute too early, and just in time
        (3, 4, at(9, 1), at(9, 9)), (3, 4, at(9, 2), at(9, 4)),  # days later; the second overtakes the first
        (4, 1, at(10, 0), at(10, 1)), (4, 4, at(10, 0), at(10, 1)),
        (5, 1, at(-1, 23), at(0, 1)),  # before the start
    ]
    given = spark.createDataFrame(trips, "src int, dst int, departure timestamp, arrival timestamp")
    found = rows(earliest_arrivals(given, START, 45))
    assert found == scanned(trips, START, 45)
    assert (1, 3, datetime(2026, 7, 1, 5)) in found and (1, 4, datetime(2026, 7, 10, 4)) in found


def test_no_trips(spark):
    given = spark.createDataFrame([], "src int, dst int, departure timestamp, arrival timestamp")
    assert rows(earliest_arrivals(given, START, 45)) == set()
