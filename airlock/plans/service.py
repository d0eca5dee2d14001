"""Jobs that look after passengers: rebooking cancelled trips and giving out seats.

Both match people with places in a fixed order, so the answer never depends on
how the rows are spread.  References join the parent's ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlock.functions import to_instant
from airlock.operators.positions import with_positions, written
from airlock.plans.rules import AirlineFeeds

#: Places of a route that are matched with tickets at a time, as a power of two.
BLOCK_BITS = 8


def _block(place: Column) -> Column:
    return F.shiftright(place, BLOCK_BITS)


def ranked(df: DataFrame, group: list[str], order: str, name: str) -> DataFrame:
    """Add ``name``: how many rows of the same group come before a row, for groups of any size.

    A group that holds much of the table is spread over tasks.
    """
    placed = with_positions(df, [*group, order], "_at")
    first = written(placed.groupBy(*group).agg(F.min("_at").alias("_first")), "firsts")
    return placed.join(first, group).withColumn(name, F.col("_at") - F.col("_first")).drop("_at", "_first")


def seat_assignment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Free seats for the tickets of open trips that have no boarding pass, both in line order.

    A ticket without a seat left, or whose trip has no known airframe, gets null.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    tickets, passes, seats = feeds.raw("tickets"), feeds.raw("boarding_passes"), feeds.raw("seats")
    trips = feeds.raw("flight_instances").where(F.col("status").isin("Scheduled", "Delayed")).select(
        F.col("line_no").cast("int").alias("instance_id"), "aircraft_id"
    )
    boarded = passes.select(F.col("ticket_id").cast("bigint").alias("line_no")).distinct()
    seatless = tickets.join(trips.select("instance_id"), "instance_id").join(boarded, "line_no", "left_anti").select(
        F.col("line_no").alias("ticket_id"), "instance_id"
    )
    asking = ranked(seatless, ["instance_id"], "ticket_id", "n")

    taken = (
        passes.join(seats.select(F.col("line_no").alias("seat_id"), "aircraft_id", "seat_number"), "seat_id")
        .join(tickets.select(F.col("line_no").alias("ticket_id"), "instance_id"), "ticket_id")
        .select("instance_id", "aircraft_id", "seat_number").distinct()
    )
    fitted = seats.where(F.col("seat_number").isNotNull()).groupBy("aircraft_id", "seat_number").agg(F.min("line_no").alias("seat_id"))
    wanted = trips.join(seatless.select("instance_id").distinct(), "instance_id", "left_semi")
    # A trip has no more rows here than its airframe has seats.
    in_order = Window.partitionBy("instance_id").orderBy("seat_id")
    free = (
        wanted.join(fitted, "aircraft_id").join(taken, ["instance_id", "aircraft_id", "seat_number"], "left_anti")
        .select("instance_id", "seat_id", "seat_number", (F.row_number().over(in_order) - 1).cast("bigint").alias("n"))
    )
    return asking.join(free, ["instance_id", "n"], "left").select("ticket_id", "instance_id", "seat_id", "seat_number")


def rebook_cancelled_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Move tickets of cancelled trips to the next trips of their route with free places.

    Tickets choose in order of their cancelled departure, then of their line,
    and take the first free place on a later trip.  Number a route's free
    places by departure.  The first ticket of a departure gets the first place
    after that departure, or the one after the ticket before it, whichever is
    later.  So its place is its own rank plus a running maximum over the
    route's departures, and no ticket has to wait for another's choice.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    tickets = feeds.raw("tickets").select(F.col("line_no").alias("ticket_id"), F.col("instance_id").alias("old_instance_id"))
    capacity = (
        feeds.raw("aircrafts").select(F.col("line_no").alias("aircraft_id"), "model_id")
        .join(feeds.raw("aircraft_models").select(F.col("line_no").alias("model_id"), "capacity"), "model_id")
        .select("aircraft_id", "capacity")
    )
    trips = written(feeds.raw("flight_instances").select(
        "line_no", "flight_id", "aircraft_id", to_instant(F.col("departure_time"))[0].alias("departure"), "status"
    ), "trips")
    sold = tickets.groupBy(F.col("old_instance_id").cast("bigint").alias("line_no")).agg(F.count("*").alias("sold"))
    known = F.col("flight_id").isNotNull() & F.col("departure").isNotNull()
    places = (
        trips.where(known & (F.col("status") == "Scheduled")).join(capacity, "aircraft_id").join(sold, "line_no", "left")
        .withColumn("free", F.col("capacity") - F.coalesce("sold", F.lit(0))).where("free > 0")
        .select("flight_id", "departure", "line_no", "free", F.lit(0).cast("bigint").alias("moving"))
    )
    cancelled = trips.where("status = 'Cancelled'").select(F.col("line_no").alias("old_instance_id"), "flight_id", "departure")
    asking = tickets.join(cancelled, "old_instance_id")
    asking = written(asking, "rebook")
    stuck = asking.where(~known).select("ticket_id", "old_instance_id", F.lit(None).cast("bigint").alias("new_instance_id"))
    asking = ranked(asking.where(known), ["flight_id", "departure"], "ticket_id", "n")

    # One row per trip with places and per cancelled departure, whatever the number of tickets.
    groups = asking.groupBy("flight_id", "departure").agg(F.count("*").alias("moving")).select(
        "flight_id", "departure", F.lit(None).cast("bigint").alias("line_no"), F.lit(0).cast("bigint").alias("free"), "moving"
    )
    # Places at the very departure that was cancelled come first, so they are counted as gone.
    route = Window.partitionBy("flight_id").orderBy("departure", F.col("line_no").asc_nulls_last())
    before = route.rowsBetween(Window.unboundedPreceding, -1)
    so_far = route.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast("bigint")
    events = places.unionByName(groups).withColumns({
        "place": F.coalesce(F.sum("free").over(before), none), "earlier": F.coalesce(F.sum("moving").over(before), none),
    })
    events = events.withColumn("ahead", F.max(F.when(F.col("line_no").isNull(), F.col("place") - F.col("earlier"))).over(so_far))
    # Past the last place of its route that any ticket gets, a trip's places don't matter.
    reached = F.max(F.when(F.col("line_no").isNull(), F.col("earlier") + F.col("ahead") + F.col("moving")))
    events = written(events.withColumn("reached", reached.over(Window.partitionBy("flight_id"))), "places")
    starts = events.where("line_no is null").select("flight_id", "departure", (F.col("earlier") + F.col("ahead")).alias("start"))
    # A trip has a row for each block of places that it reaches into, not for each place.
    last = F.least(F.col("place") + F.col("free"), "reached") - 1
    open_places = events.where("line_no is not null and place < reached").select(
        "flight_id", F.col("line_no").alias("new_instance_id"), F.col("place").alias("first"), last.alias("last"),
        F.explode(F.sequence(_block(F.col("place")), _block(last))).alias("block"),
    )
    moved = asking.join(starts, ["flight_id", "departure"]).withColumn("place", F.col("start") + F.col("n"))
    moved = moved.withColumn("block", _block(F.col("place"))).alias("moved")
    # The files of the trips don't tell how many rows they become, so the smaller side isn't sent to all tasks.
    on = [F.col(f"moved.{c}") == F.col(f"open.{c}") for c in ("flight_id", "block")]
    found = moved.join(open_places.alias("open").hint("merge"), [*on, F.col("place").between(F.col("first"), F.col("last"))], "left")
    return found.select("ticket_id", "old_instance_id", "new_instance_id").unionByName(stuck).withColumn(
        "old_instance_id", F.col("old_instance_id").cast("int")
    )


SEAT_ASSIGNMENT_SQL = """
WITH trips AS (SELECT line_no, aircraft_id FROM flight_instances WHERE status IN ('Scheduled', 'Delayed')),
asking AS (
  SELECT t.line_no AS ticket_id, t.instance_id, i.aircraft_id, row_number() OVER (PARTITION BY t.instance_id ORDER BY t.line_no) AS n
  FROM tickets t JOIN trips i ON i.line_no = t.instance_id
  WHERE NOT EXISTS (SELECT 1 FROM boarding_passes b WHERE b.ticket_id = t.line_no)),
fitted AS (SELECT aircraft_id, seat_number, min(line_no) AS seat_id FROM seats WHERE seat_number IS NOT NULL GROUP BY ALL),
taken AS (SELECT DISTINCT t.instance_id, s.aircraft_id, s.seat_number
  FROM boarding_passes b JOIN tickets t ON t.line_no = b.ticket_id JOIN seats s ON s.line_no = b.seat_id),
free AS (
  SELECT i.line_no AS instance_id, f.seat_id, f.seat_number, row_number() OVER (PARTITION BY i.line_no ORDER BY f.seat_id) AS n
  FROM trips i JOIN fitted f USING (aircraft_id)
  WHERE NOT EXISTS (SELECT 1 FROM taken k WHERE k.instance_id = i.line_no AND k.aircraft_id = i.aircraft_id AND k.seat_number = f.seat_number))
SELECT a.ticket_id, a.instance_id, f.seat_id, f.seat_number
FROM asking a LEFT JOIN free f ON f.instance_id = a.instance_id AND f.n = a.n"""
