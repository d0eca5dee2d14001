"""Reporting queries over the airline feeds.

References join the parent's ``line_no`` (every parent feed has unique line
numbers, so a lookup never multiplies rows).  Times are read as instants the
way the loader converts them, fares are rounded half away from zero to cents,
and other values are used as given.  These are facts the airline schema
allows but does not check (double-booked seats, fares that do not add up,
overlapping trips), or plain summaries for downstream reporting.

Plan notes: the largest feed (tickets) is joined to dimension-sized feeds;
adaptive execution broadcasts a side once its measured size is small and
otherwise splits the hot trip's partition in sort-merge joins.  Aggregations
on skewed keys (the charter trip, frequent flyers) combine map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlock.functions import to_decimal, to_instant
from airlock.operators.intervals import overlapping_pairs
from airlock.plans import sqlparts as S
from airlock.plans.rules import AirlineFeeds
from airlock.session import fresh_dir


def _cents(c: str) -> F.Column:
    return F.round(F.col(c), 2)


def _trips(feeds: AirlineFeeds) -> DataFrame:
    """Trip lines with converted times: line_no, flight_id, aircraft_id, departure, arrival, status."""
    return feeds.raw("flight_instances").select(
        "line_no", "flight_id", "aircraft_id",
        to_instant(F.col("departure_time"))[0].alias("departure"),
        to_instant(F.col("arrival_time"))[0].alias("arrival"),
        "status",
    )


def _parent(df: DataFrame, prefix: str, *cols) -> DataFrame:
    """A parent feed keyed by ``<prefix>_line`` with the wanted columns."""
    return df.select(F.col("line_no").alias(f"{prefix}_line"), *cols)


def ticket_facts(spark: SparkSession, feed_dir: str, location: str | None = None) -> DataFrame:
    """One wide row per ticket line: booking, trip, route and both airports; written as a table."""
    feeds = AirlineFeeds(spark, feed_dir)
    airports = feeds.raw("airports")
    routes = (
        _parent(feeds.raw("flights"), "r", "flight_number", "dep_airport_id", "arr_airport_id")
        .join(_parent(airports, "d", F.col("iata_code").alias("dep_iata")), F.col("dep_airport_id") == F.col("d_line"), "left")
        .join(_parent(airports, "a", F.col("iata_code").alias("arr_iata")), F.col("arr_airport_id") == F.col("a_line"), "left")
        .select("r_line", "flight_number", "dep_iata", "arr_iata")
    )
    trips = (
        _trips(feeds).select(F.col("line_no").alias("t_line"), "flight_id", "departure", "status")
        .join(routes, F.col("flight_id") == F.col("r_line"), "left")
        .drop("r_line")
    )
    bookings = _parent(feeds.raw("bookings"), "b", "passenger_id", F.col("booking_date").alias("booked_at"))
    facts = (
        feeds.raw("tickets")
        .join(bookings, F.col("booking_id") == F.col("b_line"), "left")
        .join(trips, F.col("instance_id") == F.col("t_line"), "left")
        .select(
            "line_no", "booking_id", "passenger_id", "booked_at", "instance_id", "departure", "status",
            F.col("flight_id"), "flight_number", "dep_iata", "arr_iata",
            _cents("fare").cast("decimal(11,2)").alias("fare"),
        )
    )
    path = location or fresh_dir(spark, "ticket-facts")
    facts.write.mode("errorifexists").parquet(path)
    return spark.read.schema(facts.schema).parquet(path)


def flight_manifest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per trip, who boarded and in which seat: passes back through tickets and bookings to passengers."""
    feeds = AirlineFeeds(spark, feed_dir)
    passes = feeds.lines("boarding_passes")
    tickets = _parent(feeds.raw("tickets"), "tk", "instance_id", "booking_id").where(F.col("instance_id").isNotNull())
    seats = _parent(feeds.raw("seats"), "s", "seat_number")
    people = _parent(feeds.raw("passengers"), "p", "passport_num", "last_name", "first_name")
    bookings = _parent(feeds.raw("bookings"), "b", "passenger_id").join(
        people, F.col("passenger_id") == F.col("p_line"), "inner"
    )
    return (
        passes.join(tickets, F.col("ticket_id") == F.col("tk_line"), "inner")
        .join(seats, F.col("seat_id") == F.col("s_line"), "left")
        .join(bookings, F.col("booking_id") == F.col("b_line"), "left")
        .select(
            "instance_id", F.col("line_no").alias("pass_line"), "ticket_id", "seat_number",
            "passport_num", "last_name", "first_name",
        )
    )


def crew_roster(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per employee: trips assigned, first and last departure, total scheduled hours."""
    feeds = AirlineFeeds(spark, feed_dir)
    trips = _trips(feeds).select(F.col("line_no").alias("t_line"), "departure", "arrival")
    pairs = (
        feeds.raw("flight_crew").where(F.col("employee_id").isNotNull())
        .select("employee_id", "instance_id").dropDuplicates()
        .join(trips, F.col("instance_id") == F.col("t_line"), "inner")
    )
    valid = F.col("departure").isNotNull() & F.col("arrival").isNotNull() & (F.col("arrival") > F.col("departure"))
    hours = (F.unix_micros("arrival") - F.unix_micros("departure")) / F.lit(3_600_000_000.0)
    return pairs.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min(F.when(valid, F.col("departure"))).alias("first_departure"),
        F.max(F.when(valid, F.col("departure"))).alias("last_departure"),
        F.coalesce(F.sum(F.when(valid, hours)), F.lit(0.0)).alias("hours"),
    )


def _ticket_routes(feeds: AirlineFeeds) -> DataFrame:
    """Tickets with their trip's route, found through both references."""
    trips = _parent(feeds.raw("flight_instances"), "t", "flight_id").where(F.col("flight_id").isNotNull())
    routes = _parent(feeds.raw("flights"), "r", "flight_number")
    return (
        feeds.raw("tickets")
        .join(trips, F.col("instance_id") == F.col("t_line"), "inner")
        .join(routes, F.col("flight_id") == F.col("r_line"), "inner")
    )


def route_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per route: ticket lines sold over all its trips and their fares in cents.

    Tickets are summed per trip before any join (a trip holding a tenth of all
    tickets becomes one partial row per task), trip totals are summed per
    route, and the route's number is looked up last, once per route.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    per_trip = (
        feeds.raw("tickets").where(F.col("instance_id").isNotNull())
        .groupBy("instance_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(_cents("fare")).alias("_fares"))
    )
    trips = _parent(feeds.raw("flight_instances"), "t", "flight_id").where(F.col("flight_id").isNotNull())
    routes = _parent(feeds.raw("flights"), "r", "flight_number")
    per_route = (
        per_trip.join(trips, F.col("instance_id") == F.col("t_line"), "inner")
        .groupBy("flight_id")
        .agg(F.sum("_n").alias("tickets"), F.sum("_fares").alias("_fares"))
    )
    return per_route.join(routes, F.col("flight_id") == F.col("r_line"), "inner").select(
        "flight_id", "flight_number", "tickets",
        F.coalesce(F.col("_fares"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )


def instance_load_factor(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per trip: tickets sold, distinct tickets boarded, model capacity and boarded / capacity."""
    feeds = AirlineFeeds(spark, feed_dir)
    tickets = feeds.raw("tickets")
    sold = tickets.where(F.col("instance_id").isNotNull()).groupBy("instance_id").agg(F.count(F.lit(1)).alias("sold"))
    boarded = (
        feeds.lines("boarding_passes").select("ticket_id").where(F.col("ticket_id").isNotNull()).distinct()
        .join(_parent(tickets, "tk", "instance_id"), F.col("ticket_id") == F.col("tk_line"), "inner")
        .where(F.col("instance_id").isNotNull())
        .groupBy("instance_id").agg(F.count(F.lit(1)).alias("boarded"))
    )
    capacity = _parent(feeds.raw("aircrafts"), "ac", "model_id").join(
        _parent(feeds.raw("aircraft_models"), "m", "capacity"), F.col("model_id") == F.col("m_line"), "inner"
    )
    return (
        feeds.raw("flight_instances").select(F.col("line_no").alias("instance_id"), "aircraft_id")
        .join(sold, "instance_id", "left")
        .join(boarded, "instance_id", "left")
        .join(capacity, F.col("aircraft_id") == F.col("ac_line"), "left")
        .select(
            "instance_id",
            F.coalesce("sold", F.lit(0)).alias("sold"),
            F.coalesce("boarded", F.lit(0)).alias("boarded"),
            "capacity",
            F.when(F.col("capacity") > 0, F.coalesce("boarded", F.lit(0)) / F.col("capacity")).alias("load_factor"),
        )
    )


def daily_departures_by_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips per UTC departure day and status as written."""
    trips = _trips(AirlineFeeds(spark, feed_dir)).where(F.col("departure").isNotNull())
    # Counted from the epoch, so the session's time zone has no say.
    day = F.date_add(F.to_date(F.lit("1970-01-01")), F.floor(F.unix_seconds("departure") / 86400).cast("int"))
    return trips.groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("trips"))


def route_punctuality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per route: trips with a final status as written, how many ended Delayed or Cancelled, and the share.

    Final statuses are Arrived, Departed, Delayed and Cancelled, spelled
    exactly (other spellings break the status rule and are not counted).
    Trips are counted per route before the route's number is looked up.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    final = ("Arrived", "Departed", "Delayed", "Cancelled")
    per_route = (
        feeds.raw("flight_instances")
        .where(F.col("flight_id").isNotNull() & F.col("status").isin(*final))
        .groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("final_trips"),
            F.count(F.when(F.col("status") == "Delayed", 1)).alias("delayed"),
            F.count(F.when(F.col("status") == "Cancelled", 1)).alias("cancelled"),
        )
    )
    routes = _parent(feeds.raw("flights"), "r", "flight_number")
    return per_route.join(routes, F.col("flight_id") == F.col("r_line"), "inner").select(
        "flight_id", "flight_number", "final_trips", "delayed", "cancelled",
        ((F.col("delayed") + F.col("cancelled")) / F.col("final_trips")).alias("disrupted_share"),
    )


def passenger_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per passenger line: bookings, their tickets, booked amount, first and last booking."""
    feeds = AirlineFeeds(spark, feed_dir)
    per_booking = feeds.raw("tickets").where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("_tickets")
    )
    bookings = (
        feeds.raw("bookings").where(F.col("passenger_id").isNotNull())
        .select("line_no", "passenger_id", "booking_date", to_decimal(F.col("amount"), 10, 2)[0].alias("amount"))
        .join(per_booking, F.col("line_no") == F.col("booking_id"), "left")
    )
    per_passenger = bookings.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum("_tickets"), F.lit(0)).alias("tickets"),
        F.sum("amount").alias("amount"),
        F.min("booking_date").alias("first_booking"),
        F.max("booking_date").alias("last_booking"),
    )
    return (
        feeds.raw("passengers").select(F.col("line_no").alias("passenger_id"))
        .join(per_passenger, "passenger_id", "left")
        .select(
            "passenger_id",
            F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
            F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
            F.coalesce("amount", F.lit(0)).cast("decimal(20,2)").alias("amount"),
            "first_booking", "last_booking",
        )
    )


def _passenger_routes(feeds: AirlineFeeds) -> DataFrame:
    """Distinct (flight_id, passenger_id) links: a ticket's booking passenger and its trip's route."""
    bookings = _parent(feeds.raw("bookings"), "b", "passenger_id").where(F.col("passenger_id").isNotNull())
    trips = _parent(feeds.raw("flight_instances"), "t", "flight_id").where(F.col("flight_id").isNotNull())
    return (
        feeds.raw("tickets")
        .join(bookings, F.col("booking_id") == F.col("b_line"), "inner")
        .join(trips, F.col("instance_id") == F.col("t_line"), "inner")
        .select("flight_id", "passenger_id")
    )


def top_routes_by_passengers(spark: SparkSession, feed_dir: str, top: int = 10) -> DataFrame:
    """The ten routes carrying the most distinct passengers."""
    feeds = AirlineFeeds(spark, feed_dir)
    counts = (
        _passenger_routes(feeds).distinct().groupBy("flight_id").agg(F.count(F.lit(1)).alias("passengers"))
    )
    best = counts.orderBy(F.col("passengers").desc(), F.col("flight_id").asc()).limit(top)
    # Only the winners' route lines are looked up: the route feed grows with the
    # data, the winners are ``top`` rows, so they are the side broadcast.
    routes = _parent(feeds.raw("flights"), "r", "flight_number").join(
        F.broadcast(best.select("flight_id")), F.col("r_line") == F.col("flight_id"), "left_semi"
    )
    w = Window.orderBy(F.col("passengers").desc(), F.col("flight_id").asc())
    return (
        best.join(F.broadcast(routes), F.col("flight_id") == F.col("r_line"), "left")
        .select(F.row_number().over(w).cast("int").alias("rank"), "flight_id", "flight_number", "passengers")
    )


def no_show_tickets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For departed or arrived trips: tickets sold and tickets no boarding line names."""
    feeds = AirlineFeeds(spark, feed_dir)
    boarded = feeds.lines("boarding_passes").where(F.col("ticket_id").isNotNull()).select(
        F.col("ticket_id").cast("bigint").alias("line_no")).distinct()
    tickets = feeds.raw("tickets").where(F.col("instance_id").isNotNull()).join(
        boarded.withColumn("_boarded", F.lit(True)), "line_no", "left"
    )
    per_trip = tickets.groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count(F.when(F.col("_boarded").isNull(), 1)).alias("no_shows")
    )
    trips = feeds.raw("flight_instances").where(F.col("status").isin("Departed", "Arrived")).select(
        F.col("line_no").alias("instance_id"), "status"
    )
    return trips.join(per_trip, "instance_id", "inner").select("instance_id", "status", "tickets", "no_shows")


def _passes_with_trip(feeds: AirlineFeeds) -> DataFrame:
    tickets = _parent(feeds.raw("tickets"), "tk", "instance_id")
    return feeds.lines("boarding_passes").join(tickets, F.col("ticket_id") == F.col("tk_line"), "inner")


def seat_double_booking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Seats given to more than one ticket on the same trip."""
    passes = _passes_with_trip(AirlineFeeds(spark, feed_dir)).where(
        F.col("seat_id").isNotNull() & F.col("instance_id").isNotNull()
    )
    return (
        passes.select("instance_id", "seat_id", "ticket_id").distinct()
        .groupBy("instance_id", "seat_id")
        .agg(F.count(F.lit(1)).alias("tickets"), F.min("ticket_id").alias("first_ticket"))
        .where(F.col("tickets") >= 2)
    )


def seat_aircraft_mismatch(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Boarding passes whose seat is on another airframe than the one flying the trip."""
    feeds = AirlineFeeds(spark, feed_dir)
    trips = _parent(feeds.raw("flight_instances"), "t", F.col("aircraft_id").alias("trip_aircraft"))
    seats = _parent(feeds.raw("seats"), "s", F.col("aircraft_id").alias("seat_aircraft"))
    return (
        _passes_with_trip(feeds)
        .join(trips, F.col("instance_id") == F.col("t_line"), "inner")
        .join(seats, F.col("seat_id") == F.col("s_line"), "inner")
        .where(F.col("trip_aircraft") != F.col("seat_aircraft"))
        .select("line_no", "ticket_id", "seat_id", "trip_aircraft", "seat_aircraft")
    )


def booking_fare_mismatch(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bookings whose converted amount differs from the total of their tickets' fares."""
    feeds = AirlineFeeds(spark, feed_dir)
    fares = feeds.raw("tickets").where(F.col("fare").isNotNull() & F.col("booking_id").isNotNull()).groupBy(
        "booking_id"
    ).agg(F.sum(_cents("fare")).alias("_total"), F.count(F.lit(1)).alias("_n"))
    bookings = feeds.raw("bookings").select("line_no", to_decimal(F.col("amount"), 10, 2)[0].alias("amount")).where(
        F.col("amount").isNotNull()
    )
    return (
        bookings.join(fares, F.col("line_no") == F.col("booking_id"), "left")
        .select(
            "line_no", "amount",
            F.coalesce("_total", F.lit(0)).cast("decimal(20,2)").alias("fares_total"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("tickets"),
        )
        .where(F.col("amount") != F.col("fares_total"))
    )


def booking_after_departure(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Tickets booked after their trip had departed."""
    feeds = AirlineFeeds(spark, feed_dir)
    bookings = _parent(feeds.raw("bookings"), "b", "booking_date")
    trips = _trips(feeds).select(F.col("line_no").alias("t_line"), "departure")
    return (
        feeds.raw("tickets")
        .join(bookings, F.col("booking_id") == F.col("b_line"), "inner")
        .join(trips, F.col("instance_id") == F.col("t_line"), "inner")
        .where(F.col("booking_date") > F.col("departure"))
        .select("line_no", "booking_id", "instance_id", "booking_date", "departure")
    )


def _capacity(feeds: AirlineFeeds) -> DataFrame:
    """Airframe line -> capacity of its model."""
    return (
        _parent(feeds.raw("aircrafts"), "ac", "model_id")
        .join(_parent(feeds.raw("aircraft_models"), "m", "capacity"), F.col("model_id") == F.col("m_line"), "inner")
        .where(F.col("capacity").isNotNull())
        .select("ac_line", "capacity")
    )


def overbooked_instances(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips sold beyond the seat capacity of their airframe's model."""
    feeds = AirlineFeeds(spark, feed_dir)
    sold = feeds.raw("tickets").where(F.col("instance_id").isNotNull()).groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("tickets")
    )
    trips = feeds.raw("flight_instances").select(F.col("line_no").alias("instance_id"), "aircraft_id")
    return (
        trips.join(sold, "instance_id", "inner")
        .join(_capacity(feeds), F.col("aircraft_id") == F.col("ac_line"), "inner")
        .where(F.col("tickets") > F.col("capacity"))
        .select("instance_id", "tickets", "capacity")
    )


def seats_over_capacity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Airframes fitted with more distinct seats than their model's capacity."""
    feeds = AirlineFeeds(spark, feed_dir)
    fitted = (
        feeds.raw("seats").where(F.col("aircraft_id").isNotNull() & F.col("seat_number").isNotNull())
        .select("aircraft_id", "seat_number").distinct()
        .groupBy("aircraft_id").agg(F.count(F.lit(1)).alias("seats"))
    )
    return (
        fitted.join(_capacity(feeds), F.col("aircraft_id") == F.col("ac_line"), "inner")
        .where(F.col("seats") > F.col("capacity"))
        .select(F.col("aircraft_id").cast("bigint").alias("aircraft_id"), "seats", "capacity")
    )


def aircraft_schedule_overlap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pairs of trips flown by one airframe whose time intervals overlap."""
    trips = _trips(AirlineFeeds(spark, feed_dir))
    pairs = overlapping_pairs(trips, "aircraft_id", "line_no", "departure", "arrival")
    return pairs.select(
        F.col("line_no_a").alias("instance_a"), F.col("line_no_b").alias("instance_b"), "aircraft_id"
    )


def crew_schedule_overlap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Employees assigned to two trips whose time intervals overlap."""
    feeds = AirlineFeeds(spark, feed_dir)
    trips = _trips(feeds).select(F.col("line_no").alias("t_line"), "departure", "arrival")
    duties = (
        feeds.raw("flight_crew").where(F.col("employee_id").isNotNull() & F.col("instance_id").isNotNull())
        .select("employee_id", "instance_id").dropDuplicates()
        .join(trips, F.col("instance_id") == F.col("t_line"), "inner")
    )
    pairs = overlapping_pairs(duties, "employee_id", "instance_id", "departure", "arrival")
    return pairs.select("employee_id", "instance_id_a", "instance_id_b").withColumnsRenamed(
        {"instance_id_a": "instance_a", "instance_id_b": "instance_b"}
    )


def crew_rest_gaps(spark: SparkSession, feed_dir: str, min_rest_hours: int = 10) -> DataFrame:
    """Duty pairs of one employee where the next trip departs less than ``min_rest_hours`` after an arrival.

    A pair (a, b) is reported when b departs at or after a arrives and before
    a's arrival plus the minimum rest.  Each rest window is cut into the
    fixed-width time buckets it touches (width = the rest, so at most two),
    each departure falls in exactly one bucket, and duties meet only inside
    (employee, bucket): no employee's duties are ever paired all with all.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    trips = _trips(feeds).where(F.col("arrival") > F.col("departure")).select(
        F.col("line_no").alias("t_line"), "departure", "arrival"
    )
    duties = (
        feeds.raw("flight_crew").where(F.col("employee_id").isNotNull() & F.col("instance_id").isNotNull())
        .select("employee_id", "instance_id").dropDuplicates()
        .join(trips, F.col("instance_id") == F.col("t_line"), "inner")
        .drop("t_line")
    )
    width = F.lit(min_rest_hours * 3_600_000_000)
    arrival_us, departure_us = F.unix_micros(F.col("arrival")), F.unix_micros(F.col("departure"))
    rests = duties.select(
        "employee_id", F.col("instance_id").alias("instance_a"), F.col("arrival").alias("_rest_from"),
        F.explode(F.sequence(F.floor(arrival_us / width), F.floor((arrival_us + width - 1) / width))).alias("_bucket"),
    )
    starts = duties.select(
        "employee_id", F.col("instance_id").alias("instance_b"), F.col("departure").alias("_next_departure"),
        F.floor(departure_us / width).alias("_bucket"),
    )
    gap = F.unix_micros(F.col("_next_departure")) - F.unix_micros(F.col("_rest_from"))
    return (
        rests.join(starts, ["employee_id", "_bucket"])
        .where((F.col("instance_a") != F.col("instance_b")) & (gap >= 0) & (gap < width))
        .select("employee_id", "instance_a", "instance_b", (gap / 3.6e9).alias("rest_hours"))
    )


# ------------------------------------------------------------- reference SQL
# DuckDB statements over the feeds registered as views under their names;
# tests compare each query above with its statement.

_DEP = S.as_instant("fi.departure_time")
_ARR = S.as_instant("fi.arrival_time")

TICKET_FACTS_SQL = f"""
SELECT t.line_no, t.booking_id, b.passenger_id, b.booking_date AS booked_at, t.instance_id,
       {_DEP} AS departure, fi.status, fi.flight_id, f.flight_number,
       d.iata_code AS dep_iata, a.iata_code AS arr_iata, CAST(round(t.fare, 2) AS DECIMAL(11,2)) AS fare
FROM tickets t
LEFT JOIN bookings b ON b.line_no = t.booking_id
LEFT JOIN flight_instances fi ON fi.line_no = t.instance_id
LEFT JOIN flights f ON f.line_no = fi.flight_id
LEFT JOIN airports d ON d.line_no = f.dep_airport_id
LEFT JOIN airports a ON a.line_no = f.arr_airport_id"""

FLIGHT_MANIFEST_SQL = """
SELECT t.instance_id, bp.line_no AS pass_line, bp.ticket_id, s.seat_number,
       p.passport_num, p.last_name, p.first_name
FROM (SELECT DISTINCT * FROM boarding_passes) bp
JOIN tickets t ON t.line_no = bp.ticket_id AND t.instance_id IS NOT NULL
LEFT JOIN seats s ON s.line_no = bp.seat_id
LEFT JOIN (bookings b JOIN passengers p ON p.line_no = b.passenger_id) ON b.line_no = t.booking_id"""

CREW_ROSTER_SQL = f"""
WITH trips AS (SELECT line_no, {_DEP} AS dep, {_ARR} AS arr FROM flight_instances fi),
pairs AS (SELECT DISTINCT c.employee_id, c.instance_id FROM flight_crew c WHERE c.employee_id IS NOT NULL)
SELECT p.employee_id, count(*) AS trips,
       min(CASE WHEN arr > dep THEN dep END) AS first_departure,
       max(CASE WHEN arr > dep THEN dep END) AS last_departure,
       coalesce(sum(CASE WHEN arr > dep THEN epoch_us(arr) - epoch_us(dep) END) / 3600000000.0, 0.0) AS hours
FROM pairs p JOIN trips t ON t.line_no = p.instance_id GROUP BY p.employee_id"""

ROUTE_REVENUE_SQL = """
SELECT fi.flight_id, f.flight_number, count(*) AS tickets,
       CAST(coalesce(sum(round(t.fare, 2)), 0) AS DECIMAL(22,2)) AS revenue
FROM tickets t JOIN flight_instances fi ON fi.line_no = t.instance_id
JOIN flights f ON f.line_no = fi.flight_id
GROUP BY fi.flight_id, f.flight_number"""

INSTANCE_LOAD_FACTOR_SQL = """
WITH sold AS (SELECT instance_id, count(*) AS n FROM tickets GROUP BY instance_id),
boarded AS (SELECT t.instance_id, count(DISTINCT bp.ticket_id) AS n FROM boarding_passes bp
            JOIN tickets t ON t.line_no = bp.ticket_id GROUP BY t.instance_id),
cap AS (SELECT ac.line_no, m.capacity FROM aircrafts ac JOIN aircraft_models m ON m.line_no = ac.model_id)
SELECT fi.line_no AS instance_id, coalesce(sold.n, 0) AS sold, coalesce(boarded.n, 0) AS boarded,
       cap.capacity,
       CASE WHEN cap.capacity > 0 THEN coalesce(boarded.n, 0) / cap.capacity END AS load_factor
FROM flight_instances fi LEFT JOIN sold ON sold.instance_id = fi.line_no
LEFT JOIN boarded ON boarded.instance_id = fi.line_no
LEFT JOIN cap ON cap.line_no = fi.aircraft_id"""

DAILY_DEPARTURES_BY_STATUS_SQL = f"""
SELECT CAST({_DEP} AS DATE) AS day, status, count(*) AS trips FROM flight_instances fi
WHERE {_DEP} IS NOT NULL GROUP BY 1, 2"""

PASSENGER_HISTORY_SQL = f"""
WITH tk AS (SELECT booking_id, count(*) AS n FROM tickets GROUP BY booking_id),
bk AS (SELECT b.passenger_id, count(*) AS bookings, coalesce(sum(tk.n), 0) AS tickets,
              sum({S.as_money('b.amount')}) AS amount, min(b.booking_date) AS first_booking,
              max(b.booking_date) AS last_booking
       FROM bookings b LEFT JOIN tk ON tk.booking_id = b.line_no GROUP BY b.passenger_id)
SELECT p.line_no AS passenger_id, coalesce(bk.bookings, 0) AS bookings, CAST(coalesce(bk.tickets, 0) AS BIGINT) AS tickets,
       CAST(coalesce(bk.amount, 0) AS DECIMAL(20,2)) AS amount, bk.first_booking, bk.last_booking
FROM passengers p LEFT JOIN bk ON bk.passenger_id = p.line_no"""

_LINKS = """SELECT DISTINCT fi.flight_id, b.passenger_id FROM tickets t
  JOIN bookings b ON b.line_no = t.booking_id JOIN flight_instances fi ON fi.line_no = t.instance_id
  WHERE b.passenger_id IS NOT NULL AND fi.flight_id IS NOT NULL"""

TOP_ROUTES_BY_PASSENGERS_SQL = f"""
WITH c AS (SELECT flight_id, count(*) AS passengers FROM ({_LINKS}) GROUP BY flight_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY passengers DESC, flight_id) AS INTEGER) AS rank, flight_id, passengers FROM c)
SELECT r.rank, r.flight_id, f.flight_number, r.passengers FROM r LEFT JOIN flights f ON f.line_no = r.flight_id
WHERE r.rank <= 10"""

NO_SHOW_TICKETS_SQL = """
SELECT fi.line_no AS instance_id, fi.status, count(*) AS tickets,
       count(*) FILTER (WHERE t.line_no NOT IN (SELECT ticket_id FROM boarding_passes WHERE ticket_id IS NOT NULL)) AS no_shows
FROM flight_instances fi JOIN tickets t ON t.instance_id = fi.line_no
WHERE fi.status IN ('Departed', 'Arrived') GROUP BY fi.line_no, fi.status"""

SEAT_DOUBLE_BOOKING_SQL = """
SELECT t.instance_id, bp.seat_id, count(DISTINCT bp.ticket_id) AS tickets, min(bp.ticket_id) AS first_ticket
FROM boarding_passes bp JOIN tickets t ON t.line_no = bp.ticket_id
WHERE bp.seat_id IS NOT NULL AND t.instance_id IS NOT NULL
GROUP BY t.instance_id, bp.seat_id HAVING count(DISTINCT bp.ticket_id) >= 2"""

SEAT_AIRCRAFT_MISMATCH_SQL = """
SELECT DISTINCT bp.line_no, bp.ticket_id, bp.seat_id, fi.aircraft_id AS trip_aircraft, s.aircraft_id AS seat_aircraft
FROM boarding_passes bp JOIN tickets t ON t.line_no = bp.ticket_id
JOIN flight_instances fi ON fi.line_no = t.instance_id JOIN seats s ON s.line_no = bp.seat_id
WHERE fi.aircraft_id <> s.aircraft_id"""

BOOKING_FARE_MISMATCH_SQL = f"""
WITH f AS (SELECT booking_id, sum(round(fare, 2)) AS total, count(*) AS n FROM tickets
           WHERE fare IS NOT NULL GROUP BY booking_id),
b AS (SELECT line_no, {S.as_money('amount')} AS amount FROM bookings)
SELECT b.line_no, b.amount, CAST(coalesce(f.total, 0) AS DECIMAL(20,2)) AS fares_total, coalesce(f.n, 0) AS tickets
FROM b LEFT JOIN f ON f.booking_id = b.line_no
WHERE b.amount IS NOT NULL AND b.amount <> coalesce(f.total, 0)"""

BOOKING_AFTER_DEPARTURE_SQL = f"""
SELECT t.line_no, t.booking_id, t.instance_id, b.booking_date, {_DEP} AS departure
FROM tickets t JOIN bookings b ON b.line_no = t.booking_id JOIN flight_instances fi ON fi.line_no = t.instance_id
WHERE b.booking_date > {_DEP}"""

_CAPACITY = """SELECT ac.line_no, m.capacity FROM aircrafts ac JOIN aircraft_models m ON m.line_no = ac.model_id
  WHERE m.capacity IS NOT NULL"""

OVERBOOKED_INSTANCES_SQL = f"""
WITH sold AS (SELECT instance_id, count(*) AS tickets FROM tickets WHERE instance_id IS NOT NULL GROUP BY 1)
SELECT fi.line_no AS instance_id, sold.tickets, cap.capacity
FROM flight_instances fi JOIN sold ON sold.instance_id = fi.line_no JOIN ({_CAPACITY}) cap ON cap.line_no = fi.aircraft_id
WHERE sold.tickets > cap.capacity"""

SEATS_OVER_CAPACITY_SQL = f"""
WITH fitted AS (SELECT aircraft_id, count(DISTINCT seat_number) AS seats FROM seats
                WHERE aircraft_id IS NOT NULL AND seat_number IS NOT NULL GROUP BY 1)
SELECT CAST(fitted.aircraft_id AS BIGINT) AS aircraft_id, fitted.seats, cap.capacity
FROM fitted JOIN ({_CAPACITY}) cap ON cap.line_no = fitted.aircraft_id WHERE fitted.seats > cap.capacity"""

AIRCRAFT_SCHEDULE_OVERLAP_SQL = f"""
WITH trips AS (SELECT line_no, aircraft_id, {_DEP} AS dep, {_ARR} AS arr FROM flight_instances fi)
SELECT a.line_no AS instance_a, b.line_no AS instance_b, a.aircraft_id
FROM trips a JOIN trips b ON a.aircraft_id = b.aircraft_id AND a.line_no < b.line_no
WHERE a.arr > a.dep AND b.arr > b.dep AND a.dep < b.arr AND b.dep < a.arr"""

CREW_SCHEDULE_OVERLAP_SQL = f"""
WITH trips AS (SELECT line_no, {_DEP} AS dep, {_ARR} AS arr FROM flight_instances fi),
duty AS (SELECT DISTINCT c.employee_id, c.instance_id, t.dep, t.arr FROM flight_crew c
         JOIN trips t ON t.line_no = c.instance_id WHERE c.employee_id IS NOT NULL AND t.arr > t.dep)
SELECT a.employee_id, a.instance_id AS instance_a, b.instance_id AS instance_b
FROM duty a JOIN duty b ON a.employee_id = b.employee_id AND a.instance_id < b.instance_id
WHERE a.dep < b.arr AND b.dep < a.arr"""

ROUTE_PUNCTUALITY_SQL = """
SELECT fi.flight_id, f.flight_number, count(*) AS final_trips,
       count(*) FILTER (WHERE fi.status = 'Delayed') AS delayed,
       count(*) FILTER (WHERE fi.status = 'Cancelled') AS cancelled,
       (count(*) FILTER (WHERE fi.status IN ('Delayed', 'Cancelled')))::DOUBLE / count(*) AS disrupted_share
FROM flight_instances fi JOIN flights f ON f.line_no = fi.flight_id
WHERE fi.status IN ('Arrived', 'Departed', 'Delayed', 'Cancelled')
GROUP BY fi.flight_id, f.flight_number"""

CREW_REST_GAPS_SQL = f"""
WITH trips AS (SELECT line_no, {_DEP} AS dep, {_ARR} AS arr FROM flight_instances fi),
duty AS (SELECT DISTINCT c.employee_id, c.instance_id, t.dep, t.arr FROM flight_crew c
         JOIN trips t ON t.line_no = c.instance_id WHERE c.employee_id IS NOT NULL AND t.arr > t.dep)
SELECT a.employee_id, a.instance_id AS instance_a, b.instance_id AS instance_b,
       (epoch(b.dep) - epoch(a.arr)) / 3600.0 AS rest_hours
FROM duty a JOIN duty b ON a.employee_id = b.employee_id AND a.instance_id <> b.instance_id
WHERE b.dep >= a.arr AND b.dep < a.arr + INTERVAL 10 HOUR"""
