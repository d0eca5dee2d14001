"""The 15-table airline database: routes, fleet, crew, bookings and boarding.

``AIRLINE`` holds the target tables with their keys, checks, references and
conflict clauses.  ``FEEDS`` declares the raw insert feeds a loader receives
for twelve of them: every feed starts with ``line_no``, its input order, and
carries the target columns before typing (some as text).  ``KEYED_FEEDS`` are
the country, city and role lists, which supply their own keys; jobs over the
twelve other feeds don't test references into them.
"""

from __future__ import annotations

from pyspark.sql import types as T

from airlock.spec import ANY_KEY, NOW, Check, Column, ForeignKey, Model, Table

# Departures must be strictly after this instant (2026-01-01 00:00:00 UTC).
DEPARTURE_CUTOFF_EPOCH = 1767225600
SEAT_CLASSES = ("Economy", "Business")
STATUSES = ("Scheduled", "Departed", "Arrived", "Cancelled", "Delayed")


def _in(col: str, values) -> str:
    return f"{col} IN (" + ", ".join(f"'{v}'" for v in values) + ")"


def _varchar(name, n):
    return Column(name, "varchar", length=n)


AIRLINE = Model(
    name="airline",
    tables=(
        Table(
            "country",
            (Column("country_id", "serial"), _varchar("country_name", 60)),
            primary_key=("country_id",),
            unique=(("country_name",),),
            on_conflict=("country_name",),
        ),
        Table(
            "city",
            (Column("city_id", "serial"), _varchar("city_name", 60), Column("country_id", "int")),
            primary_key=("city_id",),
            foreign_keys=(ForeignKey("country_id", "country"),),
            on_conflict=ANY_KEY,
        ),
        Table(
            "airports",
            (
                Column("airport_id", "serial"),
                Column("iata_code", "char", length=3),
                _varchar("airport_name", 100),
                Column("city_id", "int"),
            ),
            primary_key=("airport_id",),
            unique=(("iata_code",),),
            foreign_keys=(ForeignKey("city_id", "city"),),
            on_conflict=("iata_code",),
        ),
        Table(
            "flights",
            (
                Column("flight_id", "serial"),
                _varchar("flight_number", 20),
                Column("dep_airport_id", "int"),
                Column("arr_airport_id", "int"),
            ),
            primary_key=("flight_id",),
            unique=(("flight_number",),),
            checks=(Check("airports_differ", "dep_airport_id <> arr_airport_id"),),
            foreign_keys=(ForeignKey("dep_airport_id", "airports"), ForeignKey("arr_airport_id", "airports")),
            on_conflict=("flight_number",),
        ),
        Table(
            "aircraft_models",
            (
                Column("model_id", "serial"),
                _varchar("manufacturer", 50),
                _varchar("model_name", 50),
                Column("capacity", "int"),
            ),
            primary_key=("model_id",),
            checks=(Check("capacity_positive", "capacity > 0"),),
            on_conflict=ANY_KEY,
        ),
        Table(
            "aircrafts",
            (Column("aircraft_id", "identity"), Column("model_id", "int"), _varchar("tail_number", 15)),
            primary_key=("aircraft_id",),
            unique=(("tail_number",),),
            foreign_keys=(ForeignKey("model_id", "aircraft_models"),),
            on_conflict=("tail_number",),
        ),
        Table(
            "seats",
            (
                Column("seat_id", "identity"),
                Column("aircraft_id", "int"),
                _varchar("seat_number", 10),
                _varchar("seat_class", 20),
            ),
            primary_key=("seat_id",),
            unique=(("aircraft_id", "seat_number"),),
            checks=(Check("seat_class_allowed", _in("seat_class", SEAT_CLASSES)),),
            foreign_keys=(ForeignKey("aircraft_id", "aircrafts"),),
            on_conflict=("aircraft_id", "seat_number"),
        ),
        Table(
            "roles",
            (Column("role_id", "serial"), _varchar("role_name", 30)),
            primary_key=("role_id",),
            unique=(("role_name",),),
            on_conflict=("role_name",),
        ),
        Table(
            "employees",
            (
                Column("employee_id", "serial"),
                _varchar("first_name", 50),
                _varchar("last_name", 50),
                Column("role_id", "int"),
                Column("employee_number", "int"),
                _varchar("email", 100),
                Column("iin", "bigint"),
            ),
            primary_key=("employee_id",),
            unique=(("employee_number",), ("email",), ("iin",)),
            foreign_keys=(ForeignKey("role_id", "roles"),),
            on_conflict=("email",),
        ),
        Table(
            "flight_instances",
            (
                Column("instance_id", "serial"),
                Column("flight_id", "int"),
                Column("aircraft_id", "int"),
                Column("departure_time", "timestamp"),
                Column("arrival_time", "timestamp"),
                Column("status", "varchar", length=20, default="Scheduled"),
            ),
            primary_key=("instance_id",),
            checks=(
                Check("departure_after_cutoff", f"departure_time > timestamp_seconds({DEPARTURE_CUTOFF_EPOCH})"),
                Check("arrival_after_departure", "arrival_time > departure_time"),
                Check("status_allowed", _in("status", STATUSES)),
            ),
            foreign_keys=(ForeignKey("flight_id", "flights"), ForeignKey("aircraft_id", "aircrafts")),
            on_conflict=ANY_KEY,
        ),
        Table(
            "flight_crew",
            (Column("instance_id", "int"), Column("employee_id", "int"), _varchar("assignment_role", 30)),
            primary_key=("instance_id", "employee_id"),
            foreign_keys=(ForeignKey("instance_id", "flight_instances"), ForeignKey("employee_id", "employees")),
            on_conflict=ANY_KEY,
        ),
        Table(
            "passengers",
            (
                Column("passenger_id", "identity"),
                _varchar("first_name", 50),
                _varchar("last_name", 50),
                _varchar("passport_num", 20),
                _varchar("email", 100),
            ),
            primary_key=("passenger_id",),
            unique=(("passport_num",), ("email",)),
            on_conflict=("passport_num",),
        ),
        Table(
            "bookings",
            (
                Column("booking_id", "serial"),
                Column("passenger_id", "int"),
                Column("booking_date", "timestamp", default=NOW),
                Column("amount", "decimal", precision=10, scale=2),
            ),
            primary_key=("booking_id",),
            checks=(Check("amount_not_negative", "amount >= 0"),),
            foreign_keys=(ForeignKey("passenger_id", "passengers"),),
            on_conflict=ANY_KEY,
        ),
        Table(
            "tickets",
            (
                Column("ticket_id", "serial"),
                Column("booking_id", "int"),
                Column("instance_id", "int"),
                Column("fare", "decimal", precision=10, scale=2),
            ),
            primary_key=("ticket_id",),
            checks=(Check("fare_not_negative", "fare >= 0"),),
            foreign_keys=(ForeignKey("booking_id", "bookings"), ForeignKey("instance_id", "flight_instances")),
            on_conflict=ANY_KEY,
        ),
        Table(
            "boarding_passes",
            (Column("pass_id", "serial"), Column("ticket_id", "int"), Column("seat_id", "int")),
            primary_key=("pass_id",),
            unique=(("ticket_id",),),
            foreign_keys=(ForeignKey("ticket_id", "tickets"), ForeignKey("seat_id", "seats")),
            on_conflict=("ticket_id",),
        ),
    ),
)


def _feed(*fields) -> T.StructType:
    types = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
             "timestamp": T.TimestampType(), "decimal(12,3)": T.DecimalType(12, 3)}
    return T.StructType([T.StructField(n, types[t], True) for n, t in (f.split(":") for f in fields)])


# Raw feed schemas, read as declared (never inferred).
FEEDS: dict[str, T.StructType] = {
    "aircraft_models": _feed("line_no:bigint", "manufacturer:string", "model_name:string", "capacity:int"),
    "airports": _feed("line_no:bigint", "iata_code:string", "airport_name:string", "city_id:int"),
    "aircrafts": _feed("line_no:bigint", "model_id:int", "tail_number:string"),
    "seats": _feed("line_no:bigint", "aircraft_id:int", "seat_number:string", "seat_class:string"),
    "flights": _feed("line_no:bigint", "flight_number:string", "dep_airport_id:int", "arr_airport_id:int"),
    "employees": _feed(
        "line_no:bigint", "first_name:string", "last_name:string", "role_id:int",
        "employee_number:string", "email:string", "iin:bigint",
    ),
    "flight_instances": _feed(
        "line_no:bigint", "flight_id:int", "aircraft_id:int", "departure_time:string",
        "arrival_time:string", "status:string",
    ),
    "flight_crew": _feed("line_no:bigint", "instance_id:int", "employee_id:int", "assignment_role:string"),
    "passengers": _feed("line_no:bigint", "first_name:string", "last_name:string", "passport_num:string", "email:string"),
    "bookings": _feed("line_no:bigint", "passenger_id:int", "booking_date:timestamp", "amount:string"),
    "tickets": _feed("line_no:bigint", "booking_id:int", "instance_id:int", "fare:decimal(12,3)"),
    "boarding_passes": _feed("line_no:bigint", "ticket_id:int", "seat_id:int"),
}

# Lists with keys of their own, which other feeds refer to in place of line numbers.
KEYED_FEEDS: dict[str, T.StructType] = {
    "country": _feed("line_no:bigint", "country_id:bigint", "country_name:string"),
    "city": _feed("line_no:bigint", "city_id:bigint", "city_name:string", "country_id:bigint"),
    "roles": _feed("line_no:bigint", "role_id:bigint", "role_name:string"),
}
ALL_FEEDS = KEYED_FEEDS | FEEDS

# Feeds whose line_no may repeat: a repeated line is an identical resend of the
# whole row (a scanner delivering a scan twice).  All other feeds have unique lines.
REPEATED_LINES = frozenset({"boarding_passes"})

FEED_TABLES = tuple(AIRLINE.order(FEEDS))
