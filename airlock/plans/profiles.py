"""Overviews of the fifteen feeds: their columns, the people in them, and traffic between countries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlock.functions import to_instant
from airlock.operators.graph import connected_components
from airlock.operators.positions import written
from airlock.plans import sqlparts as S
from airlock.plans.airline import ALL_FEEDS
from airlock.plans.rules import AirlineFeeds

#: Parts that the lines of one passport or address are dealt to before they are linked.
PARTS = 64


def feed_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per column of every feed: rows, nulls, distinct values, rows of the most frequent value, text lengths.

    One scan per feed turns columns into rows.  Equal values are counted first,
    where they are read, so a value that most rows have costs one row per task.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    parts = []
    for name, schema in ALL_FEEDS.items():
        cells = [
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                F.col(f.name).cast("string").alias("value"),
            )
            for f in schema.fields
        ]
        parts.append(feeds.raw(name).select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("cell")).select("table_name", "cell.*"))
    column = ["table_name", "column_name"]
    values = reduce(DataFrame.unionByName, parts).groupBy(*column, "is_text", "value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    length = F.when(F.col("is_text"), F.length("value"))
    return values.groupBy(*column).agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).alias("top_lines"),
        F.min(length).alias("min_length"), F.max(length).alias("max_length"),
    )


def passenger_identities(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Passenger lines that are one person, by passport or email, directly or through other lines, with all bookings.

    Lines that share a value are linked with the first of them, not with each
    other; a value shared by many lines is first dealt to parts, which link
    among themselves.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    lines = feeds.raw("passengers")

    def key(c: str) -> F.Column:
        return F.nullif(F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")), F.lit(""))

    values = lines.select("line_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), key(c).alias("value")) for c in ("passport_num", "email")
    ])).alias("key")).where("key.value is not null").withColumn("part", F.pmod("line_no", F.lit(PARTS)))
    parts = written(values.groupBy("key", "part").agg(F.min("line_no").alias("first"), F.count("*").alias("n")), "parts")
    within = values.join(parts.where("n > 1"), ["key", "part"]).select(F.col("line_no").alias("src"), F.col("first").alias("dst"))
    firsts = parts.groupBy("key").agg(F.min("first").alias("dst"), F.count("*").alias("n")).where("n > 1").drop("n")
    between = parts.join(firsts, "key").select(F.col("first").alias("src"), "dst")
    links = within.union(between).where("src <> dst").distinct()
    # Only lines with links take part in the search.
    links = written(links, "links")
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    people = connected_components(linked, links)
    named = lines.select("line_no").join(people.withColumnRenamed("node", "line_no"), "line_no", "left").select(
        "line_no", F.coalesce("component", "line_no").alias("person_id")
    )
    booked = feeds.raw("bookings").groupBy(F.col("passenger_id").cast("bigint").alias("line_no")).agg(F.count("*").alias("n"))
    named = written(named.join(booked, "line_no", "left"), "people")
    totals = named.groupBy("person_id").agg(F.count("*").alias("lines"), F.coalesce(F.sum("n"), F.lit(0)).alias("bookings"))
    return named.select("line_no", "person_id").join(totals, "person_id").select("line_no", "person_id", "lines", "bookings")


def country_traffic(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Tickets and revenue per month and pair of countries, with subtotals per origin, per month and overall.

    Level 3 is per month, origin and destination, 2 per month and origin, 1 per
    month, 0 all tickets.  Tickets are summed per trip before anything is looked up.
    """
    feeds = AirlineFeeds(spark, feed_dir)

    def listed(name: str, code: str, value: str) -> DataFrame:
        """Each code once: the first line that lists it counts."""
        rows = feeds.raw(name).where(F.col(code).isNotNull())
        return rows.groupBy(code).agg(F.min_by(F.struct(value), "line_no")[value].alias(value))

    places = (
        feeds.raw("airports").select("line_no", F.col("city_id").cast("bigint").alias("city_id"))
        .join(listed("city", "city_id", "country_id"), "city_id", "left")
        .join(listed("country", "country_id", "country_name"), "country_id", "left")
    )
    routes = feeds.raw("flights").select(F.col("line_no").alias("flight_id"), "dep_airport_id", "arr_airport_id")
    for airport, country in (("dep_airport_id", "origin"), ("arr_airport_id", "destination")):
        routes = routes.join(places.select(F.col("line_no").alias(airport), F.col("country_name").alias(country)), airport, "left")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(to_instant(F.col("departure_time"))[0]) / 86400).cast("int"))
    trips = feeds.raw("flight_instances").select(F.col("line_no").alias("instance_id"), "flight_id", F.trunc(day, "month").alias("month"))
    sold = feeds.raw("tickets").groupBy("instance_id").agg(
        F.count("*").alias("tickets"), F.sum(F.round("fare", 2)).cast("decimal(22,2)").alias("revenue")
    )
    facts = sold.join(trips, "instance_id", "left").join(routes, "flight_id", "left")
    month, origin, destination = F.col("month"), F.col("origin"), F.col("destination")
    totals = facts.groupingSets([[month, origin, destination], [month, origin], [month], []], month, origin, destination).agg(
        (3 - F.bit_count(F.grouping_id())).alias("level"), F.sum("tickets").alias("tickets"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    return totals.select(F.col("level").cast("int").alias("level"), "month", "origin", "destination", "tickets", "revenue")


def _profile_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        c, text = f.name, isinstance(f.dataType, T.StringType)
        length = f"min(length({c})), max(length({c}))" if text else "NULL::INT, NULL::INT"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS lines, count(*) - count({c}) AS nulls, "
            f"count(DISTINCT {c}) AS distinct_values, coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} "
            f"WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS top_lines, {length} FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


FEED_PROFILE_SQL = (
    "SELECT * FROM (" + "\nUNION ALL\n".join(_profile_sql(n, s) for n, s in ALL_FEEDS.items())
    + ") t(table_name, column_name, lines, nulls, distinct_values, top_lines, min_length, max_length)"
)

COUNTRY_TRAFFIC_SQL = f"""
WITH c AS (SELECT country_id, arg_min_null(country_name, line_no) AS country_name FROM country GROUP BY country_id),
y AS (SELECT city_id, arg_min_null(country_id, line_no) AS country_id FROM city GROUP BY city_id),
a AS (SELECT a.line_no, c.country_name FROM airports a LEFT JOIN y USING (city_id) LEFT JOIN c ON c.country_id = y.country_id),
t AS (SELECT CAST(date_trunc('month', {S.as_instant('i.departure_time')}) AS DATE) AS month, o.country_name AS origin,
        d.country_name AS destination, round(k.fare, 2) AS fare
      FROM tickets k LEFT JOIN flight_instances i ON i.line_no = k.instance_id LEFT JOIN flights f ON f.line_no = i.flight_id
      LEFT JOIN a o ON o.line_no = f.dep_airport_id LEFT JOIN a d ON d.line_no = f.arr_airport_id)
SELECT 3 - bit_count(grouping(month, origin, destination)) AS level, month, origin, destination, count(*) AS tickets,
       CAST(coalesce(sum(fare), 0) AS DECIMAL(22, 2)) AS revenue
FROM t GROUP BY GROUPING SETS ((month, origin, destination), (month, origin), (month), ())"""
