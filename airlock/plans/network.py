"""Route network and approximate traffic queries over the airline feeds.

The route graph: airport lines are nodes, and each route line whose origin
and destination are both airport line numbers and differ is a directed
edge.  Traffic estimates use fixed-size sketches so their memory does not
grow with the number of tickets.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.operators.graph import connected_components, shortest_hops
from airlock.operators.journeys import earliest_arrivals as arrivals_from
from airlock.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from airlock.plans.reports import _passenger_routes, _ticket_routes, _trips
from airlock.plans.rules import AirlineFeeds


def route_edges(feeds: AirlineFeeds) -> DataFrame:
    """Directed (src, dst) airport-line pairs of the usable route lines."""
    airports = feeds.raw("airports").select(F.col("line_no").cast("bigint").alias("_id"))
    routes = feeds.raw("flights").where(
        F.col("dep_airport_id").isNotNull() & F.col("arr_airport_id").isNotNull()
        & (F.col("dep_airport_id") != F.col("arr_airport_id"))
    ).select(F.col("dep_airport_id").cast("bigint").alias("src"), F.col("arr_airport_id").cast("bigint").alias("dst"))
    return (
        routes.join(airports.withColumnRenamed("_id", "src"), "src", "left_semi")
        .join(airports.withColumnRenamed("_id", "dst"), "dst", "left_semi")
        .select("src", "dst")
    )


def route_reachability(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For every reachable airport pair, the least number of routes from one to the other."""
    hops = shortest_hops(route_edges(AirlineFeeds(spark, feed_dir)))
    return hops.select(
        F.col("origin").cast("int").alias("origin"),
        F.col("destination").cast("int").alias("destination"),
        F.col("hops").cast("int").alias("hops"),
    )


def airport_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each airport line with the smallest airport line of its route network."""
    feeds = AirlineFeeds(spark, feed_dir)
    nodes = feeds.raw("airports").select(F.col("line_no").cast("bigint").alias("node"))
    labels = connected_components(nodes, route_edges(feeds))
    return labels.select(F.col("node").alias("airport_id"), F.col("component").cast("bigint"))


def earliest_arrivals(
    spark: SparkSession,
    feed_dir: str,
    start: datetime = datetime(2026, 7, 1, tzinfo=UTC),
    transfer_minutes: int = 45,
) -> DataFrame:
    """The earliest arrival at every airport from every other one, for journeys that begin at ``start`` or later.

    Cancelled trips and those without a route, both airports or valid times are
    left out.  Free places play no part.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    routes = feeds.raw("flights").select(
        F.col("line_no").alias("flight_id"), F.col("dep_airport_id").alias("src"), F.col("arr_airport_id").alias("dst")
    )
    trips = _trips(feeds).where("departure < arrival and not status <=> 'Cancelled'")
    trips = trips.join(routes.where("src is not null and dst is not null"), "flight_id")
    found = arrivals_from(trips.select("src", "dst", "departure", "arrival"), start, transfer_minutes)
    return found.select(F.col("origin").cast("int"), F.col("destination").cast("int"), "arrival")


def approx_distinct_passengers_per_route(spark: SparkSession, feed_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct passengers per route (HyperLogLog++, relative standard error ``rsd``)."""
    links = _passenger_routes(AirlineFeeds(spark, feed_dir))
    return approx_distinct(links, "flight_id", "passenger_id", rsd).withColumnRenamed("estimate", "passengers")


def approx_fare_quantiles(spark: SparkSession, feed_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile fare per route, rank error within ``n / accuracy``."""
    fares = _ticket_routes(AirlineFeeds(spark, feed_dir)).select("flight_id", F.round("fare", 2).alias("fare"))
    q = approx_quantiles(fares, "flight_id", "fare", [0.5, 0.9], accuracy)
    return q.select("flight_id", F.col("q_0").alias("p50"), F.col("q_1").alias("p90"))


def heavy_hitter_instances(spark: SparkSession, feed_dir: str, support: float = 0.01) -> DataFrame:
    """Trips holding at least ``support`` of all ticket lines, with their share."""
    tickets = AirlineFeeds(spark, feed_dir).raw("tickets").select("instance_id")
    return heavy_hitters(tickets, "instance_id", support)


# ------------------------------------------------------------- reference SQL

HEAVY_HITTER_INSTANCES_SQL = """
SELECT instance_id, count(*) / (SELECT count(*) FROM tickets) AS share FROM tickets
WHERE instance_id IS NOT NULL GROUP BY instance_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM tickets)"""

AIRPORT_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT CAST(f.dep_airport_id AS BIGINT) AS a, CAST(f.arr_airport_id AS BIGINT) AS b FROM flights f
  WHERE f.dep_airport_id <> f.arr_airport_id AND f.dep_airport_id IN (SELECT line_no FROM airports)
    AND f.arr_airport_id IN (SELECT line_no FROM airports)),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(node, reach) AS (SELECT line_no, line_no FROM airports
                   UNION SELECT r.node, u.b FROM r JOIN u ON u.a = r.reach)
SELECT node AS airport_id, min(reach) AS component FROM r GROUP BY node"""

ROUTE_REACHABILITY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT f.dep_airport_id AS a, f.arr_airport_id AS b FROM flights f
  WHERE f.dep_airport_id <> f.arr_airport_id AND f.dep_airport_id IN (SELECT line_no FROM airports)
    AND f.arr_airport_id IN (SELECT line_no FROM airports)),
r(origin, destination, hops) AS (SELECT a, b, 1 FROM e
  UNION SELECT r.origin, e.b, r.hops + 1 FROM r JOIN e ON e.a = r.destination
  WHERE r.hops < (SELECT count(*) FROM airports))
SELECT origin, destination, CAST(min(hops) AS INTEGER) AS hops FROM r WHERE origin <> destination
GROUP BY origin, destination"""
