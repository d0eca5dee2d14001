"""Loading the airline feeds into stored tables.

* ``airline_load``: reset, then every feed as one all-or-nothing batch,
  parents first, with references tested against the parents' stored keys.
* ``airline_rerun_without_reset``: the same load again on top of the first.
* ``resume_airline_load``: finish a load that stopped, table by table.
* ``quarantine_load``: store each valid line, quarantine the rest with reasons.
* ``all_tables_load``: the same for all fifteen feeds, three of which supply their keys.
* ``any_key_load``: skip a line when any of its keys is taken.
* ``load_<table>``: one feed into an empty table, parents taken from the
  parent feeds' unskipped lines; returns the violations.

Each writer takes an optional dataset ``location``; without one a fresh
folder below the session's shared work folder is used.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.plans.airline import AIRLINE, ALL_FEEDS, FEED_TABLES, FEEDS, REPEATED_LINES
from airlock.plans.rules import VIOLATION_REPORT_SQL, AirlineFeeds
from airlock.session import fresh_dir
from airlock.sources.dataset import Dataset
from airlock.spec import ANY_KEY, Model

UNIQUE_LINES = frozenset(FEED_TABLES) - REPEATED_LINES


def _location(spark: SparkSession, location: str | None, label: str) -> str:
    return location or fresh_dir(spark, label)


def _feeds(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    feeds = AirlineFeeds(spark, feed_dir)
    return {n: feeds.raw(n) for n in FEED_TABLES}


def airline_load(spark: SparkSession, feed_dir: str, location: str | None = None) -> DataFrame:
    """Reset the airline dataset and load all twelve feeds; one report row per feed."""
    ds = Dataset.reset(spark, AIRLINE, _location(spark, location, "airline"))
    _, report = ds.load(_feeds(spark, feed_dir), unique_order=UNIQUE_LINES)
    return report


def airline_rerun_without_reset(spark: SparkSession, feed_dir: str, location: str | None = None) -> DataFrame:
    """Load the feeds twice onto one dataset; report the second run with table totals."""
    loc = _location(spark, location, "airline-rerun")
    ds = Dataset.reset(spark, AIRLINE, loc)
    feeds = _feeds(spark, feed_dir)
    ds.load(feeds, unique_order=UNIQUE_LINES)
    _, report = ds.load(feeds, unique_order=UNIQUE_LINES)
    return with_totals(ds, report)


def with_totals(ds: Dataset, report: DataFrame) -> DataFrame:
    """Add ``total``: the rows each table holds now."""
    counts = [(t, ds.read(t).count()) for t in FEED_TABLES]
    totals = ds.spark.createDataFrame(counts, "table_name string, total bigint")
    return report.join(F.broadcast(totals), "table_name")


def resume_airline_load(spark: SparkSession, feed_dir: str, location: str, run: str) -> DataFrame:
    """Finish the airline load ``run`` stored under ``location``.

    Tables the run finished are left untouched; the others are loaded in the
    same order with the key counters the journal kept, so the report and the
    stored tables equal those of one uninterrupted load.  Running it again
    once finished changes nothing.
    """
    ds = Dataset(spark, AIRLINE, location)
    _, report = ds.load(_feeds(spark, feed_dir), run=run, unique_order=UNIQUE_LINES)
    return report


def quarantine_load(spark: SparkSession, feed_dir: str, location: str | None = None, run: str | None = None) -> DataFrame:
    """Store each valid line, quarantine the others; one outcome row per line."""
    loc = _location(spark, location, "airline-quarantine")
    ds = Dataset.reset(spark, AIRLINE, loc) if location is None or run is None else Dataset(spark, AIRLINE, loc)
    run = ds.load_valid(_feeds(spark, feed_dir), run=run, repeated_lines=REPEATED_LINES)
    return ds.outcomes()


def load_all_tables(spark: SparkSession, feed_dir: str, location: str | None = None) -> Dataset:
    """A new dataset with the valid lines of all fifteen feeds, the others quarantined."""
    feeds = AirlineFeeds(spark, feed_dir)
    ds = Dataset.reset(spark, AIRLINE, _location(spark, location, "airline-all"))
    ds.load_valid({n: feeds.raw(n) for n in ALL_FEEDS}, repeated_lines=REPEATED_LINES)
    return ds


def all_tables_load(spark: SparkSession, feed_dir: str, location: str | None = None) -> DataFrame:
    """Load all fifteen feeds with every reference tested; one outcome row per line.

    Countries, cities and roles keep the keys they supply, and cities, airports
    and employees refer to those.
    """
    return load_all_tables(spark, feed_dir, location).outcomes()


#: Tables with several unique keys, any of which may skip a line.
ANY_KEY_TABLES = ("country", "roles", "employees", "passengers")
ANY_KEY_MODEL = Model(
    tuple(replace(AIRLINE[n], on_conflict=ANY_KEY, foreign_keys=()) for n in ANY_KEY_TABLES), name="airline_any_key"
)


def any_key_load(spark: SparkSession, feed_dir: str, location: str | None = None) -> DataFrame:
    """Insert or skip on any key: one outcome row per line, with the first stored line that blocks it."""
    feeds = AirlineFeeds(spark, feed_dir)
    ds = Dataset.reset(spark, ANY_KEY_MODEL, _location(spark, location, "airline-any-key"))
    ds.load_valid({n: feeds.raw(n) for n in ANY_KEY_TABLES})
    return ds.outcomes(blocked=True).select("table_name", "line_no", "outcome", "blocked_by")


def key_gap_report(spark: SparkSession, feed_dir: str, location: str | None = None) -> DataFrame:
    """Per keyed table: keys quarantine_load drew, stored and left unused."""
    outcomes = quarantine_load(spark, feed_dir, location)
    keyed = [t for t in FEED_TABLES if AIRLINE[t].generated_key is not None]
    return key_gaps(outcomes.where(F.col("table_name").isin(keyed)))


def key_gaps(outcomes: DataFrame) -> DataFrame:
    """Per table of ``outcomes``: how many different lines it has, and which are not stored.

    Lines are counted in bitmaps of consecutive numbers, which are much smaller to move than the lines.
    """
    unused = F.when(F.col("outcome") != "stored", F.col("line_no"))
    parts = outcomes.groupBy("table_name", F.bitmap_bucket_number("line_no").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("lines"),
        F.count(F.when(F.col("outcome") == "stored", 1)).alias("stored"),
        F.min(unused).alias("first_unused"),
        F.max("line_no").alias("max_key"),
    )
    return (
        parts.groupBy("table_name")
        .agg(
            F.sum(F.bitmap_count("lines")).alias("drawn"),
            F.sum("stored").alias("stored"),
            F.min("first_unused").alias("first_unused"),
            F.max("max_key").alias("max_key"),
        )
        .select(
            "table_name", "drawn", "stored", (F.col("drawn") - F.col("stored")).alias("unused"),
            "first_unused", "max_key",
        )
    )


def load_feed_table(spark: SparkSession, feed_dir: str, name: str, location: str | None = None) -> DataFrame:
    """Validate one feed as a batch into an empty table; append only if clean.

    Returns ``(line_no, rule)`` for every broken rule; when none is returned
    the batch was appended.  Parent keys are the parent feeds' lines not
    skipped by their own conflict target.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    ds = Dataset.reset(spark, AIRLINE, _location(spark, location, f"load-{name}"), name=f"load_{name}")
    result = ds.insert(name, feeds.raw(name), parents=feeds.parents(name), unique_order=name in UNIQUE_LINES)
    return result.violations.select("line_no", "rule")


def load_aircraft_models(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "aircraft_models")


def load_airports(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "airports")


def load_aircrafts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "aircrafts")


def load_seats(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "seats")


def load_flights(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "flights")


def load_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "employees")


def load_flight_instances(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "flight_instances")


def load_flight_crew(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "flight_crew")


def load_passengers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "passengers")


def load_bookings(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "bookings")


def load_tickets(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "tickets")


def load_boarding_passes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed_table(spark, feed_dir, "boarding_passes")


# ------------------------------------------------------------- reference SQL
# A feed loaded alone into an empty table breaks exactly the rules the
# violation report lists for it (parents being the parent feeds' unskipped lines).


def _load_sql(name: str) -> str:
    return f"SELECT line_no, rule FROM ({VIOLATION_REPORT_SQL}) WHERE table_name = '{name}'"


LOAD_AIRCRAFT_MODELS_SQL = _load_sql("aircraft_models")
LOAD_AIRPORTS_SQL = _load_sql("airports")
LOAD_AIRCRAFTS_SQL = _load_sql("aircrafts")
LOAD_SEATS_SQL = _load_sql("seats")
LOAD_FLIGHTS_SQL = _load_sql("flights")
LOAD_EMPLOYEES_SQL = _load_sql("employees")
LOAD_FLIGHT_INSTANCES_SQL = _load_sql("flight_instances")
LOAD_FLIGHT_CREW_SQL = _load_sql("flight_crew")
LOAD_PASSENGERS_SQL = _load_sql("passengers")
LOAD_BOOKINGS_SQL = _load_sql("bookings")
LOAD_TICKETS_SQL = _load_sql("tickets")
LOAD_BOARDING_PASSES_SQL = _load_sql("boarding_passes")


def _quarantine_ctes(feeds) -> str:
    """One CTE per feed, parents first: (line_no, outcome, reasons) as a quarantining load decides."""
    from airlock.plans.rules import _converted_sql

    def supplied(name: str) -> bool:
        return AIRLINE[name].primary_key[0] in {f.name for f in feeds[name].fields} and AIRLINE[name].generated_key is not None

    def stored_keys(name: str) -> str:
        key = f"v.{AIRLINE[name].primary_key[0]}" if supplied(name) else "v.line_no"
        return f"SELECT {key} FROM q_{name} q JOIN v_{name} v ON v.line_no = q.line_no WHERE q.outcome = 'stored'"

    ctes = []
    for name in AIRLINE.order(feeds):
        spec = AIRLINE[name]
        feed = {f.name for f in feeds[name].fields}
        rules = []
        for c in spec.columns:
            if c.name in feed:
                rules.append(f"CASE WHEN raw_{c.name} IS NOT NULL AND {c.name} IS NULL THEN 'conversion:{c.name}' END")
                rules.append(f"CASE WHEN raw_{c.name} IS NULL THEN 'not_null:{c.name}' END")
        for ch in spec.checks:
            expr = ch.expr.replace("timestamp_seconds(", "to_timestamp(")
            rules.append(f"CASE WHEN NOT ({expr}) THEN 'check:{ch.name}' END")
        ctes.append(
            f"c_{name} AS (SELECT *, list_sort(list_filter([{', '.join(rules)}], lambda x: x IS NOT NULL)) AS rowrules "
            f"FROM ({_converted_sql(name)}))"
        )
        target = spec.conflict_target(not supplied(name))
        if target:
            present = " AND ".join(f"{k} IS NOT NULL" for k in target)
            skip = f"coalesce({present} AND line_no > min(line_no) OVER (PARTITION BY {', '.join(target)}), false)"
        else:
            skip = "false"
        ctes.append(f"v_{name} AS (SELECT *, {skip} AS skipped FROM c_{name} WHERE len(rowrules) = 0)")
        later = []
        for key in spec.checked_keys(not supplied(name)):
            present = " AND ".join(f"{k} IS NOT NULL" for k in key)
            later.append(
                f"SELECT line_no, 'unique:{','.join(key)}' AS rule FROM (SELECT line_no, min(line_no) OVER "
                f"(PARTITION BY {', '.join(key)}) AS first FROM v_{name} WHERE NOT skipped AND {present}) WHERE line_no > first"
            )
        for fk in spec.foreign_keys:
            if fk.parent in feeds:
                later.append(
                    f"SELECT line_no, 'foreign_key:{fk.column}' AS rule FROM v_{name} WHERE NOT skipped AND {fk.column} IS NOT NULL "
                    f"AND {fk.column} NOT IN ({stored_keys(fk.parent)})"
                )
        why = (
            f"(SELECT line_no, list_sort(list(DISTINCT rule)) AS why FROM ({' UNION ALL '.join(later)}) GROUP BY line_no)"
            if later else "(SELECT NULL::BIGINT AS line_no, NULL::VARCHAR[] AS why WHERE false)"
        )
        ctes.append(
            f"q_{name} AS (SELECT line_no, 'quarantined' AS outcome, rowrules AS reasons FROM c_{name} WHERE len(rowrules) > 0 "
            f"UNION ALL SELECT v.line_no, CASE WHEN v.skipped THEN 'skipped' WHEN w.why IS NOT NULL THEN 'quarantined' "
            f"ELSE 'stored' END, CASE WHEN v.skipped OR w.why IS NULL THEN []::VARCHAR[] ELSE w.why END "
            f"FROM v_{name} v LEFT JOIN {why} w ON w.line_no = v.line_no)"
        )
    return "WITH " + ",\n".join(ctes)


def _quarantine_sql(feeds) -> str:
    rows = [f"SELECT '{n}' AS table_name, line_no, outcome, reasons FROM q_{n}" for n in feeds]
    return _quarantine_ctes(feeds) + "\n" + "\nUNION ALL\n".join(rows)


QUARANTINE_LOAD_SQL = _quarantine_sql(FEEDS)
ALL_TABLES_LOAD_SQL = _quarantine_sql(ALL_FEEDS)

KEY_GAP_REPORT_SQL = (
    "SELECT table_name, count(DISTINCT line_no) AS drawn, count(*) FILTER (WHERE outcome = 'stored') AS stored, "
    "count(DISTINCT line_no) - count(*) FILTER (WHERE outcome = 'stored') AS unused, "
    "min(line_no) FILTER (WHERE outcome <> 'stored') AS first_unused, max(line_no) AS max_key FROM ("
    + QUARANTINE_LOAD_SQL
    + ") WHERE table_name <> 'flight_crew' GROUP BY table_name"
)


def _airline_load_sql() -> str:
    """The load report: refusals decided parents first, references tested against stored keys only."""
    from airlock.plans.rules import _converted_sql, _flagged_sql, _violations_sql

    def stored_keys(parent: str) -> str:
        return f"SELECT line_no FROM f_{parent} WHERE NOT skipped AND NOT (SELECT refused FROM r_{parent})"

    ctes, rows = [], []
    for name in FEED_TABLES:
        target = AIRLINE[name].conflict_target()
        ctes.append(f"f_{name} AS ({_flagged_sql(name)})")
        ctes.append(f"r_{name} AS (SELECT EXISTS ({_violations_sql(name, stored_keys)}) AS refused)")
        if target:
            present = " AND ".join(f"{k} IS NOT NULL" for k in target)
            skipped = (f"count(*) FILTER (WHERE {present}) - count(DISTINCT ({', '.join(target)},)) "
                       f"FILTER (WHERE {present})")
        else:
            skipped = "0"
        ctes.append(f"n_{name} AS (SELECT count(*) AS offered, {skipped} AS skipped "
                    f"FROM ({_converted_sql(name, distinct=False)}))")
        rows.append(
            f"SELECT '{name}' AS table_name, offered, skipped, CASE WHEN refused THEN 0 ELSE offered - skipped END "
            f"AS stored, refused FROM n_{name}, r_{name}"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(rows)


AIRLINE_LOAD_SQL = _airline_load_sql()

