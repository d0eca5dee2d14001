"""Single-rule queries over the airline feeds.

Each function takes ``(spark, feed_dir)`` and returns the rows one operator
produces on the raw feeds: one conversion, one family of checks, one key or
reference test, a default, a key draw.  They use the same operators the
loaders use, one at a time, so each rule can be inspected on its own.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.functions import to_char, to_decimal, to_instant, to_integer, to_varchar
from airlock.operators.conflicts import skip_conflicts
from airlock.operators.conform import RULES, align, with_defaults
from airlock.operators.validate import key_violations, null_violations, orphan_violations
from airlock.plans import sqlparts as S
from airlock.plans.airline import AIRLINE, FEED_TABLES, FEEDS, SEAT_CLASSES, STATUSES
from airlock.plans.rules import AirlineFeeds
from airlock.session import fresh_dir, work_dir
from airlock.sources.dataset import Dataset

# ---------------------------------------------------------------- conversions


def coerce_integer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """employee_number text to a 32-bit integer, flagging malformed and out-of-range text."""
    df = AirlineFeeds(spark, feed_dir).raw("employees")
    value, failed = to_integer(F.col("employee_number"), 32)
    return df.select("line_no", F.col("employee_number").alias("raw"), value.alias("value"), failed.alias("failed"))


def _per_column(df: DataFrame, specs: list[tuple[str, object]]) -> DataFrame:
    """One row per line and column: (line_no, column_name, raw, value, failed)."""
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"), v.alias("value"), f.alias("failed"))
            for c, (v, f) in specs
        ]
    )
    return df.select("line_no", F.inline(rows))


def coerce_varchar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fit every text column of the passengers feed to its varchar length."""
    df = AirlineFeeds(spark, feed_dir).raw("passengers")
    spec = AIRLINE["passengers"]
    cols = ["first_name", "last_name", "passport_num", "email"]
    return _per_column(df, [(c, to_varchar(F.col(c), spec.column(c).length)) for c in cols])


def coerce_char(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fit airport codes to char(3): cut excess spaces, pad short codes, flag long ones."""
    df = AirlineFeeds(spark, feed_dir).raw("airports")
    value, failed = to_char(F.col("iata_code"), 3)
    return df.select("line_no", F.col("iata_code").alias("raw"), value.alias("value"), failed.alias("failed"))


def coerce_decimal(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Booking amounts from text to decimal(10,2), rounding half away from zero."""
    df = AirlineFeeds(spark, feed_dir).raw("bookings")
    value, failed = to_decimal(F.col("amount"), 10, 2)
    return df.select("line_no", F.col("amount").alias("raw"), value.alias("value"), failed.alias("failed"))


def coerce_timestamptz(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Departure and arrival text with zone offsets read as UTC instants."""
    df = AirlineFeeds(spark, feed_dir).raw("flight_instances")
    return _per_column(df, [(c, to_instant(F.col(c))) for c in ("departure_time", "arrival_time")])


# --------------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every missing value in all twelve feeds, tested as given (an empty string is a value)."""
    feeds = AirlineFeeds(spark, feed_dir)
    parts = []
    for name in FEED_TABLES:
        cols = [f.name for f in FEEDS[name].fields if f.name != "line_no"]
        parts.append(null_violations(feeds.lines(name), cols, "line_no").select(
            F.lit(name).alias("table_name"), "line_no", "column_name"))
    return reduce(DataFrame.unionByName, parts)


def _failing(df: DataFrame, table: str, rule: str, predicate: F.Column, *extra) -> DataFrame:
    """Lines where ``predicate`` is false (null passes), with optional extra columns."""
    return df.where(~F.coalesce(predicate, F.lit(True))).select(
        F.lit(table).alias("table_name"), "line_no", F.lit(rule).alias("rule"), *extra
    )


def check_bound(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Capacity above zero; booking amount and ticket fare not negative after rounding to cents."""
    feeds = AirlineFeeds(spark, feed_dir)
    models = feeds.conformed("aircraft_models")
    bookings = feeds.conformed("bookings")
    tickets = feeds.conformed("tickets")
    money = "decimal(12,2)"
    return reduce(
        DataFrame.unionByName,
        [
            _failing(models, "aircraft_models", "capacity_positive", F.col("capacity") > 0,
                     F.col("capacity").cast(money).alias("value")),
            _failing(bookings, "bookings", "amount_not_negative", F.col("amount") >= 0,
                     F.col("amount").cast(money).alias("value")),
            _failing(tickets, "tickets", "fare_not_negative", F.col("fare") >= 0,
                     F.col("fare").cast(money).alias("value")),
        ],
    )


def check_column_pair(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Routes whose origin is their destination; trips not arriving strictly after departing."""
    feeds = AirlineFeeds(spark, feed_dir)
    return _failing(
        feeds.conformed("flights"), "flights", "airports_differ", F.col("dep_airport_id") != F.col("arr_airport_id")
    ).unionByName(
        _failing(
            feeds.conformed("flight_instances"), "flight_instances", "arrival_after_departure",
            F.col("arrival_time") > F.col("departure_time"),
        )
    )


def check_allowed_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Seat classes and trip statuses outside their lists, compared exactly."""
    feeds = AirlineFeeds(spark, feed_dir)
    seats, trips = feeds.raw("seats"), feeds.raw("flight_instances")
    return _failing(
        seats, "seats", "seat_class_allowed", F.col("seat_class").isin(*SEAT_CLASSES), F.col("seat_class").alias("value")
    ).unionByName(
        _failing(trips, "flight_instances", "status_allowed", F.col("status").isin(*STATUSES), F.col("status").alias("value"))
    )


def check_time_cutoff(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips departing at or before 2026-01-01 00:00:00 UTC, in any spelling of the instant."""
    trips = AirlineFeeds(spark, feed_dir).conformed("flight_instances")
    rule = [c for c in AIRLINE["flight_instances"].checks if c.name == "departure_after_cutoff"][0]
    return trips.where(~F.coalesce(F.expr(rule.expr), F.lit(True))).select(
        "line_no", F.col("departure_time").alias("departure")
    )


# ----------------------------------------------------------------------- keys


def primary_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Crew assignments: both key parts present and no (trip, employee) pair repeated."""
    crew = AirlineFeeds(spark, feed_dir).raw("flight_crew")
    key = ["instance_id", "employee_id"]
    nulls = crew.where(F.col("instance_id").isNull() | F.col("employee_id").isNull()).select(
        "line_no", F.lit("null").alias("kind"), F.lit(None).cast("bigint").alias("first_line")
    )
    repeats = key_violations(crew, key, "line_no").select(
        "line_no", F.lit("repeat").alias("kind"), F.col("_first").alias("first_line")
    )
    return nulls.unionByName(repeats)


def unique_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Employees: employee number, email and national id each tested on its own."""
    df = AirlineFeeds(spark, feed_dir).raw("employees")
    df = df.withColumn("employee_number", to_integer(F.col("employee_number"), 32)[0])
    parts = [
        key_violations(df, [k], "line_no").select("line_no", F.lit(k).alias("key_name"), F.col("_first").alias("first_line"))
        for k in ("employee_number", "email", "iin")
    ]
    return reduce(DataFrame.unionByName, parts)


def foreign_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """References to parent lines that do not exist, for each of the thirteen references."""
    feeds = AirlineFeeds(spark, feed_dir)
    parts = []
    for name in FEED_TABLES:
        for fk in AIRLINE[name].foreign_keys:
            if fk.parent not in FEEDS:
                continue
            parent = feeds.raw(fk.parent).select(F.col("line_no").alias("key"))
            parts.append(
                orphan_violations(feeds.lines(name), fk.column, parent, "line_no").select(
                    F.lit(name).alias("table_name"), "line_no", F.lit(fk.column).alias("column_name"), "value"
                )
            )
    return reduce(DataFrame.unionByName, parts)


def skip_conflicts_on_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Insert-or-skip on passport number: the first passenger line per passport wins."""
    df = AirlineFeeds(spark, feed_dir).raw("passengers")
    return skip_conflicts(df, ["passport_num"], "line_no")


def skip_conflicts_any_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Insert-or-skip on any unique key of crew assignments: its (trip, employee) key."""
    df = AirlineFeeds(spark, feed_dir).raw("flight_crew")
    return skip_conflicts(df, AIRLINE["flight_crew"].conflict_target(), "line_no")


# ------------------------------------------------------ projections, defaults


EMPLOYEE_OFFER_ORDER = ("email", "iin", "role_id", "last_name", "first_name", "employee_number", "line_no")


def align_columns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Employees offered in another column order, mapped onto the target columns by name."""
    offered = AirlineFeeds(spark, feed_dir).raw("employees").select(*EMPLOYEE_OFFER_ORDER)
    return align(offered, AIRLINE["employees"], "line_no")


def default_literal(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips offered without status take the declared default, Scheduled."""
    trips = AirlineFeeds(spark, feed_dir).raw("flight_instances").drop("status")
    return with_defaults(align(trips, AIRLINE["flight_instances"]), AIRLINE["flight_instances"])


def default_now(spark: SparkSession, feed_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Bookings offered without booking_date take one load instant for the whole batch."""
    bookings = AirlineFeeds(spark, feed_dir).raw("bookings").drop("booking_date")
    out = with_defaults(align(bookings, AIRLINE["bookings"]), AIRLINE["bookings"], now)
    return out.select("line_no", "passenger_id", "amount", "booking_date")


def serial_key(spark: SparkSession, feed_dir: str, location: str | None = None, start: int | None = None) -> DataFrame:
    """Number ticket lines in input order with a serial key from the table's counter."""
    ds = Dataset(spark, AIRLINE, location or fresh_dir(spark, "keys"), name="keys")
    df = AirlineFeeds(spark, feed_dir).raw("tickets").select("line_no")
    return ds.draw_keys("tickets", df, start=start).select("line_no", "ticket_id")


def identity_key(spark: SparkSession, feed_dir: str, location: str | None = None) -> DataFrame:
    """Number passenger lines with an always-generated identity key from 1."""
    ds = Dataset(spark, AIRLINE, location or fresh_dir(spark, "keys"), name="keys")
    df = AirlineFeeds(spark, feed_dir).raw("passengers")
    return ds.draw_keys("passengers", df).select("line_no", "passenger_id")


# -------------------------------------------------------------------- reports


def resend_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Later lines repeating an earlier line's content in every column but line_no.

    Content groups are found by a grouped ``min`` (nulls group together), and
    only groups holding more than one line are joined back, null-safely.
    """
    feeds = AirlineFeeds(spark, feed_dir)
    parts = []
    for name in FEED_TABLES:
        df = feeds.lines(name)
        content = [c for c in df.columns if c != "line_no"]
        groups = (
            df.groupBy(*content).agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).drop("_n")
        )
        cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(groups[c]) for c in content])
        parts.append(
            df.join(groups, cond, "inner").where(df["line_no"] > groups["first_line"]).select(
                F.lit(name).alias("table_name"), df["line_no"], groups["first_line"]
            )
        )
    return reduce(DataFrame.unionByName, parts)


def email_case_collisions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Addresses distinct to the case-sensitive keys but equal after lower-casing."""
    feeds = AirlineFeeds(spark, feed_dir)
    parts = []
    for name in ("passengers", "employees"):
        exact = (
            feeds.raw(name).where(F.col("email").isNotNull())
            .groupBy("email").agg(F.count(F.lit(1)).alias("n"))
        )
        parts.append(
            exact.groupBy(F.lower("email").alias("folded"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("lines"))
            .where(F.col("spellings") >= 2)
            .select(F.lit(name).alias("table_name"), "folded", "spellings", "lines")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_cascade(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lines that cannot be stored, with the depth of the reference chain to the cause.

    Depth 0: a row rule fails, the conflict target skips the line, or a
    reference points at no parent line.  Depth d > 0: the least depth among
    the bad parent lines it references is d - 1.  The feeds' references form
    no cycle, so one pass over the tables parents first reaches the fixpoint.
    """
    work_dir(spark)
    feeds = AirlineFeeds(spark, feed_dir)
    bad: dict[str, DataFrame] = {}
    for name in FEED_TABLES:
        spec = AIRLINE[name]
        flagged = feeds.flagged(name)
        refs = [fk for fk in spec.foreign_keys if fk.parent in FEEDS]
        causes = [flagged.where((F.size(RULES) > 0) | F.col("_skipped")).select("line_no")]
        for fk in refs:
            parent = feeds.raw(fk.parent).select(F.col("line_no").alias("key"))
            causes.append(orphan_violations(flagged, fk.column, parent, "line_no").select("line_no"))
        zero = reduce(DataFrame.unionByName, causes).distinct().withColumn("depth", F.lit(0))
        inherited = []
        for fk in refs:
            parent_bad = bad[fk.parent].select(F.col("line_no").alias("_ref"), F.col("depth").alias("_pd"))
            inherited.append(
                flagged.where(F.col(fk.column).isNotNull())
                .select("line_no", F.col(fk.column).cast("bigint").alias("_ref"))
                .join(parent_bad, "_ref")
                .select("line_no", (F.col("_pd") + 1).alias("depth"))
            )
        if inherited:
            deeper = (
                reduce(DataFrame.unionByName, inherited)
                .groupBy("line_no").agg(F.min("depth").alias("depth"))
                .join(zero.select("line_no"), "line_no", "left_anti")
            )
            table_bad = zero.unionByName(deeper)
        else:
            table_bad = zero
        # Children read this set once per reference; checkpointing it (two
        # columns per bad line) keeps their plans from recomputing every ancestor.
        bad[name] = table_bad.select("line_no", F.col("depth").cast("int")).checkpoint(eager=True)
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(n).alias("table_name"), "line_no", "depth") for n, df in bad.items()],
    )



# ------------------------------------------------------------- reference SQL
# DuckDB statements over the feeds registered as views under their names;
# tests compare each query above with its statement.

COERCE_INTEGER_SQL = f"""
SELECT line_no, employee_number AS raw, {S.as_int('employee_number')} AS value,
       employee_number IS NOT NULL AND {S.as_int('employee_number')} IS NULL AS failed
FROM employees"""

COERCE_VARCHAR_SQL = "\nUNION ALL\n".join(
    f"""SELECT line_no, '{c}' AS column_name, {c} AS raw, {S.as_varchar(c, n)} AS value,
       {c} IS NOT NULL AND {S.as_varchar(c, n)} IS NULL AS failed FROM passengers"""
    for c, n in (("first_name", 50), ("last_name", 50), ("passport_num", 20), ("email", 100))
)

COERCE_CHAR_SQL = f"""
SELECT line_no, iata_code AS raw, {S.as_char('iata_code', 3)} AS value,
       iata_code IS NOT NULL AND {S.as_varchar('iata_code', 3)} IS NULL AS failed
FROM airports"""

COERCE_DECIMAL_SQL = f"""
SELECT line_no, amount AS raw, {S.as_money('amount')} AS value,
       amount IS NOT NULL AND {S.as_money('amount')} IS NULL AS failed
FROM bookings"""

COERCE_TIMESTAMPTZ_SQL = "\nUNION ALL\n".join(
    f"""SELECT line_no, '{c}' AS column_name, {c} AS raw, {S.as_instant(c)} AS value,
       {c} IS NOT NULL AND {S.as_instant(c)} IS NULL AS failed FROM flight_instances"""
    for c in ("departure_time", "arrival_time")
)

_FEED_COLUMNS = {
    name: [f.name for f in schema.fields if f.name != "line_no"] for name, schema in FEEDS.items()
}

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, line_no, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t in FEED_TABLES
    for c in _FEED_COLUMNS[t]
)

CHECK_BOUND_SQL = f"""
SELECT 'aircraft_models' AS table_name, line_no, 'capacity_positive' AS rule,
       CAST(capacity AS DECIMAL(12,2)) AS value FROM aircraft_models WHERE capacity <= 0
UNION ALL
SELECT 'bookings', line_no, 'amount_not_negative', CAST({S.as_money('amount')} AS DECIMAL(12,2))
FROM bookings WHERE {S.as_money('amount')} < 0
UNION ALL
SELECT 'tickets', line_no, 'fare_not_negative', CAST(CAST(fare AS DECIMAL(10,2)) AS DECIMAL(12,2))
FROM tickets WHERE try_cast(fare AS DECIMAL(10,2)) < 0"""

CHECK_COLUMN_PAIR_SQL = f"""
SELECT 'flights' AS table_name, line_no, 'airports_differ' AS rule FROM flights
WHERE dep_airport_id = arr_airport_id
UNION ALL
SELECT 'flight_instances', line_no, 'arrival_after_departure' FROM flight_instances
WHERE NOT ({S.as_instant('arrival_time')} > {S.as_instant('departure_time')})"""

CHECK_ALLOWED_VALUES_SQL = """
SELECT 'seats' AS table_name, line_no, 'seat_class_allowed' AS rule, seat_class AS value FROM seats
WHERE seat_class NOT IN ('Economy', 'Business')
UNION ALL
SELECT 'flight_instances', line_no, 'status_allowed', status FROM flight_instances
WHERE status NOT IN ('Scheduled', 'Departed', 'Arrived', 'Cancelled', 'Delayed')"""

CHECK_TIME_CUTOFF_SQL = f"""
SELECT line_no, {S.as_instant('departure_time')} AS departure FROM flight_instances
WHERE {S.as_instant('departure_time')} <= TIMESTAMPTZ '2026-01-01 00:00:00+00'"""

PRIMARY_KEY_SQL = """
SELECT line_no, 'null' AS kind, CAST(NULL AS BIGINT) AS first_line FROM flight_crew
WHERE instance_id IS NULL OR employee_id IS NULL
UNION ALL
SELECT line_no, 'repeat', first_line FROM (
  SELECT line_no, min(line_no) OVER (PARTITION BY instance_id, employee_id) AS first_line
  FROM flight_crew WHERE instance_id IS NOT NULL AND employee_id IS NOT NULL)
WHERE line_no > first_line"""

UNIQUE_KEY_SQL = "\nUNION ALL\n".join(
    f"""SELECT line_no, '{k}' AS key_name, first_line FROM (
  SELECT line_no, min(line_no) OVER (PARTITION BY v) AS first_line
  FROM (SELECT line_no, {expr} AS v FROM employees) WHERE v IS NOT NULL)
WHERE line_no > first_line"""
    for k, expr in (("employee_number", S.as_int("employee_number")), ("email", "email"), ("iin", "iin"))
)

_REFERENCES = [
    (t, fk.column, fk.parent) for t in FEED_TABLES for fk in AIRLINE[t].foreign_keys if fk.parent in FEEDS
]

FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{t}' AS table_name, c.line_no, '{col}' AS column_name, CAST(c.{col} AS BIGINT) AS value
FROM {t} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT line_no FROM {p})"""
    for t, col, p in _REFERENCES
)

SKIP_CONFLICTS_ON_KEY_SQL = """
SELECT line_no, first_name, last_name, passport_num, email FROM passengers p
WHERE passport_num IS NULL
   OR NOT EXISTS (SELECT 1 FROM passengers q WHERE q.passport_num = p.passport_num AND q.line_no < p.line_no)"""

SKIP_CONFLICTS_ANY_KEY_SQL = """
SELECT line_no, instance_id, employee_id, assignment_role FROM flight_crew c
WHERE instance_id IS NULL OR employee_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM flight_crew d WHERE d.instance_id = c.instance_id
                  AND d.employee_id = c.employee_id AND d.line_no < c.line_no)"""

ALIGN_COLUMNS_SQL = """
SELECT line_no, first_name, last_name, role_id, employee_number, email, iin FROM employees"""

DEFAULT_LITERAL_SQL = """
SELECT line_no, flight_id, aircraft_id, departure_time, arrival_time, 'Scheduled' AS status
FROM flight_instances"""

SERIAL_KEY_SQL = """
SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS ticket_id FROM tickets"""

IDENTITY_KEY_SQL = """
SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS passenger_id FROM passengers"""

RESEND_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, line_no, first_line FROM (
  SELECT line_no, min(line_no) OVER (PARTITION BY {', '.join(_FEED_COLUMNS[t])}) AS first_line
  FROM (SELECT DISTINCT * FROM {t})) WHERE line_no > first_line"""
    for t in FEED_TABLES
)

EMAIL_CASE_COLLISIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, lower(email) AS folded, count(DISTINCT email) AS spellings,
       count(*) AS lines FROM {t} WHERE email IS NOT NULL GROUP BY lower(email)
HAVING count(DISTINCT email) >= 2"""
    for t in ("passengers", "employees")
)


def _orphan_cascade_ctes() -> str:
    """Per feed, parents first: z_<t> its depth-0 lines, b_<t> every bad line with its depth."""
    from airlock.plans.rules import _flagged_sql

    ctes = []
    for name in FEED_TABLES:
        spec = AIRLINE[name]
        feed = {f.name for f in FEEDS[name].fields}
        causes = ["skipped"]
        for c in spec.columns:
            if c.name in feed:
                causes.append(f"(raw_{c.name} IS NOT NULL AND {c.name} IS NULL)")
                causes.append(f"raw_{c.name} IS NULL")
        for ch in spec.checks:
            causes.append(f"coalesce(NOT ({ch.expr.replace('timestamp_seconds(', 'to_timestamp(')}), false)")
        refs = [fk for fk in spec.foreign_keys if fk.parent in FEEDS]
        for fk in refs:
            causes.append(f"({fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT line_no FROM {fk.parent}))")
        ctes.append(f"f_{name} AS ({_flagged_sql(name)})")
        ctes.append(f"z_{name} AS (SELECT DISTINCT line_no FROM f_{name} WHERE {' OR '.join(causes)})")
        inherited = [
            f"SELECT c.line_no, p.depth + 1 AS depth FROM f_{name} c JOIN b_{fk.parent} p ON c.{fk.column} = p.line_no"
            for fk in refs
        ]
        deeper = (
            f" UNION ALL SELECT line_no, min(depth) FROM ({' UNION ALL '.join(inherited)}) "
            f"WHERE line_no NOT IN (SELECT line_no FROM z_{name}) GROUP BY line_no"
            if inherited else ""
        )
        ctes.append(f"b_{name} AS (SELECT line_no, 0 AS depth FROM z_{name}{deeper})")
    return "WITH " + ",\n".join(ctes)


ORPHAN_CASCADE_SQL = _orphan_cascade_ctes() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, line_no, CAST(depth AS INTEGER) AS depth FROM b_{n}" for n in FEED_TABLES
)
