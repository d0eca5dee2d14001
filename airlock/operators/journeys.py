"""Earliest arrivals in a timetable, from every place at once.

The trips from one place to another are turned into a table of answers: for
each day and each stretch between two departures, the earliest arrival of any
trip that leaves later.  A traveller ready at some moment then meets one row for
each place ahead, however many trips there are.  Stretches end with the day, so
a busy connection is spread over its days.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlock.session import work_dir

#: Microseconds.
DAY = 86_400_000_000
MINUTE = 60_000_000


def next_arrivals(trips: DataFrame) -> DataFrame:
    """The earliest arrival at ``dst`` for those ready at ``src`` after ``since`` and not after ``until``.

    ``trips`` has ``src``, ``dst``, ``departure`` and ``arrival``, in
    microseconds.  ``day`` is the number of the day in which the stretch lies.
    Null ends are those of the day.  There is no row when no trip follows.
    """
    pair, day = ["src", "dst"], ["src", "dst", "day"]
    leaving = trips.groupBy(*pair, "departure").agg(F.min("arrival").alias("arrival"))
    leaving = leaving.withColumn("day", F.floor(F.col("departure") / DAY))

    daily = leaving.groupBy(*day).agg(F.min("arrival").alias("first"), F.max("departure").alias("last"))
    first_day = trips.select(F.floor(F.min("departure") / DAY).alias("from"))
    days = daily.groupBy(*pair).agg(F.max("day").alias("to")).join(F.broadcast(first_day))
    days = days.select(*pair, F.explode(F.sequence("from", "to")).alias("day")).join(daily, day, "left")
    after = Window.partitionBy(*pair).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*day, "last", F.min("first").over(after).alias("later"))

    in_day = Window.partitionBy(*day).orderBy("departure")
    from_here = Window.partitionBy(*day).orderBy(F.desc("departure")).rowsBetween(Window.unboundedPreceding, 0)
    within = leaving.select(
        *day, F.lag("departure").over(in_day).alias("since"), F.col("departure").alias("until"),
        F.min("arrival").over(from_here).alias("arrival"),
    )
    within = within.join(days, day).select(*day, "since", "until", F.least("arrival", "later").alias("arrival"))
    rest = days.where("later is not null").select(
        *day, F.col("last").alias("since"), F.lit(None).cast("long").alias("until"), F.col("later").alias("arrival")
    )
    return within.unionByName(rest)


def earliest_arrivals(trips: DataFrame, start: datetime, transfer_minutes: int) -> DataFrame:
    """``(origin, destination, arrival)`` for every ordered pair of places that some journey connects.

    ``trips`` has ``src``, ``dst`` and the instants ``departure`` and
    ``arrival``, later than the departure; none is null.  Journeys begin at
    ``start`` or later, may change any number of times, and need
    ``transfer_minutes`` for each change.  Each round adds a trip to the
    journeys that the last round improved.  Repeated trips change nothing.
    """
    work_dir(trips.sparkSession)
    usable = trips.where("src <> dst").select(
        "src", "dst", F.unix_micros("departure").alias("departure"), F.unix_micros("arrival").alias("arrival")
    ).where(F.col("departure") >= F.unix_micros(F.lit(start)))
    ahead = next_arrivals(usable).checkpoint()
    improved = usable.groupBy(F.col("src").alias("origin"), F.col("dst").alias("destination")).agg(F.min("arrival").alias("arrival"))
    reached = improved = improved.checkpoint()
    while not improved.isEmpty():
        ready = F.col("arrival") + transfer_minutes * MINUTE
        waiting = improved.select("origin", F.col("destination").alias("src"), ready.alias("ready"))
        waiting = waiting.withColumn("day", F.floor(F.col("ready") / DAY))
        onward = (
            waiting.join(ahead, ["src", "day"])
            .where("(since is null or ready > since) and (until is null or ready <= until) and dst <> origin")
            .groupBy("origin", F.col("dst").alias("destination")).agg(F.min("arrival").alias("arrival"))
        )
        known = reached.withColumnRenamed("arrival", "known")
        improved = (
            onward.join(known, ["origin", "destination"], "left").where("known is null or arrival < known").drop("known")
        ).checkpoint()
        reached = reached.union(improved).groupBy("origin", "destination").agg(F.min("arrival").alias("arrival")).checkpoint()
    return reached.withColumn("arrival", F.timestamp_micros("arrival"))
