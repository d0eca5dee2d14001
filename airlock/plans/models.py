"""Risk models learned from the airline feeds with Spark ML.

Both models are logistic regressions over hashed features.  Feature hashing
keeps the feature space a fixed size however many routes, airframes or trips
the feeds hold, so nothing is indexed on the driver and no vocabulary grows
with the data; training is a distributed gradient aggregation over the
labelled rows, scoring a map-only pass over the rows to score.

* ``delay_risk_model``: trips whose status is final (arrived, departed,
  delayed, cancelled) teach the chance of ending delayed or cancelled from
  route, airframe, aircraft model and departure hour, weekday and month;
  trips still scheduled or boarding are scored.
* ``no_show_model``: tickets of departed or arrived trips teach the chance
  of never getting a boarding pass from booking lead time, fare and the
  trip (route, airframe, departure hour and weekday); tickets of trips
  still scheduled or boarding are scored.

Statuses are compared after trimming and lower-casing, with the American
spelling of cancelled taken as the same status, so that dirty lines still
count as evidence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlock.functions import to_instant
from airlock.plans.rules import AirlineFeeds

FINAL = ("arrived", "departed", "delayed", "cancelled")
UPCOMING = ("scheduled", "boarding")
DISRUPTED = ("delayed", "cancelled")
FLOWN = ("arrived", "departed")

HASH_SIZE = 1 << 18


def normal_status(c: F.Column) -> F.Column:
    """Trimmed, lower-cased status with ``canceled`` read as ``cancelled``."""
    s = F.lower(F.trim(c))
    return F.when(s == "canceled", F.lit("cancelled")).otherwise(s)


def _when_features(departure: F.Column) -> list[F.Column]:
    """Hour of day, weekday and month of a departure, as text categories (null when unknown)."""
    return [
        F.hour(departure).cast("string").alias("dep_hour"),
        F.dayofweek(departure).cast("string").alias("dep_weekday"),
        F.month(departure).cast("string").alias("dep_month"),
    ]


def trip_features(feeds: AirlineFeeds) -> DataFrame:
    """One row per trip: line_no, normalised status and its categorical features."""
    trips = feeds.raw("flight_instances")
    aircrafts = feeds.raw("aircrafts").select(
        F.col("line_no").alias("_airframe"), F.col("model_id").cast("string").alias("model")
    )
    departure = to_instant(F.col("departure_time"))[0]
    return (
        trips.select(
            "line_no",
            normal_status(F.col("status")).alias("state"),
            F.col("flight_id").cast("string").alias("route"),
            F.col("aircraft_id").alias("_airframe_id"),
            departure.alias("departure"),
        )
        .join(aircrafts, F.col("_airframe_id") == F.col("_airframe"), "left")
        .select(
            "line_no", "state", "departure", "route",
            F.col("_airframe_id").cast("string").alias("airframe"), "model",
            *_when_features(F.col("departure")),
        )
    )


DELAY_FEATURES = ["route", "airframe", "model", "dep_hour", "dep_weekday", "dep_month"]


def _classifier(features: list[str], numeric: list[str] = ()) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=HASH_SIZE,
        categoricalCols=[c for c in features if c not in numeric],
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[hasher, model])


def _fit(rows: DataFrame, pipeline: Pipeline) -> PipelineModel:
    """Fit on labelled rows, kept in memory (spilling to disk) for the optimiser's passes."""
    rows = rows.persist()
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def _risk(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Probability of the positive class as ``name``, dropping the model's work columns."""
    scored = model.transform(rows)
    return scored.withColumn(name, vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def delay_training_rows(feeds: AirlineFeeds) -> DataFrame:
    """Trips with a final status, labelled 1.0 when delayed or cancelled."""
    return trip_features(feeds).where(F.col("state").isin(*FINAL)).withColumn(
        "label", F.col("state").isin(*DISRUPTED).cast("double")
    )


def fit_delay_risk(rows: DataFrame) -> PipelineModel:
    return _fit(rows, _classifier(DELAY_FEATURES))


def delay_risk_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Learn delay-or-cancel risk from trips with a final status; score the scheduled and boarding ones."""
    feeds = AirlineFeeds(spark, feed_dir)
    model = fit_delay_risk(delay_training_rows(feeds))
    upcoming = trip_features(feeds).where(F.col("state").isin(*UPCOMING))
    return _risk(model, upcoming, "delay_risk").select(
        "line_no", "route", "airframe", "model", "departure", "state", "delay_risk"
    )


NO_SHOW_FEATURES = ["log_lead", "log_fare", "route", "airframe", "dep_hour", "dep_weekday"]
NO_SHOW_NUMERIC = ["log_lead", "log_fare"]


def ticket_features(feeds: AirlineFeeds) -> DataFrame:
    """One row per ticket line with a known trip: trip state, lead time, fare and trip features.

    Lead time is days from booking to departure, capped to [-30, 400] days and
    scaled to years so that it sits beside the hashed one-hot features; the fare
    enters as log1p of its non-negative value.  Unknown values become 0.
    """
    trips = trip_features(feeds).select(
        F.col("line_no").alias("_trip"), "state", "departure", "route", "airframe", "dep_hour", "dep_weekday"
    )
    bookings = feeds.raw("bookings").select(F.col("line_no").alias("_booking"), "booking_date")
    lead = (F.unix_seconds(F.col("departure")) - F.unix_seconds(F.col("booking_date"))) / 86400.0
    return (
        feeds.raw("tickets").where(F.col("instance_id").isNotNull())
        .join(trips, F.col("instance_id") == F.col("_trip"), "inner")
        .join(bookings, F.col("booking_id") == F.col("_booking"), "left")
        .select(
            "line_no", "booking_id", "instance_id", "state", "route", "airframe", "dep_hour", "dep_weekday",
            F.coalesce(F.signum(lead) * F.log1p(F.abs(lead)) / 6.0, F.lit(0.0)).alias("log_lead"),
            F.coalesce(F.log1p(F.greatest(F.col("fare").cast("double"), F.lit(0.0))), F.lit(0.0)).alias("log_fare"),
        )
    )


def no_show_training_rows(feeds: AirlineFeeds) -> DataFrame:
    """Tickets of departed or arrived trips, labelled 1.0 when no boarding line names them."""
    boarded = (
        feeds.raw("boarding_passes").where(F.col("ticket_id").isNotNull())
        .select(F.col("ticket_id").cast("bigint").alias("_ticket")).distinct()
    )
    return (
        ticket_features(feeds).where(F.col("state").isin(*FLOWN))
        .join(boarded, F.col("line_no") == F.col("_ticket"), "left")
        .withColumn("label", F.col("_ticket").isNull().cast("double"))
        .drop("_ticket")
    )


def fit_no_show(rows: DataFrame) -> PipelineModel:
    return _fit(rows, _classifier(NO_SHOW_FEATURES, NO_SHOW_NUMERIC))


def no_show_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Learn no-show risk from tickets of flown trips; score tickets of scheduled and boarding trips."""
    feeds = AirlineFeeds(spark, feed_dir)
    model = fit_no_show(no_show_training_rows(feeds))
    future = ticket_features(feeds).where(F.col("state").isin(*UPCOMING))
    return _risk(model, future, "no_show_risk").select(
        "line_no", "booking_id", "instance_id", "log_lead", "log_fare", "no_show_risk"
    )
