"""Risk models: they learn a planted signal, stay calibrated on the feeds and score every row once."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from airlock.plans import models
from airlock.plans.rules import AirlineFeeds


def _log_loss(df, col):
    p = F.least(F.greatest(F.col(col), F.lit(1e-9)), F.lit(1 - 1e-9))
    return df.select(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]


def _noise(id_col, seed, n):
    """A category in [0, n) that looks random but is fixed by the row id."""
    return F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(n)).cast("string")


def test_delay_model_learns_a_planted_model_effect(spark):
    # Made-up trips: model "7" is disrupted 90% of the time, every other model 10%.
    rows = spark.range(4000).select(
        "id", F.col("id").alias("line_no"),
        _noise("id", 1, 40).alias("route"),
        _noise("id", 2, 97).alias("airframe"),
        _noise("id", 3, 8).alias("model"),
        _noise("id", 4, 24).alias("dep_hour"),
        _noise("id", 5, 7).alias("dep_weekday"),
        _noise("id", 6, 12).alias("dep_month"),
        _noise("id", 7, 10).alias("_draw"),
    ).withColumn(
        "label", F.when(F.col("model") == "7", F.col("_draw") != "0").otherwise(F.col("_draw") == "0").cast("double")
    )
    train, held = rows.where(F.col("id") % 5 != 0), rows.where(F.col("id") % 5 == 0)
    scored = models.fit_delay_risk(train).transform(held)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    # Ranking by model alone is the best possible here (AUC about 0.77); chance is 0.5.
    assert auc > 0.72


def test_no_show_model_learns_a_planted_lead_time_effect(spark):
    # Made-up tickets: bookings made within a week of departure never show up.
    rows = spark.range(4000).select(
        "id", F.col("id").alias("line_no"),
        (_noise("id", 1, 100).cast("double") / 100.0).alias("log_lead"),
        F.lit(5.0).alias("log_fare"),
        _noise("id", 2, 30).alias("route"),
        _noise("id", 3, 11).alias("airframe"),
        _noise("id", 4, 24).alias("dep_hour"),
        _noise("id", 5, 7).alias("dep_weekday"),
    ).withColumn("label", (F.col("log_lead") < 0.02).cast("double"))
    train, held = rows.where(F.col("id") % 5 != 0), rows.where(F.col("id") % 5 == 0)
    scored = models.fit_no_show(train).transform(held)
    assert BinaryClassificationEvaluator(labelCol="label").evaluate(scored) > 0.8


@pytest.mark.parametrize(
    "rows_of,fit",
    [(models.delay_training_rows, models.fit_delay_risk), (models.no_show_training_rows, models.fit_no_show)],
    ids=["delay", "no_show"],
)
def test_held_out_loss_no_worse_than_the_base_rate(spark, sf01, rows_of, fit):
    rows = rows_of(AirlineFeeds(spark, sf01))
    train = rows.where(F.xxhash64("line_no") % 5 != 0)
    held = rows.where(F.xxhash64("line_no") % 5 == 0)
    base = train.select(F.avg("label")).first()[0]
    scored = fit(train).transform(held).withColumn("p", F.element_at(
        models.vector_to_array(F.col("probability")), 2))
    model_loss = _log_loss(scored, "p")
    base_loss = _log_loss(held.withColumn("p", F.lit(base)), "p")
    assert model_loss <= base_loss * 1.05, (model_loss, base_loss)
    mean_p = scored.select(F.avg("p")).first()[0]
    assert abs(mean_p - base) < 0.05


def test_delay_model_scores_each_upcoming_trip_once(spark, sf01):
    out = models.delay_risk_model(spark, sf01)
    feeds = AirlineFeeds(spark, sf01)
    upcoming = feeds.raw("flight_instances").where(
        F.lower(F.trim("status")).isin("scheduled", "boarding")
    ).count()
    stats = out.agg(F.count("*"), F.countDistinct("line_no"), F.min("delay_risk"), F.max("delay_risk")).first()
    assert stats[0] == stats[1] == upcoming
    assert 0.0 <= stats[2] <= stats[3] <= 1.0


def test_no_show_model_scores_each_future_ticket_once(spark, sf01):
    out = models.no_show_model(spark, sf01)
    feeds = AirlineFeeds(spark, sf01)
    upcoming = feeds.raw("flight_instances").where(
        F.lower(F.trim("status")).isin("scheduled", "boarding")
    ).select(F.col("line_no").alias("instance_id"))
    expected = feeds.raw("tickets").join(upcoming, "instance_id").count()
    stats = out.agg(F.count("*"), F.countDistinct("line_no"), F.min("no_show_risk"), F.max("no_show_risk")).first()
    assert stats[0] == stats[1] == expected
    assert 0.0 <= stats[2] <= stats[3] <= 1.0
    assert not math.isnan(stats[3])
