"""Learning from the order report: refund propensity and next-week item demand.

Both train and score on Spark: features are aggregates joined back to rows,
the propensity model is Spark ML logistic regression, and the forecast is a
per-item seasonal average computed with grouped aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.feed import current_rows, signed
from martkit.sources.sinks import stage
from martkit.sources.tables import read_table

# Smoothing weight (in rows) that pulls per-item and per-customer refund rates to the overall rate.
PRIOR_ROWS = 20.0


def _with_rate(lines: DataFrame, key: str, prior: float, name: str) -> DataFrame:
    """Refund rate and row count of the line's ``key`` over all training lines but the line itself."""
    seen = lines.filter(F.col("train") & F.col(key).isNotNull()).groupBy(key) \
        .agg(F.sum("label").alias("_r"), F.count(F.lit(1)).alias("_n"))
    own = F.col("train").cast("int")
    others = F.greatest(F.coalesce(F.col("_n"), F.lit(0)) - own, F.lit(0))
    refunds = F.when(F.col("_n").isNull(), 0.0).otherwise(F.col("_r") - own * F.col("label"))
    return lines.join(seen, key, "left") \
        .withColumn(name, (refunds + F.lit(prior * PRIOR_ROWS)) / (others + F.lit(PRIOR_ROWS))) \
        .withColumn(f"{name}_log_rows", F.log1p(others)).drop("_r", "_n")


def refund_examples(current: DataFrame) -> DataFrame:
    """Labelled order lines: label 1 for refunded rows; time and size features."""
    return current.filter(F.col("event_at").isNotNull()).select(
        "uniq_id", "item_id", "customer_id", "event_at", "quantity", "payment_amount",
        (F.col("status") == "refunded").cast("double").alias("label"),
        F.dayofweek("event_at").cast("double").alias("weekday"),
        F.hour("event_at").cast("double").alias("hour"),
        F.log1p(F.greatest(F.coalesce(F.col("payment_amount"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("double").alias("qty"))


def refund_propensity(current: DataFrame, holdout_from: dt.datetime | None = None) -> tuple[DataFrame, float]:
    """Probability that each order line is refunded, and the area under ROC over held-out lines.

    Lines before ``holdout_from`` (default: the last fifth of the time span) train the model; the others are
    marked ``held_out``. Item and customer refund rates are learned from training lines, and never from the
    line that they describe. Lines without an event time are left out.
    """
    examples = stage(refund_examples(current))
    if holdout_from is None:
        lo, hi = examples.agg(F.min("event_at"), F.max("event_at")).first()
        holdout_from = lo + (hi - lo) * 4 / 5
    cut = F.lit(holdout_from.isoformat(sep=" ")).cast("timestamp_ntz")
    examples = examples.withColumn("train", F.col("event_at") < cut)
    prior = examples.filter("train").agg(F.avg("label")).first()[0] or 0.0
    # Training, the held-out test and the result all read the rated lines.
    rated = stage(_with_rate(_with_rate(examples, "item_id", prior, "item_rate"), "customer_id", prior, "cust_rate"))

    cols = ["item_rate", "cust_rate", "item_rate_log_rows", "cust_rate_log_rows", "weekday", "hour",
            "log_amount", "qty"]
    lines = VectorAssembler(inputCols=cols, outputCol="features").transform(rated)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01) \
        .fit(lines.filter("train"))
    scored = model.transform(lines)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored.filter("not train"))
    result = scored.select("uniq_id", "item_id", "customer_id", "event_at", F.col("label").cast("int").alias("refunded"),
                           vector_to_array("probability")[1].alias("refund_probability"),
                           (~F.col("train")).alias("held_out"))
    return result, auc


def daily_item_quantity(current: DataFrame) -> DataFrame:
    """Net quantity per item and day (refunds negative), with sales whose customer isn't known."""
    return current.filter(F.col("event_at").isNotNull()).groupBy("item_id", F.to_date("event_at").alias("date_id")) \
        .agg(F.sum(signed("quantity")).cast("long").alias("quantity"))


def demand_forecast(daily: DataFrame, last_day: dt.date, weeks: int = 4, horizon: int = 7) -> DataFrame:
    """Forecast of each item's daily quantity for the ``horizon`` days after ``last_day``.

    The forecast blends the item's mean for the same weekday over the last
    ``weeks`` weeks with its overall daily mean over them (days without sales
    count as 0).
    """
    start = last_day - dt.timedelta(days=7 * weeks - 1)
    window = daily.filter((F.col("date_id") >= F.lit(start)) & (F.col("date_id") <= F.lit(last_day)))
    by_weekday = window.groupBy("item_id", F.dayofweek("date_id").alias("weekday")) \
        .agg((F.sum("quantity") / F.lit(weeks)).alias("weekday_mean"))
    overall = window.groupBy("item_id").agg((F.sum("quantity") / F.lit(7 * weeks)).alias("daily_mean"))
    days = overall.select("item_id", "daily_mean", F.explode(F.sequence(
        F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=horizon)))).alias("forecast_date"))
    return days.withColumn("weekday", F.dayofweek("forecast_date")) \
        .join(by_weekday, ["item_id", "weekday"], "left") \
        .select("item_id", "forecast_date",
                (0.5 * F.coalesce(F.col("weekday_mean"), F.lit(0.0)) + 0.5 * F.col("daily_mean"))
                .cast("double").alias("forecast_quantity"))


def refund_propensity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every shipped order line with the probability that it is refunded later."""
    result, _ = refund_propensity(current_rows(read_table(spark, source_dir, "order_feed")))
    return result.filter("refunded = 0").drop("refunded")


def item_demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next week's daily quantity per item, after the last day with sales."""
    daily = daily_item_quantity(current_rows(read_table(spark, source_dir, "order_feed")))
    last_day = daily.agg(F.max("date_id")).first()[0]
    return demand_forecast(daily, last_day)
