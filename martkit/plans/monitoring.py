"""Watching the daily order reports: each day's volume and quality against the reports before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.text import clean_status
from martkit.sources.tables import read_table

LEAST_DIFFERENCE = 1e-9


def report_metrics(feed: DataFrame) -> DataFrame:
    """``report_date, metric, value``: five figures for each report, repeated rows counted."""
    share = lambda n: F.col(n) / F.col("rows")
    counts = feed.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("customer_id").isNull()).alias("without_customer"),
        F.count_distinct("uniq_id").alias("ids"), F.count_if(clean_status("status") == "refunded").alias("refunded"),
        F.avg("payment_amount").alias("avg_payment"))
    values = {"rows": F.col("rows").cast("double"), "customer_null_share": share("without_customer"),
              "repeat_share": (F.col("rows") - F.col("ids")) / F.col("rows"), "refund_share": share("refunded"),
              "avg_payment": F.col("avg_payment")}
    return counts.select("report_date", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in values.items()])))


def metric_alerts(metrics: DataFrame, reports: int = 28, deviations: float = 3) -> DataFrame:
    """Each value beside the mean and deviation of the ``reports`` reports before it; far-off values raise an alert.

    Without that many earlier reports there is no baseline and no alert. The window holds one row per report date.
    """
    earlier = Window.partitionBy("metric").orderBy("report_date").rowsBetween(-reports, -1)
    enough = F.count(F.lit(1)).over(earlier) == reports
    difference = F.abs(F.col("value") - F.col("baseline_mean"))
    return metrics.withColumn("baseline_mean", F.when(enough, F.avg("value").over(earlier))) \
        .withColumn("baseline_stddev", F.when(enough, F.stddev_pop("value").over(earlier))) \
        .withColumn("alert", F.coalesce((difference > deviations * F.col("baseline_stddev")) & (difference >= LEAST_DIFFERENCE),
                                        F.lit(False)))


def feed_metric_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_alerts(report_metrics(read_table(spark, source_dir, "order_feed")))
