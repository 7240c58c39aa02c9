"""The order backlog: what waited to be paid, shipped or closed at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import clean_status
from martkit.operators.dedup import latest_per_key
from martkit.operators.ordered import Sort, ordered_scan
from martkit.sources.tables import read_table

WAITING = ("Open", "Paid", "Shipping")


def order_backlog_daily(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Per day and status: orders that had it at the day's end, their cost, and since when the oldest had it.

    The last change of a day holds until the day of the order's next change, or until the log ends. Orders that entered
    and left a status on the same days are added up before their days are listed, so the number of days that an order
    waits never multiplies the orders.
    """
    days = latest_per_key(status_log.select("order_id", F.to_date("changed_at").alias("day"), "status", "changed_at", "log_id"),
                          ["order_id", "day"], ["changed_at", "log_id"])
    end = status_log.agg(F.date_add(F.max(F.to_date("changed_at")), 1)).first()[0]
    held = ordered_scan(days, ["order_id"], [Sort("day")], lead_cols=["day"]) \
        .select("order_id", "day", F.initcap(clean_status("status")).alias("status"), "changed_at",
                F.coalesce("next_day", F.lit(end)).alias("until")).filter(F.col("status").isin(*WAITING))
    spans = held.join(orders.select("order_id", "cost"), "order_id", "left").groupBy("status", "day", "until").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("cost").alias("cost"), F.min("changed_at").alias("since"))
    return spans.select("status", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "orders", "cost", "since") \
        .groupBy("day", "status").agg(
            F.sum("orders").alias("orders"), F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(18,2)").alias("cost"),
            F.min("since").alias("oldest_since"))


def order_backlog_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_backlog_daily(read_table(spark, source_dir, "shop_orders"), read_table(spark, source_dir, "order_status_log"))
