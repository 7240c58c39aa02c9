"""Which customer action came last before each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.ordered import Sort, ordered_scan
from martkit.plans.activity import dedup_activity
from martkit.plans.feed import current_rows
from martkit.sources.tables import read_table


def last_actions(sales: DataFrame, actions: DataFrame, window_days: int = 7) -> DataFrame:
    """``sales`` with ``action_id`` and ``hours``: the customer's latest action in the window before, NULL without one.

    Sales and actions of a customer are put in one order, and each action gets its number. The number of actions up to a
    sale names the last of them, so the two meet by an equality join, and a customer with very many rows is spread over
    all numbers. Of actions at the same time the greatest ``action_id`` is the last.
    """
    event = lambda df, sale: df.filter("customer_id is not null and event_at is not null").select(
        "customer_id", "event_at", F.lit(sale).alias("is_sale"), F.lit(1 - sale).alias("action"), "uniq_id",
        (F.lit(None).cast("int") if sale else F.col("action_id")).alias("action_id"),
        (F.col("payment_amount") if sale else F.lit(None).cast("double")).alias("payment_amount"))
    events = ordered_scan(event(sales, 1).union(event(actions, 0)), ["customer_id"],
                          [Sort("event_at"), Sort("is_sale"), Sort("action_id"), Sort("uniq_id")], sum_cols=["action"]).checkpoint()
    before = events.filter("is_sale = 0").select("customer_id", "running_action", "action_id", F.col("event_at").alias("acted_at"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("acted_at"), F.col("event_at")) / 1e6
    near = seconds <= window_days * 86_400
    return events.filter("is_sale = 1").drop("action_id").join(before, ["customer_id", "running_action"], "left").select(
        "customer_id", "event_at", "payment_amount", F.when(near, F.col("action_id")).alias("action_id"),
        F.when(near, seconds / 3600).alias("hours"))


def sales_by_last_action(sales: DataFrame) -> DataFrame:
    """Sales per day and last action, with their customers, revenue and the mean time from action to sale."""
    return sales.groupBy(F.to_date("event_at").alias("day"), "action_id").agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("payment_amount"), F.lit(0.0)).alias("revenue"), F.avg("hours").alias("avg_hours"))


def sales_by_last_action_job(spark: SparkSession, source_dir: str, window_days: int = 7) -> DataFrame:
    sales = current_rows(read_table(spark, source_dir, "order_feed")).filter("status = 'shipped'")
    return sales_by_last_action(last_actions(sales, dedup_activity(read_table(spark, source_dir, "activity_feed")), window_days))
