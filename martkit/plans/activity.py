"""Jobs over the daily activity report (``activity_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.dedup import latest_per_key, null_count
from martkit.operators.ordered import Sort, ordered_scan
from martkit.sources.tables import read_table

ACTIVITY_COLUMNS = ["uniq_id", "report_date", "event_at", "action_id", "customer_id", "quantity"]
PURCHASE_ACTION = 6
SESSION_GAP_MINUTES = 30


def dedup_activity(activity: DataFrame) -> DataFrame:
    """One row per ``uniq_id``: greatest report date, then fewest NULL fields."""
    order = [F.col("report_date"), -null_count(ACTIVITY_COLUMNS), "event_at", "customer_id",
             "action_id", "quantity"]
    return latest_per_key(activity.select(*ACTIVITY_COLUMNS), ["uniq_id"], order)


def daily_mart(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.to_date("event_at").alias("day"), "action_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").cast("long").alias("quantity"))


def funnel_daily(rows: DataFrame) -> DataFrame:
    """Distinct customers per day with each action type, and step 3 over step 1."""
    steps = [F.count_distinct(F.when(F.col("action_id") == k, F.col("customer_id"))).alias(f"step_{k}")
             for k in range(1, 7)]
    return rows.filter(F.col("customer_id").isNotNull()) \
        .groupBy(F.to_date("event_at").alias("day")).agg(*steps) \
        .withColumn("conversion", F.try_divide(F.col("step_3").cast("double"), F.col("step_1").cast("double")))


def sessions(rows: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per customer, split where more than ``gap_minutes`` pass between events.

    Both passes are skew-safe ordered scans, so a customer holding a large
    share of all events is spread over many tasks.
    """
    events = rows.filter(F.col("customer_id").isNotNull() & F.col("event_at").isNotNull()) \
        .select("customer_id", "event_at", "uniq_id", "action_id")
    order = [Sort("event_at"), Sort("uniq_id")]
    with_prev = ordered_scan(events, ["customer_id"], order, lag_cols=["event_at"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_event_at"), F.col("event_at"))
    starts = with_prev.withColumn(
        "_start", (F.col("prev_event_at").isNull() | (gap > gap_minutes * 60 * 1_000_000)).cast("long")) \
        .select("customer_id", "event_at", "uniq_id", "action_id", "_start")
    numbered = ordered_scan(starts, ["customer_id"], order, sum_cols=["_start"])
    return numbered.groupBy("customer_id", F.col("running__start").alias("_session")).agg(
        F.min("event_at").alias("session_start"), F.max("event_at").alias("session_end"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("action_id") == PURCHASE_ACTION).alias("purchases")).drop("_session")


def _activity(spark, source_dir):
    return dedup_activity(read_table(spark, source_dir, "activity_feed"))


def activity_daily_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_mart(_activity(spark, source_dir))


def activity_funnel_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel_daily(_activity(spark, source_dir))


def activity_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions(_activity(spark, source_dir))
