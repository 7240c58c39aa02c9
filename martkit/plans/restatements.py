"""How each order report changed the daily sales that earlier reports had given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.dedup import latest_per_key
from martkit.operators.ordered import Sort, ordered_scan
from martkit.plans.feed import FEED_COLUMNS, clean_feed, copy_order, signed
from martkit.sources.tables import read_table


def sales_restatements(feed: DataFrame) -> DataFrame:
    """One row per sales day and report that changed the day's quantity or revenue, with both changes and new totals.

    A report's copy of an event takes back what the event's previous copy added and adds its own, maybe on another day.
    Only these differences are summed, so no report's totals are computed anew. Amounts are summed in cents.
    """
    copies = clean_feed(latest_per_key(feed.select(*FEED_COLUMNS), ["report_date", "uniq_id"], copy_order()))
    counts = F.col("event_at").isNotNull() & F.col("customer_id").isNotNull()
    sale = F.when(counts, F.struct(F.to_date("event_at").alias("date_id"), signed("quantity").alias("quantity"),
                                   F.coalesce(signed("payment_amount").cast("decimal(18,2)"), F.lit(0)).alias("revenue")))
    ordered = ordered_scan(copies.select("uniq_id", "report_date", sale.alias("sale")), ["uniq_id"], [Sort("report_date")],
                           lag_cols=["sale"])
    parts = lambda c, sign: F.when(F.col(c).isNotNull(), F.struct(
        F.col(f"{c}.date_id").alias("date_id"), (sign * F.col(f"{c}.quantity")).alias("quantity"),
        (sign * F.col(f"{c}.revenue")).cast("decimal(18,2)").alias("revenue")))
    changes = ordered.select("report_date", F.inline(F.array(parts("sale", 1), parts("prev_sale", -1)))) \
        .filter("date_id is not null").groupBy("date_id", "report_date") \
        .agg(F.sum("quantity").alias("quantity_change"), F.sum("revenue").cast("decimal(18,2)").alias("revenue_change"))
    so_far = Window.partitionBy("date_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)  # one row a report
    return changes.filter("quantity_change != 0 or revenue_change != 0").select(
        "date_id", "report_date", F.datediff("report_date", "date_id").cast("long").alias("lag_days"),
        F.sum("quantity_change").over(so_far).alias("quantity"),
        F.sum("revenue_change").over(so_far).cast("decimal(18,2)").alias("revenue"), "quantity_change", "revenue_change")


def sales_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_restatements(read_table(spark, source_dir, "order_feed"))
