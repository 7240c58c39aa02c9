"""Product reports over the current rows of the order report: best sellers and revenue classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.dedup import top_n_per_key
from martkit.operators.ordered import Sort, ordered_scan, tie_shares
from martkit.plans.feed import current_rows, signed
from martkit.sources.tables import read_table


def top_goods_by_city_month(current: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` items with the greatest net quantity in each city and month of the event.

    Refunds count negative; equal quantities go by the smaller item id. Items without a positive quantity are left out.
    """
    sums = current.filter("event_at is not null and city_id is not null") \
        .groupBy(F.to_date(F.date_trunc("month", "event_at")).alias("month"), "city_id", "item_id") \
        .agg(F.sum(signed("quantity")).cast("long").alias("quantity"), F.sum(signed("payment_amount")).alias("revenue"))
    return top_n_per_key(sums.filter("quantity > 0"), ["month", "city_id"], [F.col("quantity").desc(), F.col("item_id")], n) \
        .select("month", "city_id", "place", "item_id", "quantity", "revenue")


def goods_abc_classes(goods: DataFrame, current: DataFrame) -> DataFrame:
    """Where each product stands in its category by revenue, and whether it is among those that carry most of it.

    Class A products come, in falling order of revenue, before 80% of the category's revenue is reached, class B ones
    before 95%; all others, and all of a category without revenue, are C. Products without a category form one group.
    """
    cents = signed("payment_amount").cast("decimal(18,2)")
    sales = current.groupBy(F.col("item_id").alias("product_id")).agg(F.sum(cents).alias("revenue"))
    valued = goods.select("product_id", "category").join(sales, "product_id", "left") \
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)"))
    ordered = ordered_scan(valued, ["category"], [Sort("revenue", descending=True), Sort("product_id")], sum_cols=["revenue"])
    before, total = F.col("running_revenue") - F.col("revenue"), F.col("total_revenue")
    return tie_shares(ordered, ["category"], "revenue").select(
        "product_id", "category", "revenue", "share_below", "share_at_most",
        F.when(total <= 0, "C").when(before * 100 < total * 80, "A").when(before * 100 < total * 95, "B").otherwise("C")
        .alias("abc_class"))


def top_goods_by_city_month_job(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return top_goods_by_city_month(current_rows(read_table(spark, source_dir, "order_feed")), n)


def goods_abc_classes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return goods_abc_classes(read_table(spark, source_dir, "goods"), current_rows(read_table(spark, source_dir, "order_feed")))
