"""Jobs over the shop's orders and their status history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.text import clean_status, strip_ws, title_status
from martkit.operators import checks as C
from martkit.operators.dedup import latest_per_key
from martkit.operators.ordered import Sort, ordered_scan
from martkit.session import new_run_dir
from martkit.sources.tables import read_table, table_path, typed_scan

ORDER_STATUSES = ("Open", "Paid", "Shipping", "Closed", "Cancelled")

# Declared schema of the shop database's orders table.
SHOP_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("shopper_id", T.LongType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("cost", T.DecimalType(18, 2)),
    T.StructField("payment", T.DecimalType(18, 2)),
    T.StructField("bonus_payment", T.DecimalType(18, 2)),
])


def is_closed(status_col="status"):
    """Status, trimmed, equals 'closed' in any case."""
    return clean_status(status_col) == "closed"


def hours_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3.6e9


# ---------------------------------------------------------------- checks

def order_key_unique_check(orders: DataFrame) -> DataFrame:
    return C.run_checks(orders, [C.UniqueCheck("orders_order_id_unique", ["order_id"], blocking=True)])


def order_status_domain_check(orders: DataFrame) -> DataFrame:
    return C.run_checks(orders, [C.in_domain("orders_status_domain", F.col("status"), ORDER_STATUSES,
                                             blocking=False)])


def order_shopper_reference_check(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    return C.run_checks(orders, [C.ReferenceCheck("orders_shopper_known", "shopper_id", shoppers,
                                                  "shopper_id", blocking=True)])


# The condition behind closed_orders_balanced: no closed order is unpaid or unbalanced.
CLOSED_ORDERS_BALANCED_SQL = """
SELECT count_if(lower(regexp_replace(status, '^\\\\s+|\\\\s+$', '')) = 'closed'
                AND (payment IS NULL OR payment + bonus_payment <> cost)) = 0 AS balanced
FROM {orders}
"""


def payment_balance_check(spark: SparkSession, orders: DataFrame) -> DataFrame:
    return C.check_sql(spark, "closed_orders_balanced", CLOSED_ORDERS_BALANCED_SQL,
                       blocking=False, orders=orders)


def rfm_source_checks(orders: DataFrame, shoppers: DataFrame, status_log: DataFrame) -> DataFrame:
    """The checks the RFM mart needs to pass, one outcome row each."""
    suite = [
        C.not_null("orders_id_not_null", ["order_id"], blocking=True),
        C.UniqueCheck("orders_id_unique", ["order_id"], blocking=True),
        C.not_null("orders_ts_not_null", ["order_ts"], blocking=True),
        C.not_null("orders_shopper_not_null", ["shopper_id"], blocking=True),
        C.ReferenceCheck("orders_shopper_known", "shopper_id", shoppers, "shopper_id", blocking=True),
        C.in_domain("orders_status_domain", clean_status("status"),
                    [s.lower() for s in ORDER_STATUSES], blocking=False),
        C.in_range("orders_cost_nonnegative", F.col("cost"), low=0, blocking=False),
        C.RowCheck("orders_payment_balanced", F.col("payment").isNotNull()
                   & (F.col("payment") + F.col("bonus_payment") != F.col("cost")), blocking=False),
    ]
    log_suite = [C.ReferenceCheck("log_order_known", "order_id", orders, "order_id", blocking=False)]
    return C.run_checks(orders, suite).unionByName(C.run_checks(status_log, log_suite))


# ---------------------------------------------------------------- status

def order_status_from_log(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Orders with the status of their latest log row; orders without log keep their own."""
    latest = latest_per_key(status_log.select("order_id", "changed_at", "log_id", "status"),
                            ["order_id"], ["changed_at", "log_id"]) \
        .select("order_id", F.col("status").alias("_log_status"))
    joined = orders.join(latest, "order_id", "left")
    return joined.select(
        "order_id", "shopper_id", "order_ts",
        F.when(F.col("_log_status").isNotNull(), F.col("_log_status"))
        .otherwise(title_status("status")).alias("status"),
        "cost", "payment", "bonus_payment",
        F.when(F.col("_log_status").isNotNull(), F.lit("log")).otherwise(F.lit("table"))
        .alias("status_source"))


def status_transition_matrix(status_log: DataFrame) -> DataFrame:
    """Counts of consecutive status pairs per order, flagging pairs the order flow forbids."""
    once = status_log.groupBy("order_id", "status", "changed_at").agg(F.min("log_id").alias("log_id"))
    w = Window.partitionBy("order_id").orderBy("changed_at", "log_id")
    pairs = once.select("order_id", F.lag("status").over(w).alias("from_status"),
                        F.col("status").alias("to_status"))
    forward = F.col("from_status").isNull() & (F.col("to_status") == "Open") \
        | (F.col("from_status") == "Open") & (F.col("to_status") == "Paid") \
        | (F.col("from_status") == "Paid") & (F.col("to_status") == "Shipping") \
        | (F.col("from_status") == "Shipping") & (F.col("to_status") == "Closed") \
        | F.col("from_status").isin("Open", "Paid", "Shipping") & (F.col("to_status") == "Cancelled")
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")) \
        .withColumn("allowed", F.coalesce(forward, F.lit(False)))


def order_cycle_times(status_log: DataFrame) -> DataFrame:
    """Hours from opening to the first paid, shipping and closed status, and cancellation."""
    def first(status):
        return F.min(F.when(F.col("status") == status, F.col("changed_at")))

    per_order = status_log.groupBy("order_id").agg(
        first("Open").alias("opened_at"), first("Paid").alias("_paid"),
        first("Shipping").alias("_shipping"), first("Closed").alias("_closed"),
        (F.count_if(F.col("status") == "Cancelled") > 0).alias("cancelled"))
    return per_order.filter(F.col("opened_at").isNotNull()).select(
        "order_id", "opened_at",
        hours_between(F.col("opened_at"), F.col("_paid")).alias("hours_to_paid"),
        hours_between(F.col("opened_at"), F.col("_shipping")).alias("hours_to_shipping"),
        hours_between(F.col("opened_at"), F.col("_closed")).alias("hours_to_closed"),
        "cancelled")


# ---------------------------------------------------------------- cohorts and windows

def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first closed order and how many order again in later months."""
    active = orders.filter(is_closed() & F.col("shopper_id").isNotNull()) \
        .select("shopper_id", F.trunc(F.to_date("order_ts"), "month").alias("month")).distinct()
    cohort = active.groupBy("shopper_id").agg(F.min("month").alias("cohort_month"))
    per_month = active.join(cohort, "shopper_id").withColumn(
        "months_after", F.months_between("month", "cohort_month").cast("long"))
    counts = per_month.groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("active_shoppers"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "active_shoppers", "cohort_size",
        (F.col("active_shoppers") / F.col("cohort_size")).alias("retention"))


def shopper_order_rank(orders: DataFrame) -> DataFrame:
    """Each shopper's orders numbered in time and ranked by cost (skew-safe)."""
    own = orders.filter(F.col("shopper_id").isNotNull()).select("order_id", "shopper_id", "order_ts", "cost")
    seq = ordered_scan(own, ["shopper_id"], [Sort("order_ts"), Sort("order_id")]).select(
        "order_id", "shopper_id", "cost", (F.col("_pos") + 1).alias("order_seq"),
        F.col("_group_rows").alias("orders"))
    costs = own.groupBy("shopper_id", "cost").agg(F.count(F.lit(1)).alias("ties"))
    ranks = ordered_scan(costs, ["shopper_id"], [Sort("cost", descending=True)], sum_cols=["ties"]) \
        .select("shopper_id", "cost", (F.col("_pos") + 1).alias("cost_dense_rank"),
                (F.col("running_ties") - F.col("ties") + 1).alias("cost_rank"))
    return seq.join(ranks, ["shopper_id", "cost"]).select(
        "order_id", "shopper_id", F.col("order_seq").cast("long"), F.col("cost_rank").cast("long"),
        F.col("cost_dense_rank").cast("long"), F.col("orders").cast("long"))


def days_between_orders(orders: DataFrame) -> DataFrame:
    """Each order's previous and next order of the same shopper and days since the previous."""
    own = orders.filter(F.col("shopper_id").isNotNull()).select("order_id", "shopper_id", "order_ts")
    scanned = ordered_scan(own, ["shopper_id"], [Sort("order_ts"), Sort("order_id")],
                           lag_cols=["order_id", "order_ts"], lead_cols=["order_id"], first_cols=["order_ts"])
    return scanned.select(
        "order_id", "shopper_id", F.col("prev_order_id"), F.col("next_order_id"),
        F.datediff(F.to_date("order_ts"), F.to_date("prev_order_ts")).cast("long").alias("days_since_prev"),
        F.col("first_order_ts"))


def shopper_running_spend(orders: DataFrame) -> DataFrame:
    """Running, 3-order moving and total spend of each shopper over closed orders."""
    closed = orders.filter(is_closed() & F.col("shopper_id").isNotNull()) \
        .select("order_id", "shopper_id", "order_ts", "cost")
    scanned = ordered_scan(closed, ["shopper_id"], [Sort("order_ts"), Sort("order_id")],
                           sum_cols=["cost"], lag_cols=["cost"])
    window_sum = F.col("cost") + F.coalesce(F.col("prev_cost"), F.lit(0)) \
        + F.coalesce(F.col("prev2_cost"), F.lit(0))
    window_rows = 1 + F.col("prev_cost").isNotNull().cast("int") + F.col("prev2_cost").isNotNull().cast("int")
    return scanned.select(
        "order_id", "shopper_id",
        F.col("running_cost").cast("decimal(28,2)").alias("running_spend"),
        (window_sum.cast("double") / window_rows).alias("moving_avg_3"),
        F.col("total_cost").cast("decimal(28,2)").alias("shopper_total"))


def order_payment_gaps(orders: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to their cost, or whose amounts are impossible."""
    reason = F.when(F.col("cost") < 0, "negative_cost") \
        .when(F.col("payment").isNull(), "missing_payment") \
        .when(F.col("payment") + F.col("bonus_payment") != F.col("cost"), "unbalanced")
    return orders.select(
        "order_id", "shopper_id", "cost", "payment", "bonus_payment",
        (F.col("cost") - F.col("payment") - F.col("bonus_payment")).cast("decimal(20,2)").alias("gap"),
        reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- SQL reports

# Monthly revenue of closed orders per city and its share of the month.
MONTHLY_CITY_REVENUE_SQL = """
WITH closed AS (
    SELECT o.order_id, o.shopper_id, o.cost, trunc(CAST(o.order_ts AS DATE), 'MM') AS month
    FROM {orders} o
    WHERE lower(regexp_replace(o.status, '^\\\\s+|\\\\s+$', '')) = 'closed'
      AND (:date_from IS NULL OR o.order_ts >= :date_from)
      AND (:date_to IS NULL OR o.order_ts < :date_to)
),
located AS (
    SELECT c.month, c.cost, ci.city_id, ci.city_name
    FROM closed c
    LEFT JOIN {shoppers} s ON s.shopper_id = c.shopper_id
    LEFT JOIN {cities} ci ON ci.city_id = s.city_id
),
per_city AS (
    SELECT month, city_id, first(city_name) AS city_name, count(*) AS orders, sum(cost) AS revenue
    FROM located
    GROUP BY month, city_id
)
SELECT month, city_id, city_name, orders,
       CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(revenue AS DOUBLE) / orders AS avg_cost,
       try_divide(CAST(revenue AS DOUBLE),
                  CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE)) AS month_share
FROM per_city
"""


def monthly_city_revenue(spark: SparkSession, orders: DataFrame, shoppers: DataFrame,
                         cities: DataFrame, date_from=None, date_to=None) -> DataFrame:
    return spark.sql(MONTHLY_CITY_REVENUE_SQL, args={"date_from": date_from, "date_to": date_to},
                     orders=orders, shoppers=shoppers, cities=cities)


def closed_orders_of_month(orders: DataFrame, month: dt.date) -> DataFrame:
    start, end = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (month, (month + dt.timedelta(days=31)).replace(day=1)))
    return orders.filter(is_closed() & (F.col("order_ts") >= start) & (F.col("order_ts") < end)) \
        .withColumn("status", F.lit("Closed")).select(*[f.name for f in SHOP_ORDERS_SCHEMA.fields])


def store_named_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Write or replace the catalog table ``name`` at ``location``; return what was stored."""
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


# ---------------------------------------------------------------- jobs

def _orders(spark, source_dir):
    return read_table(spark, source_dir, "shop_orders")


def order_key_unique_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_key_unique_check(_orders(spark, source_dir))


def order_status_domain_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_domain_check(_orders(spark, source_dir))


def order_shopper_reference_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_shopper_reference_check(_orders(spark, source_dir),
                                         read_table(spark, source_dir, "shoppers"))


def payment_balance_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_balance_check(spark, _orders(spark, source_dir))


def order_status_from_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_from_log(_orders(spark, source_dir), read_table(spark, source_dir, "order_status_log"))


def status_transition_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_transition_matrix(read_table(spark, source_dir, "order_status_log"))


def order_cycle_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_cycle_times(read_table(spark, source_dir, "order_status_log"))


def first_order_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_order_cohorts(_orders(spark, source_dir))


def shopper_order_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shopper_order_rank(_orders(spark, source_dir))


def days_between_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return days_between_orders(_orders(spark, source_dir))


def shopper_running_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shopper_running_spend(_orders(spark, source_dir))


def order_payment_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_payment_gaps(_orders(spark, source_dir))


def monthly_city_revenue_job(spark: SparkSession, source_dir: str, date_from=None,
                             date_to=None) -> DataFrame:
    return monthly_city_revenue(spark, _orders(spark, source_dir), read_table(spark, source_dir, "shoppers"),
                                read_table(spark, source_dir, "cities"), date_from, date_to)


def typed_table_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_scan(spark, table_path(source_dir, "shop_orders"), SHOP_ORDERS_SCHEMA)


def closed_orders_snapshot_job(spark: SparkSession, source_dir: str, month: dt.date | None = None,
                               table_name: str = "closed_orders_snapshot",
                               location: str | None = None) -> DataFrame:
    """Store one month's closed orders (default: the latest month with orders) as a named table."""
    orders = _orders(spark, source_dir)
    if month is None:
        latest = orders.agg(F.max("order_ts")).first()[0]
        month = dt.date(latest.year, latest.month, 1)
    location = location or f"{new_run_dir(spark, 'closed_orders_snapshot')}/{table_name}"
    return store_named_table(spark, closed_orders_of_month(orders, month), table_name, location)


def approx_order_cost_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact order count and approximate quartiles and 95th percentile of cost.

    Each quantile is a cost of that month whose rank is within ``1/accuracy``
    of the requested fraction of the month's orders.
    """
    qs = F.percentile_approx("cost", [0.25, 0.5, 0.75, 0.95], accuracy)
    per_month = orders.filter(F.col("cost").isNotNull()).groupBy(
        F.trunc(F.to_date("order_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), qs.alias("_q"))
    return per_month.select("month", "orders", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                                 for i, name in enumerate(["p25", "p50", "p75", "p95"])])


def approx_order_cost_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_cost_quantiles(_orders(spark, source_dir))
