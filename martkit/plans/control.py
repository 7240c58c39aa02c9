"""Control totals: do the finished marts still hold what their sources hold?"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.checks import RESULT_COLUMNS, check_value
from martkit.plans.feed import current_rows, sales_fact_daily_job, signed
from martkit.plans.orders import order_status_from_log
from martkit.plans.rfm import DEFAULT_AS_OF, rfm_monetary_scores_job, rfm_segments_mart_job
from martkit.plans.shipping import shipping_datamart_job
from martkit.session import new_run_dir
from martkit.sources.sinks import stage
from martkit.sources.tables import read_table


def control_totals(spark: SparkSession, totals: dict[str, tuple[DataFrame, str, DataFrame, str]], tolerance: float) -> DataFrame:
    """One blocking check per total: an aggregate of a mart against an aggregate of its source.

    ``totals`` gives for each check's name the mart, its SQL expression, the source and its expression. A sum over no
    values counts as 0.
    """
    checks = [check_value(spark, name, f"SELECT coalesce({observed}, 0) FROM {{mart}}",
                          float(source.select(F.coalesce(F.expr(expected), F.lit(0))).first()[0]), tolerance, True, mart=mart)
              for name, (mart, observed, source, expected) in totals.items()]
    return reduce(DataFrame.unionByName, checks)


def mart_control_totals_job(spark: SparkSession, source_dir: str, tolerance: float = 0.01, as_of: dt.datetime = DEFAULT_AS_OF,
                            log_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Build the sales, RFM and shipping marts, compare them with their sources and log the outcomes under a run id."""
    table = lambda name: read_table(spark, source_dir, name)
    sales = sales_fact_daily_job(spark, source_dir)
    rows = stage(current_rows(table("order_feed")).select(signed("quantity").alias("quantity"), signed("payment_amount").alias("amount")))
    closed = order_status_from_log(table("shop_orders"), table("order_status_log")) \
        .filter((F.col("status") == "Closed") & (F.col("order_ts") < F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")))
    shipments, wide = stage(shipping_datamart_job(spark, source_dir)), table("shipping_wide")
    results = control_totals(spark, {
        "sales_quantity": (sales, "sum(quantity)", rows, "sum(quantity)"),
        "sales_revenue": (sales, "sum(payment_amount)", rows, "sum(amount)"),
        "rfm_shoppers": (rfm_segments_mart_job(spark, source_dir, as_of), "count(*)", table("shoppers"), "count(*)"),
        "rfm_revenue": (rfm_monetary_scores_job(spark, source_dir, as_of), "sum(monetary)", closed, "sum(cost)"),
        "shipments": (shipments, "count(*)", wide, "count(DISTINCT shipping_id)"),
        "shipments_with_profit": (shipments, "count(profit)", wide, "count(DISTINCT shipping_id)"),
    }, tolerance)
    run_id, log_path = run_id or uuid.uuid4().hex, log_path or f"{new_run_dir(spark, 'mart_control_totals')}/check_results"
    results.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).filter(F.col("run_id") == run_id).select(*RESULT_COLUMNS)
