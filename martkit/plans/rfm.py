"""Recency, frequency and monetary (RFM) scoring of shoppers.

Metrics come from one aggregate per shopper over closed orders up to a
cut-off. Scores are table-wide equal-count buckets (the semantics of
``ntile(5)`` over the whole customer base, worst first, ties by ascending
shopper id), computed with ``equal_count_scores`` so no step sorts the whole
customer base in one task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.checks import blocking_failures
from martkit.operators.ordered import Sort, equal_count_scores
from martkit.plans.orders import is_closed, order_status_from_log, rfm_source_checks
from martkit.session import new_run_dir
from martkit.sources.sinks import read_if_written
from martkit.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2025, 3, 1)
BUCKETS = 5

RECENCY_ORDER = [Sort("recency_days", descending=True, nulls_first=True), Sort("shopper_id")]
FREQUENCY_ORDER = [Sort("frequency"), Sort("shopper_id")]
MONETARY_ORDER = [Sort("monetary"), Sort("shopper_id")]


def _as_of_literal(as_of: dt.datetime):
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def rfm_metrics(shoppers: DataFrame, counted_orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """recency_days, frequency and monetary for every shopper from ``counted_orders``.

    ``counted_orders`` are the orders that count (already filtered by status);
    orders at or after ``as_of`` and orders of unknown shoppers are ignored.
    """
    cut = _as_of_literal(as_of)
    per_shopper = counted_orders.filter(F.col("shopper_id").isNotNull() & (F.col("order_ts") < cut)) \
        .groupBy("shopper_id").agg(F.max("order_ts").alias("_last"), F.count(F.lit(1)).alias("_n"),
                                   F.sum("cost").alias("_spend"))
    return shoppers.select("shopper_id").join(per_shopper, "shopper_id", "left").select(
        "shopper_id",
        F.datediff(F.to_date(cut), F.to_date("_last")).cast("long").alias("recency_days"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("frequency"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(18,2)").alias("monetary"))


def closed_shop_orders(orders: DataFrame) -> DataFrame:
    """Orders whose stored status, trimmed, is 'closed' in any case."""
    return orders.filter(is_closed())


def score(metrics: DataFrame, which: str, materialize: bool = True) -> DataFrame:
    """``r_score``, ``f_score`` or ``m_score`` (1..5, 5 best) for every row of ``metrics``."""
    order = {"r": RECENCY_ORDER, "f": FREQUENCY_ORDER, "m": MONETARY_ORDER}[which]
    return equal_count_scores(metrics, order, BUCKETS, f"{which}_score", materialize=materialize)


def all_scores(metrics: DataFrame) -> DataFrame:
    """Metrics with the three scores (metrics are checkpointed once and shared by the three scans)."""
    metrics = metrics.select("shopper_id", "recency_days", "frequency", "monetary").checkpoint(eager=True)
    r = score(metrics.select("shopper_id", "recency_days"), "r", False).select("shopper_id", "r_score")
    f = score(metrics.select("shopper_id", "frequency"), "f", False).select("shopper_id", "f_score")
    m = score(metrics.select("shopper_id", "monetary"), "m", False).select("shopper_id", "m_score")
    return metrics.join(r, "shopper_id").join(f, "shopper_id").join(m, "shopper_id")


def log_status_metrics(shoppers: DataFrame, orders: DataFrame, status_log: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Metrics over orders whose status, taken from the status history, is Closed."""
    current = order_status_from_log(orders, status_log)
    return rfm_metrics(shoppers, current.filter(F.col("status") == "Closed"), as_of)


def segments(scored: DataFrame) -> DataFrame:
    """The mart's shape: the three scores and their digits as a segment text."""
    return scored.select(
        "shopper_id", F.col("r_score").alias("recency"), F.col("f_score").alias("frequency"),
        F.col("m_score").alias("monetary_value"),
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("segment"))


def segment_distribution(scored: DataFrame) -> DataFrame:
    """Shoppers, share and average spend per (r, f, m) combination."""
    total = scored.count()
    return scored.groupBy("r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("shoppers"), F.avg(F.col("monetary").cast("double")).alias("avg_monetary")) \
        .select("r_score", "f_score", "m_score", "shoppers",
                (F.col("shoppers") / F.lit(total)).alias("share"), "avg_monetary")


def city_summary(scored: DataFrame, shoppers: DataFrame, cities: DataFrame) -> DataFrame:
    """Champions (5-5-5) and dormant (r=1) shoppers per city; unknown cities form one row."""
    located = scored.join(shoppers.select("shopper_id", "city_id"), "shopper_id") \
        .join(cities.select("city_id", "city_name", "region_name"), "city_id", "left") \
        .withColumn("city_id", F.when(F.col("city_name").isNotNull(), F.col("city_id")))
    champion = (F.col("r_score") == 5) & (F.col("f_score") == 5) & (F.col("m_score") == 5)
    return located.groupBy("city_id", "city_name", "region_name").agg(
        F.count(F.lit(1)).alias("shoppers"), F.count_if(champion).alias("champions"),
        F.count_if(F.col("r_score") == 1).alias("dormant")) \
        .withColumn("champion_share", F.col("champions") / F.col("shoppers"))


def kmeans_segments(metrics: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behaviour groups by k-means over standardized recency, frequency and monetary value.

    Shoppers without a counted order have no recency; they take one day more
    than the longest observed recency, so they sit with the least recent.
    """
    worst = metrics.agg(F.max("recency_days")).first()[0]
    filled = metrics.withColumn("_r", F.coalesce(F.col("recency_days"), F.lit((worst or 0) + 1)).cast("double")) \
        .withColumn("_f", F.col("frequency").cast("double")).withColumn("_m", F.col("monetary").cast("double"))
    features = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(filled)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True) \
        .fit(features).transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "shopper_id", "recency_days", "frequency", "monetary", F.col("cluster").cast("int"))


# ---------------------------------------------------------------- jobs

def _inputs(spark, source_dir):
    return (read_table(spark, source_dir, "shoppers"), read_table(spark, source_dir, "shop_orders"))


def rfm_raw_metrics_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shoppers, orders = _inputs(spark, source_dir)
    return rfm_metrics(shoppers, closed_shop_orders(orders), as_of)


def _scores_to_table(spark, source_dir, which, column, as_of, output, from_log=False):
    shoppers, orders = _inputs(spark, source_dir)
    metrics = log_status_metrics(shoppers, orders, read_table(spark, source_dir, "order_status_log"), as_of) \
        if from_log else rfm_metrics(shoppers, closed_shop_orders(orders), as_of)
    scored = score(metrics.select("shopper_id", column), which)
    output = output or f"{new_run_dir(spark, 'rfm_scores')}/{column}"
    scored.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def rfm_recency_scores_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           output: str | None = None) -> DataFrame:
    """The mart's recency scores as a table of their own; order status comes from the status history."""
    return _scores_to_table(spark, source_dir, "r", "recency_days", as_of, output, from_log=True)


def rfm_frequency_scores_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             output: str | None = None) -> DataFrame:
    """Frequency scores, written as the frequency table the mart reads."""
    return _scores_to_table(spark, source_dir, "f", "frequency", as_of, output)


def rfm_monetary_scores_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            output: str | None = None) -> DataFrame:
    """Monetary scores, written as the monetary table the mart reads."""
    return _scores_to_table(spark, source_dir, "m", "monetary", as_of, output)


def rfm_source_quality_job(spark: SparkSession, source_dir: str, results_path: str | None = None,
                           run_id: str | None = None, fail_on_blocking: bool = False) -> DataFrame:
    """Source checks for the mart, appended to a results table under a run id.

    With ``fail_on_blocking`` the run raises when a blocking check fails.
    """
    shoppers, orders = _inputs(spark, source_dir)
    results = rfm_source_checks(orders, shoppers, read_table(spark, source_dir, "order_status_log"))
    run_id = run_id or uuid.uuid4().hex
    results_path = results_path or f"{new_run_dir(spark, 'rfm_source_quality')}/check_results"
    results.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(results_path)
    stored = spark.read.parquet(results_path).filter(F.col("run_id") == run_id).drop("run_id")
    if fail_on_blocking:
        failed = blocking_failures(stored)
        if failed:
            raise RuntimeError(f"blocking checks failed: {', '.join(failed)}")
    return stored


# Blocking checks whose failing orders are set aside instead of stopping the mart.
SET_ASIDE = {"orders_shopper_not_null", "orders_shopper_known"}


def rfm_segments_mart_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          mart_path: str | None = None, results_path: str | None = None) -> DataFrame:
    """The RFM mart, one row per shopper, replaced as a whole.

    Logs the source checks first. Orders without a known shopper are stored
    apart, and the mart is built from the others. When any other blocking check
    fails nothing is written and the mart stays as it was (an empty frame is
    returned when it never existed).
    """
    base = new_run_dir(spark, "rfm_segments_mart")
    mart_path = mart_path or f"{base}/mart"
    results = rfm_source_quality_job(spark, source_dir, results_path or f"{base}/check_results")
    shoppers, orders = _inputs(spark, source_dir)
    if set(blocking_failures(results)) - SET_ASIDE:
        mart = read_if_written(spark, mart_path)
        if mart is None:
            return spark.createDataFrame([], "shopper_id bigint, recency bigint, frequency bigint, "
                                             "monetary_value bigint, segment string")
        return mart
    orders.join(shoppers.select("shopper_id"), "shopper_id", "left_anti").write.parquet(f"{base}/orders_set_aside")
    metrics = log_status_metrics(shoppers, orders, read_table(spark, source_dir, "order_status_log"), as_of)
    staged = f"{base}/staged-{uuid.uuid4().hex}"
    segments(all_scores(metrics)).write.parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(mart_path)
    return spark.read.parquet(mart_path)


def rfm_segment_distribution_job(spark: SparkSession, source_dir: str,
                                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shoppers, orders = _inputs(spark, source_dir)
    metrics = log_status_metrics(shoppers, orders, read_table(spark, source_dir, "order_status_log"), as_of)
    return segment_distribution(all_scores(metrics))


def rfm_city_summary_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shoppers, orders = _inputs(spark, source_dir)
    metrics = log_status_metrics(shoppers, orders, read_table(spark, source_dir, "order_status_log"), as_of)
    return city_summary(all_scores(metrics), shoppers, read_table(spark, source_dir, "cities"))


def rfm_kmeans_segments_job(spark: SparkSession, source_dir: str, k: int = 4,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shoppers, orders = _inputs(spark, source_dir)
    return kmeans_segments(rfm_metrics(shoppers, closed_shop_orders(orders), as_of), k)


def rfm_scores_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All three scores per shopper over closed orders of the shop database (no gate)."""
    shoppers, orders = _inputs(spark, source_dir)
    return segments(all_scores(rfm_metrics(shoppers, closed_shop_orders(orders), as_of)))
