"""Jobs over the daily order report (``order_feed``).

Every report repeats rows: within one report, again in later reports (maybe
with a value lost), and late. The current content of the feed is therefore
one row per ``uniq_id``: the copy from the greatest report date; within one
report, the copy with the fewest NULL fields, then the greatest
``(event_at, customer_id, payment_amount)`` with NULLs lowest. Status is
trimmed and lower-cased with NULL (reports from before the column existed)
read as ``shipped``; names are trimmed with case kept.

Facts, marts and dimensions are built from those current rows, either in
full or incrementally, one report at a time, by ``FeedWarehouse``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.text import clean_status, strip_ws
from martkit.operators import checks as C
from martkit.operators.dedup import latest_per_key, null_count, top_n_per_key
from martkit.session import new_run_dir
from martkit.sources import sinks
from martkit.sources.tables import read_table

FEED_COLUMNS = ["uniq_id", "report_date", "event_at", "city_id", "city_name", "customer_id",
                "first_name", "last_name", "item_id", "item_name", "quantity", "payment_amount", "status"]
NAME_COLUMNS = ["city_name", "first_name", "last_name", "item_name"]
FEED_STATUSES = ("shipped", "refunded")


# ---------------------------------------------------------------- current rows

def copy_order() -> list[Column | str]:
    """Order of copies of one ``uniq_id``: the greatest wins."""
    rest = [c for c in FEED_COLUMNS if c not in ("uniq_id", "report_date", "event_at", "customer_id",
                                                  "payment_amount")]
    return ["report_date", -null_count(FEED_COLUMNS), "event_at", "customer_id",
            "payment_amount", *rest]


def dedup_feed(feed: DataFrame) -> DataFrame:
    """One row per ``uniq_id`` by the copy rule (an aggregate, combined map-side)."""
    return latest_per_key(feed.select(*FEED_COLUMNS), ["uniq_id"], copy_order())


def clean_feed(rows: DataFrame) -> DataFrame:
    """Status trimmed and lower-cased (NULL read as 'shipped'); names trimmed, case kept."""
    out = rows.withColumn("status", clean_status("status", null_as="shipped"))
    for c in NAME_COLUMNS:
        out = out.withColumn(c, strip_ws(c))
    return out


def current_rows(feed: DataFrame) -> DataFrame:
    """The feed's current content: deduplicated and cleaned."""
    return clean_feed(dedup_feed(feed))


def signed(c: str) -> Column:
    return F.when(F.col("status") == "refunded", -F.col(c)).otherwise(F.col(c))


def week_start(ts: Column) -> Column:
    """Monday of the date of ``ts``."""
    return F.to_date(F.date_trunc("week", ts))


# ---------------------------------------------------------------- marts over current rows

def sales_fact(current: DataFrame) -> DataFrame:
    """Daily sales by item, customer and city; refunds count negative."""
    return current.filter(F.col("event_at").isNotNull() & F.col("customer_id").isNotNull()) \
        .groupBy(F.to_date("event_at").alias("date_id"), "item_id", "customer_id", "city_id") \
        .agg(F.sum(signed("quantity")).cast("long").alias("quantity"),
             F.sum(signed("payment_amount")).alias("payment_amount"))


def retention_weekly(current: DataFrame) -> DataFrame:
    """Weekly new, returning and refunding customers per item, with their revenue."""
    rows = current.filter(F.col("event_at").isNotNull() & F.col("customer_id").isNotNull()) \
        .withColumn("week_start", week_start(F.col("event_at")))
    shipped = F.col("status") != "refunded"
    per_customer = rows.groupBy("week_start", "item_id", "customer_id").agg(
        F.count_if(shipped).alias("n"),
        F.count_if(~shipped).alias("refund_rows"),
        F.sum(F.when(shipped, F.col("payment_amount"))).alias("revenue"))
    return per_customer.groupBy("week_start", "item_id").agg(
        F.count_if(F.col("n") == 1).alias("new_customers"),
        F.count_if(F.col("n") > 1).alias("returning_customers"),
        F.count_if(F.col("refund_rows") > 0).alias("refunded_customers"),
        F.sum(F.when(F.col("n") == 1, F.col("revenue"))).alias("new_revenue"),
        F.sum(F.when(F.col("n") > 1, F.col("revenue"))).alias("returning_revenue"),
        F.sum("refund_rows").cast("long").alias("refunds"))


def refund_rate_by_item_week(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("event_at").isNotNull())
    refunded = F.col("status") == "refunded"
    return rows.groupBy(week_start(F.col("event_at")).alias("week_start"), "item_id").agg(
        F.count_if(F.col("status") == "shipped").alias("shipped"),
        F.count_if(refunded).alias("refunded"),
        F.coalesce(F.sum(F.when(refunded, F.col("payment_amount"))), F.lit(0.0)).alias("refunded_amount")) \
        .select("week_start", "item_id", "shipped", "refunded",
                F.try_divide(F.col("refunded").cast("double"),
                             (F.col("shipped") + F.col("refunded")).cast("double")).alias("refund_rate"),
                "refunded_amount")


def goods_sales_summary(current: DataFrame) -> DataFrame:
    shipped, refunded = F.col("status") == "shipped", F.col("status") == "refunded"
    return current.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("buyers"),
        F.coalesce(F.sum(F.when(shipped, F.col("quantity"))), F.lit(0)).cast("long").alias("shipped_quantity"),
        F.count_if(refunded).alias("refunds"),
        (F.coalesce(F.sum(F.when(shipped, F.col("payment_amount"))), F.lit(0.0))
         - F.coalesce(F.sum(F.when(refunded, F.col("payment_amount"))), F.lit(0.0))).alias("revenue"),
        F.avg("payment_amount").alias("avg_payment"),
        F.min("event_at").alias("first_at"), F.max("event_at").alias("last_at"))


# Dimensions: key, value columns, and the order of rows that makes one "latest".
DIMENSIONS = {
    "customer": ("customer_id", ["first_name", "last_name", "city_id"]),
    "item": ("item_id", ["item_name"]),
    "city": ("city_id", ["city_name"]),
}
LATEST_ORDER = ["event_at", "report_date", "uniq_id"]


def dimension_candidates(current: DataFrame, which: str) -> DataFrame:
    key, values = DIMENSIONS[which]
    return current.filter(F.col(key).isNotNull()).select(
        key, *values, *[F.col(c).alias(f"_{c}") for c in LATEST_ORDER])


def latest_dimension(candidates: DataFrame, which: str) -> DataFrame:
    """One row per key from its latest candidate (greatest event_at, report_date, uniq_id)."""
    key, _ = DIMENSIONS[which]
    return latest_per_key(candidates, [key], [f"_{c}" for c in LATEST_ORDER])


def dimension(current: DataFrame, which: str) -> DataFrame:
    key, values = DIMENSIONS[which]
    return latest_dimension(dimension_candidates(current, which), which).select(key, *values)


# ---------------------------------------------------------------- report-level views

def redelivery_report(feed: DataFrame) -> DataFrame:
    """Per report: rows, distinct ids, repeats within it, ids seen before and changed copies."""
    content = F.struct(*[c for c in FEED_COLUMNS if c not in ("uniq_id", "report_date")])
    per_id = Window.partitionBy("uniq_id")
    per_copy = Window.partitionBy("uniq_id", "_content")
    copies = feed.select("uniq_id", "report_date", content.alias("_content")).distinct() \
        .withColumn("_id_first", F.min("report_date").over(per_id)) \
        .withColumn("_content_first", F.min("report_date").over(per_copy))
    per_report_id = copies.groupBy("report_date", "uniq_id").agg(
        F.max(F.col("report_date") > F.col("_id_first")).alias("_seen"),
        F.max(F.col("_content_first") < F.col("report_date")).alias("_equal_earlier"))
    ids = per_report_id.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if("_seen").alias("seen_before"),
        F.count_if(F.col("_seen") & ~F.col("_equal_earlier")).alias("changed_copies"))
    rows = feed.groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(ids, "report_date").select(
        "report_date", "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("repeats_within"),
        "seen_before", "changed_copies")


def late_rows_report(feed: DataFrame) -> DataFrame:
    lag_days = F.datediff(F.col("report_date"), F.to_date("event_at"))
    return feed.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag_days > 1).alias("late_rows"),
        F.max(lag_days).cast("long").alias("max_lag_days")) \
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))


def approx_daily_distinct_customers(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per report day (relative standard deviation ``rsd``)."""
    return feed.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def goods_enrich(feed: DataFrame, goods: DataFrame) -> DataFrame:
    """Catalogue attributes for every feed row; fails on a catalogue with repeated keys."""
    repeated = goods.groupBy("product_id").count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError("goods holds a product_id more than once; the join would multiply rows")
    catalogue = goods.select(F.col("product_id").alias("item_id"), strip_ws("product_name").alias("product_name"),
                             "category", "list_price", "vendor_id")
    return feed.select("uniq_id", "report_date", "item_id", "quantity", "payment_amount") \
        .join(catalogue, "item_id", "left") \
        .select("uniq_id", "report_date", "item_id", "quantity", "payment_amount", "product_name",
                "category", "list_price", "vendor_id")


# ---------------------------------------------------------------- checks

def _known_items(feed: DataFrame, goods: DataFrame) -> DataFrame:
    known = goods.select(F.col("product_id").alias("item_id")).distinct().withColumn("_item_known", F.lit(True))
    return feed.join(known, "item_id", "left")


def _status_bad() -> Column:
    return F.col("status").isNotNull() & ~clean_status("status").isin(*FEED_STATUSES)


def batch_checks() -> list:
    """The checks a daily report must pass before it is published."""
    return [
        C.MinRowsCheck("row_count", 1, blocking=True),
        C.ShareCheck("customer_null_share", F.col("customer_id").isNull(), 0.01, blocking=True),
        C.not_null("event_at_not_null", ["event_at"], blocking=False),
        C.RowCheck("quantity_positive", ~(F.col("quantity") > 0), blocking=False),
        C.RowCheck("payment_not_negative", F.col("payment_amount") < 0, blocking=False),
        C.RowCheck("status_domain", _status_bad(), blocking=False),
        C.RowCheck("item_known", F.col("_item_known").isNull(), blocking=False),
    ]


def quarantine_checks() -> list[C.RowCheck]:
    return [
        C.not_null("customer_not_null", ["customer_id"]),
        C.not_null("event_at_not_null", ["event_at"]),
        C.RowCheck("quantity_positive", ~(F.col("quantity") > 0)),
        C.RowCheck("status_domain", _status_bad()),
        C.RowCheck("item_known", F.col("_item_known").isNull()),
    ]


def feed_quarantine(feed: DataFrame, goods: DataFrame) -> DataFrame:
    flagged = C.quarantine(_known_items(feed, goods), quarantine_checks())
    return flagged.select("uniq_id", "report_date", "customer_id", "item_id", "quantity",
                          "failed_checks", "is_good")


def feed_check_suite(feed: DataFrame, goods: DataFrame, cities: DataFrame, run_id: str) -> DataFrame:
    suite = [
        C.not_null("customer_not_null", ["customer_id"], blocking=True),
        C.not_null("event_at_not_null", ["event_at"], blocking=False),
        C.not_null("payment_not_null", ["payment_amount"], blocking=False),
        C.UniqueCheck("uniq_id_unique", ["uniq_id"], blocking=False),
        C.RowCheck("quantity_positive", ~(F.col("quantity") > 0), blocking=False),
        C.RowCheck("status_domain", _status_bad(), blocking=False),
        C.ReferenceCheck("item_known", "item_id", goods, "product_id", blocking=True),
        C.ReferenceCheck("city_known", "city_id", cities, "city_id", blocking=False),
    ]
    return C.run_checks(feed, suite, run_id=run_id)


def feed_not_null_check(feed: DataFrame) -> DataFrame:
    return C.run_checks(feed, [C.not_null("feed_required_not_null",
                                          ["customer_id", "event_at", "payment_amount"], blocking=True)])


def _distinct_text(df: DataFrame, c: str) -> Column:
    """A text form that is equal exactly when the values are equal (0.0 and -0.0 are one value)."""
    from pyspark.sql import types as T_

    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T_.DoubleType, T_.FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def column_profile(df: DataFrame, exact: bool = True) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum (as text) of every column.

    Counts, minima and maxima come from one aggregate. Exact distinct values
    are counted over (column, value) pairs stacked into one narrow column, a
    single two-phase aggregate, instead of one distinct aggregate per column;
    with ``exact=False`` they are HyperLogLog estimates from the same aggregate.
    """
    cols = df.columns
    if not exact:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.count(c).alias(f"_n{i}"), F.approx_count_distinct(c).alias(f"_d{i}"),
                     F.min(c).cast("string").alias(f"_lo{i}"), F.max(c).cast("string").alias(f"_hi{i}")]
        return df.agg(*aggs).select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                     (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                     F.col(f"_d{i}").cast("long").alias("distinct_values"),
                     F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
            for i, c in enumerate(cols)])))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).cast("string").alias(f"_lo{i}"),
                 F.max(c).cast("string").alias(f"_hi{i}")]
    per_column = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"), F.col(f"_lo{i}").alias("min_value"),
                 F.col(f"_hi{i}").alias("max_value")) for i, c in enumerate(cols)])))
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), _distinct_text(df, c).alias("_v")) for i, c in enumerate(cols)])).alias("_s")) \
        .select("_s.*").filter(F.col("_v").isNotNull())
    distinct = stacked.groupBy("_i").agg(F.count_distinct("_v").alias("distinct_values"))
    return per_column.join(distinct, "_i", "left").orderBy("_i").select(
        "column_name", "rows", "nulls", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        "min_value", "max_value")


# ---------------------------------------------------------------- gated publishing

def gate_results(batch: DataFrame, goods: DataFrame, by_report: bool) -> DataFrame:
    """Check results per report date (one scan for all dates when ``by_report``)."""
    rows = _known_items(batch, goods)
    if by_report:
        return C.run_checks(rows, batch_checks(), group_cols=["report_date"])
    return C.run_checks(rows, batch_checks())


class FeedGate:
    """Stages daily reports, checks them, logs outcomes and publishes the ones that pass.

    Tables under ``root``: ``incoming`` (staged batches, kept for replay),
    ``check_log`` (outcomes by report date, with run id) and ``published``
    (the rows that passed), all partitioned by ``report_date``.
    """

    LOG_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), *C.RESULT_SCHEMA.fields,
                               T.StructField("published", T.BooleanType()),
                               T.StructField("report_date", T.DateType())])

    def __init__(self, spark: SparkSession, root: str, feed_schema: T.StructType):
        self.spark, self.root = spark, root
        tag = uuid.uuid4().hex[:12]
        self.incoming, self.log, self.published = (f"feed_incoming_{tag}", f"feed_check_log_{tag}",
                                                   f"feed_published_{tag}")
        body = T.StructType([f for f in feed_schema.fields if f.name != "report_date"]
                            + [T.StructField("report_date", T.DateType())])
        sinks.create_table(spark, self.incoming, body, f"{root}/incoming", ["report_date"])
        sinks.create_table(spark, self.published, body, f"{root}/published", ["report_date"])
        sinks.create_table(spark, self.log, self.LOG_SCHEMA, f"{root}/check_log", ["report_date"])

    def run(self, feed: DataFrame, goods: DataFrame, report_dates: list[dt.date] | None = None,
            run_id: str | None = None) -> DataFrame:
        """Gate the given report dates (all dates when None); returns their log rows."""
        run_id = run_id or uuid.uuid4().hex
        batch = feed if report_dates is None else feed.filter(F.col("report_date").isin(report_dates))
        sinks.replace_partitions(self.spark, self.incoming, batch, "report_date", touched=report_dates,
                                 reads_target=False)
        staged = self.spark.table(self.incoming)
        if report_dates is not None:
            staged = staged.filter(F.col("report_date").isin(report_dates))
        if report_dates is not None and len(report_dates) == 1:
            results = gate_results(staged, goods, by_report=False) \
                .withColumn("report_date", F.lit(report_dates[0]))
        else:
            results = gate_results(staged, goods, by_report=True)
        blocked = F.max((F.col("blocking") & ~F.col("passed")).cast("int")).over(Window.partitionBy("report_date"))
        logged = sinks.stage(results.withColumn("published", blocked == 0).withColumn("run_id", F.lit(run_id)))
        passing = logged.filter("published").select("report_date").distinct()
        if not passing.isEmpty():
            sinks.replace_partitions(self.spark, self.published, staged.join(passing, "report_date", "left_semi"),
                                     "report_date", reads_target=False)
        # The log says "published" only once the rows are there.
        sinks.replace_partitions(self.spark, self.log, logged, "report_date", touched=report_dates,
                                 reads_target=False)
        log = self.spark.table(self.log)
        return log if report_dates is None else log.filter(F.col("report_date").isin(report_dates))


# ---------------------------------------------------------------- incremental warehouse

class FeedWarehouse:
    """The feed's current rows, staging, sales fact, retention mart and dimensions.

    ``load_report(D)`` applies one report incrementally: it replaces staging
    partition D, merges D's rows into the current rows (touching only the
    event days of D's rows and of the copies they replace), recomputes the
    sales fact for those dates and the retention mart for their weeks, and
    upserts the three dimensions. Loading reports one by one, in any order,
    or twice, gives the same tables as ``load_all``.

    History is found by two stored structures instead of being read. ``id_days``
    lists the event days on which an id was ever current, in buckets of ids, so a
    report looks up its own ids only. A dimension keeps the latest ``KEPT_ROWS``
    rows of each key, in buckets of keys: when a later report replaces the row
    that a value came from, the next one is at hand.

    Before the first table changes, a load stores its new current rows and the
    copies they replace, and notes itself as ready in ``load_log``. The next
    load first finishes one that was stopped after that point.
    """

    KEPT_ROWS = 8

    OUTPUTS = ("staging", "sales_fact", "retention", "customer_dim", "item_dim", "city_dim")

    def __init__(self, spark: SparkSession, root: str, outputs: tuple[str, ...] = OUTPUTS, buckets: int = 16):
        """``outputs`` names the tables to maintain besides the current rows (default: all).

        ``buckets`` is the number of partitions of ``id_days`` and of each dimension. It must stay the same for
        one ``root``; choose it so that a bucket of the whole history fits a few tasks.
        """
        self.spark, self.root, self.buckets = spark, root, buckets
        self.outputs = set(outputs)
        tag = uuid.uuid4().hex[:12]
        self.t = {k: f"feed_{k}_{tag}" for k in ("current",) + self.OUTPUTS}
        self._created = False

    # -- table layout
    def _create(self, sample_current: DataFrame) -> None:
        if self._created:
            return
        s = self.spark
        cur = self._with_day(sample_current)
        staging_schema = T.StructType([f for f in sample_current.schema.fields if f.name != "report_date"]
                                      + [sample_current.schema["report_date"]])
        sinks.create_table(s, self.t["staging"], staging_schema, f"{self.root}/staging", ["report_date"])
        sinks.create_table(s, self.t["current"], cur.schema, f"{self.root}/current", ["event_day"])
        fact = sales_fact(sample_current)
        fact_schema = T.StructType([f for f in fact.schema.fields if f.name != "date_id"]
                                   + [fact.schema["date_id"]])
        sinks.create_table(s, self.t["sales_fact"], fact_schema, f"{self.root}/sales_fact", ["date_id"])
        ret = retention_weekly(sample_current)
        ret_schema = T.StructType([f for f in ret.schema.fields if f.name != "week_start"]
                                  + [ret.schema["week_start"]])
        sinks.create_table(s, self.t["retention"], ret_schema, f"{self.root}/retention", ["week_start"])
        for which in DIMENSIONS:
            rows = self._latest_rows(dimension_candidates(sample_current, which), which)
            sinks.create_table(s, self.t[f"{which}_dim"], rows.schema, f"{self.root}/{which}_dim", ["bucket"])
        self._created = True

    @staticmethod
    def _with_day(rows: DataFrame) -> DataFrame:
        # Rows without an event time share one partition; it only serves pruning.
        return rows.withColumn("event_day", F.coalesce(F.to_date("event_at"), F.lit("1970-01-01").cast("date")))

    # -- public tables
    def staging(self) -> DataFrame:
        return self.spark.table(self.t["staging"])

    def current(self) -> DataFrame:
        return self.spark.table(self.t["current"]).drop("event_day")

    def sales_fact(self) -> DataFrame:
        return self.spark.table(self.t["sales_fact"]).select(
            "date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount")

    def retention(self) -> DataFrame:
        return self.spark.table(self.t["retention"]).select(
            "week_start", "item_id", "new_customers", "returning_customers", "refunded_customers",
            "new_revenue", "returning_revenue", "refunds")

    def dimension(self, which: str) -> DataFrame:
        key, values = DIMENSIONS[which]
        return self.spark.table(self.t[f"{which}_dim"]).filter("_place = 1").select(key, *values)

    # -- loads
    def load_all(self, feed: DataFrame) -> None:
        """Build every table from ``feed`` in one pass per table."""
        s = self.spark
        self._create(clean_feed(feed.select(*FEED_COLUMNS)).limit(0))
        if "staging" in self.outputs:
            # One shuffle brings copies together and deals the rows for writing.
            dealt = feed.select(*FEED_COLUMNS, self._slice()).repartition("report_date", "_slice")
            per_report = clean_feed(latest_per_key(dealt, ["report_date", "_slice", "uniq_id"], copy_order()))
            sinks.replace_partitions(s, self.t["staging"], per_report, "report_date", reads_target=False, rebalance=False)
            staged = self.staging().filter(sinks.partition_filter("report_date", sinks.distinct_values(feed, "report_date")))
            sinks.replace_partitions(s, self.t["current"], self._last_reported(staged), "event_day", reads_target=False,
                                     rebalance=False)
        else:
            sinks.replace_partitions(s, self.t["current"], self._with_day(current_rows(feed)), "event_day",
                                     reads_target=False)
        self._write_id_days(s.table(self.t["current"]), "overwrite")
        cur = self.current()
        if "sales_fact" in self.outputs:
            sinks.replace_partitions(s, self.t["sales_fact"], sales_fact(cur), "date_id", reads_target=False)
        if "retention" in self.outputs:
            sinks.replace_partitions(s, self.t["retention"], retention_weekly(cur), "week_start",
                                     reads_target=False)
        for which in DIMENSIONS:
            if f"{which}_dim" in self.outputs:
                self._rebuild_dimension(which)
        for load in self._stopped_loads():
            self._note(load, "done")

    @staticmethod
    def _slice() -> Column:
        """Deals one day's rows to several tasks, copies of an id to the same one."""
        return F.pmod(F.xxhash64("uniq_id"), F.lit(8)).alias("_slice")

    def _last_reported(self, staged: DataFrame) -> DataFrame:
        """Each id's row of its last report, dealt by event day.

        Only ids and days are shuffled to find the replaced rows; whole rows are shuffled once, to meet those marks.
        """
        rows = self._with_day(staged)
        place = ["uniq_id", "report_date", "event_day"]
        replaced = rows.groupBy("uniq_id").agg(F.collect_list(F.struct("report_date", "event_day")).alias("places")) \
            .filter(F.size("places") > 1).select("uniq_id", F.array_max("places").alias("last"), F.inline("places")) \
            .filter(~F.col("report_date").eqNullSafe(F.col("last.report_date"))).select(*place, F.lit(True).alias("_replaced"))
        marked = rows.withColumn("_replaced", F.lit(False)).unionByName(replaced, allowMissingColumns=True) \
            .withColumn("_slice", self._slice()).repartition("event_day", "_slice")
        return marked.withColumn("_replaced", F.max("_replaced").over(Window.partitionBy(*place, "_slice"))) \
            .filter(~F.col("_replaced")).drop("_replaced", "_slice")

    def _rebuild_dimension(self, which: str) -> None:
        rows = self._latest_rows(dimension_candidates(self.current(), which), which)
        sinks.replace_partitions(self.spark, self.t[f"{which}_dim"], rows, "bucket",
                                 touched=sinks.distinct_values(self.spark.table(self.t[f"{which}_dim"]), "bucket"),
                                 reads_target=False)

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def _write_id_days(self, rows: DataFrame, mode: str) -> None:
        listed = rows.select("uniq_id", "event_day", self._bucket("uniq_id").alias("bucket"))
        # The whole history is written by its large tasks as they are, a report in one file for each bucket.
        (listed if mode == "overwrite" else listed.hint("rebalance", "bucket")) \
            .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{self.root}/id_days")

    def _known_days(self, ids: DataFrame) -> DataFrame:
        """``uniq_id, event_day``: the days on which ``ids`` were ever current, from the buckets of these ids only."""
        ids = ids.select("uniq_id", self._bucket("uniq_id").alias("bucket"))
        stored = sinks.read_if_written(self.spark, f"{self.root}/id_days", "uniq_id string, event_day date, bucket int")
        if stored is None:
            return self.spark.createDataFrame([], "uniq_id string, event_day date")
        return stored.filter(sinks.partition_filter("bucket", sinks.distinct_values(ids, "bucket"))) \
            .join(ids, ["bucket", "uniq_id"], "left_semi").select("uniq_id", "event_day").distinct()

    def _note(self, load: str, state: str) -> None:
        self.spark.range(0, 1, 1, 1).select(F.lit(load).alias("load"), F.lit(state).alias("state")) \
            .write.mode("append").parquet(f"{self.root}/load_log")

    def _stopped_loads(self) -> list[str]:
        """Loads that were ready but not done: one at most, as every load finishes it first."""
        log = sinks.read_if_written(self.spark, f"{self.root}/load_log", "load string, state string")
        if log is None:
            return []
        return [r[0] for r in log.groupBy("load").agg(F.max((F.col("state") == "done").cast("int")).alias("done"))
                .filter("done = 0").select("load").collect()]

    def load_report(self, feed: DataFrame, report_date: dt.date) -> None:
        """Apply the report of ``report_date`` incrementally (safe to rerun, also after a stop)."""
        s = self.spark
        raw = feed.filter(F.col("report_date") == F.lit(report_date))
        batch = current_rows(raw)
        self._create(batch.limit(0))
        for load in self._stopped_loads():
            self._publish(load, resumed=True)
        if "staging" in self.outputs:
            sinks.replace_partitions(s, self.t["staging"], batch, "report_date", touched=[report_date])
            batch = s.table(self.t["staging"]).filter(F.col("report_date") == F.lit(report_date))
        else:
            batch = sinks.stage(batch)
        batch = batch.select(*FEED_COLUMNS)
        ids = batch.select("uniq_id")
        current = s.table(self.t["current"])
        known = sinks.stage(self._known_days(ids))
        old_days = sinks.distinct_values(known, "event_day")
        load = uuid.uuid4().hex
        folder = f"{self.root}/loads/{load}"
        old = sinks.stage(current.filter(sinks.partition_filter("event_day", old_days))
                          .join(ids, "uniq_id", "left_semi").select(*FEED_COLUMNS), f"{folder}/old")
        winners = sinks.stage(latest_per_key(old.unionByName(batch), ["uniq_id"], copy_order()), f"{folder}/winners")
        days = sinks.distinct_values(self._with_day(old.unionByName(winners)), "event_day")
        kept = current.filter(sinks.partition_filter("event_day", days)).join(ids, "uniq_id", "left_anti")
        sinks.stage(kept.unionByName(self._with_day(winners)), f"{folder}/current")
        # Written before the rows themselves: a day too many in the list only costs a look.
        self._write_id_days(self._with_day(winners).join(known, ["uniq_id", "event_day"], "left_anti"), "append")
        self._note(load, "ready")
        self._publish(load)

    def _publish(self, load: str, resumed: bool = False) -> None:
        """Bring every table to the state that the stored load gives; the same again when repeated."""
        s = self.spark
        old, winners, new_current = (s.read.parquet(f"{self.root}/loads/{load}/{part}")
                                     for part in ("old", "winners", "current"))
        touched_rows = self._with_day(old.unionByName(winners))
        days = sinks.date_list(sinks.distinct_values(touched_rows, "event_day"))
        sinks.replace_partitions(s, self.t["current"], new_current, "event_day", touched=days, reads_target=False)

        dates = sinks.date_list(sinks.distinct_values(
            touched_rows.filter(F.col("event_at").isNotNull()), "event_day"))
        if "sales_fact" in self.outputs:
            in_days = s.table(self.t["current"]).filter(sinks.partition_filter("event_day", dates)).drop("event_day")
            sinks.replace_partitions(s, self.t["sales_fact"], sales_fact(in_days), "date_id", touched=dates,
                                     reads_target=False)

        if "retention" in self.outputs:
            weeks = sorted({d - dt.timedelta(days=d.weekday()) for d in dates})
            week_days = [w + dt.timedelta(days=i) for w in weeks for i in range(7)]
            in_weeks = s.table(self.t["current"]).filter(sinks.partition_filter("event_day", week_days)) \
                .drop("event_day")
            sinks.replace_partitions(s, self.t["retention"], retention_weekly(in_weeks), "week_start",
                                     touched=weeks, reads_target=False)

        for which in DIMENSIONS:
            if f"{which}_dim" in self.outputs:
                if resumed:  # the stop may have left the dimension half written
                    self._rebuild_dimension(which)
                else:
                    self._upsert_dimension(which, old, winners, winners.select("uniq_id"))
        self._note(load, "done")

    def _latest_rows(self, candidates: DataFrame, which: str) -> DataFrame:
        """The latest ``KEPT_ROWS`` candidates of each key, numbered by ``_place``.

        ``_floor`` is the place in time below which a key may have rows that are not kept (NULL: all are kept).
        """
        key, values = DIMENSIONS[which]
        order = [f"_{c}" for c in LATEST_ORDER]
        if "_floor" not in candidates.columns:
            candidates = candidates.withColumn("_floor", F.when(F.lit(False), F.struct(*order)))
        best = top_n_per_key(candidates.drop("_place"), [key], [F.col(c).desc_nulls_last() for c in order],
                             self.KEPT_ROWS, place="_place")
        last = F.max(F.when(F.col("_place") == self.KEPT_ROWS, F.struct(*order))).over(Window.partitionBy(key))
        return best.withColumn("_floor", F.coalesce(last, "_floor")) \
            .select(key, *values, *order, "_place", "_floor", self._bucket(key).alias("bucket"))

    def _upsert_dimension(self, which: str, old: DataFrame, winners: DataFrame, ids: DataFrame) -> None:
        """Insert new keys and update touched ones, rewriting only the buckets that hold them."""
        key, _ = DIMENSIONS[which]
        order = [f"_{c}" for c in LATEST_ORDER]
        touched = sinks.stage(old.select(key).unionByName(winners.select(key)).filter(F.col(key).isNotNull()).distinct())
        buckets = sinks.distinct_values(touched.select(self._bucket(key).alias("bucket")), "bucket")
        table = self.spark.table(self.t[f"{which}_dim"]).filter(sinks.partition_filter("bucket", buckets))
        stored = table.join(touched, key, "left_semi").drop("bucket")
        floors = stored.groupBy(key).agg(F.max("_floor").alias("_floor"))
        fresh = dimension_candidates(winners, which).join(floors, key, "left") \
            .filter(F.col("_floor").isNull() | (F.struct(*order) >= F.col("_floor")))
        left = stored.drop("_place").join(ids.withColumnRenamed("uniq_id", "_uniq_id"), "_uniq_id", "left_anti")
        updated = sinks.stage(self._latest_rows(left.unionByName(fresh), which))
        # Keys whose kept rows were all replaced by earlier ones: only their rows are looked up again.
        spent = floors.filter("_floor is not null").select(key).join(updated, key, "left_anti")
        if not spent.isEmpty():
            again = dimension_candidates(self.current().join(spent, key, "left_semi"), which)
            updated = updated.unionByName(self._latest_rows(again, which))
        sinks.replace_partitions(self.spark, self.t[f"{which}_dim"], table.join(touched, key, "left_anti").unionByName(updated),
                                 "bucket", touched=buckets)


# ---------------------------------------------------------------- jobs

def _feed(spark, source_dir):
    return read_table(spark, source_dir, "order_feed")


def _latest_report(feed: DataFrame) -> dt.date:
    return feed.agg(F.max("report_date")).first()[0]


def _warehouse_through(spark, source_dir, report_date, job, outputs=FeedWarehouse.OUTPUTS):
    """Warehouse with every report before ``report_date`` loaded in bulk, then that report applied."""
    feed = _feed(spark, source_dir)
    report_date = report_date or _latest_report(feed)
    wh = FeedWarehouse(spark, new_run_dir(spark, job), outputs)
    wh.load_all(feed.filter(F.col("report_date") < F.lit(report_date)))
    wh.load_report(feed, report_date)
    return wh, report_date


def feed_redelivery_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return redelivery_report(_feed(spark, source_dir))


def late_rows_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_rows_report(_feed(spark, source_dir))


def refund_rate_by_item_week_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refund_rate_by_item_week(current_rows(_feed(spark, source_dir)))


def goods_sales_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return goods_sales_summary(current_rows(_feed(spark, source_dir)))


def approx_daily_distinct_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_distinct_customers(_feed(spark, source_dir))


def feed_goods_enrich_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return goods_enrich(_feed(spark, source_dir), read_table(spark, source_dir, "goods"))


def feed_not_null_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_not_null_check(_feed(spark, source_dir))


def feed_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(_feed(spark, source_dir))


def feed_check_suite_job(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    return feed_check_suite(_feed(spark, source_dir), read_table(spark, source_dir, "goods"),
                            read_table(spark, source_dir, "cities"), run_id or uuid.uuid4().hex)


def feed_quarantine_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flags every row; writes good and bad rows to separate outputs and returns both."""
    flagged = feed_quarantine(_feed(spark, source_dir), read_table(spark, source_dir, "goods"))
    output_dir = output_dir or new_run_dir(spark, "feed_quarantine")
    flagged.write.partitionBy("is_good").parquet(f"{output_dir}/flagged")
    stored = spark.read.parquet(f"{output_dir}/flagged")
    return stored.select("uniq_id", "report_date", "customer_id", "item_id", "quantity",
                         "failed_checks", F.col("is_good").cast("boolean").alias("is_good"))


def sales_fact_daily_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """The daily sales fact, written partitioned by date_id and read back."""
    output = output or f"{new_run_dir(spark, 'sales_fact_daily')}/sales_fact"
    sales_fact(current_rows(_feed(spark, source_dir))).hint("rebalance", "date_id").write.mode("overwrite") \
        .partitionBy("date_id").parquet(output)
    return spark.read.parquet(output).select(
        "date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount")


def customer_retention_weekly_job(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    output = output or f"{new_run_dir(spark, 'customer_retention_weekly')}/retention"
    retention_weekly(current_rows(_feed(spark, source_dir))).hint("rebalance", "week_start") \
        .write.mode("overwrite").partitionBy("week_start").parquet(output)
    return spark.read.parquet(output).select(
        "week_start", "item_id", "new_customers", "returning_customers", "refunded_customers",
        "new_revenue", "returning_revenue", "refunds")


def order_feed_increment_load_job(spark: SparkSession, source_dir: str,
                                  report_date: dt.date | None = None) -> DataFrame:
    """Staged rows of one report after an incremental load (default: the latest report)."""
    wh, report_date = _warehouse_through(spark, source_dir, report_date, "order_feed_increment_load")
    return wh.staging().filter(F.col("report_date") == F.lit(report_date)).select(*FEED_COLUMNS)


def sales_daily_refresh_job(spark: SparkSession, source_dir: str, report_date: dt.date | None = None) -> DataFrame:
    wh, _ = _warehouse_through(spark, source_dir, report_date, "sales_daily_refresh", ("sales_fact",))
    return wh.sales_fact()


def customer_retention_refresh_job(spark: SparkSession, source_dir: str,
                                   report_date: dt.date | None = None) -> DataFrame:
    wh, _ = _warehouse_through(spark, source_dir, report_date, "customer_retention_refresh", ("retention",))
    return wh.retention()


def customer_dim_upsert_job(spark: SparkSession, source_dir: str, report_date: dt.date | None = None) -> DataFrame:
    wh, _ = _warehouse_through(spark, source_dir, report_date, "customer_dim_upsert", ("customer_dim",))
    return wh.dimension("customer")


def item_dim_upsert_job(spark: SparkSession, source_dir: str, report_date: dt.date | None = None) -> DataFrame:
    wh, _ = _warehouse_through(spark, source_dir, report_date, "item_dim_upsert", ("item_dim",))
    return wh.dimension("item")


def city_dim_upsert_job(spark: SparkSession, source_dir: str, report_date: dt.date | None = None) -> DataFrame:
    wh, _ = _warehouse_through(spark, source_dir, report_date, "city_dim_upsert", ("city_dim",))
    return wh.dimension("city")


def gated_order_feed_load_job(spark: SparkSession, source_dir: str,
                              report_date: dt.date | None = None) -> DataFrame:
    """Gate one report (default: the latest); returns its check rows."""
    feed = _feed(spark, source_dir)
    report_date = report_date or _latest_report(feed)
    gate = FeedGate(spark, new_run_dir(spark, "gated_order_feed_load"), feed.schema)
    log = gate.run(feed, read_table(spark, source_dir, "goods"), [report_date])
    return log.select("report_date", *C.RESULT_COLUMNS)


def dq_checks_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate every report date; returns the check log with each date's publish verdict."""
    feed = _feed(spark, source_dir)
    gate = FeedGate(spark, new_run_dir(spark, "dq_checks_log"), feed.schema)
    log = gate.run(feed, read_table(spark, source_dir, "goods"))
    return log.select("report_date", *C.RESULT_COLUMNS, "published")


def export_sales_fact(spark: SparkSession, source_dir: str, url: str, table: str, max_connections: int = 4,
                      properties: dict | None = None) -> DataFrame:
    """Replace a database table with the daily sales fact; return the table read back."""
    from martkit.sources.jdbc import jdbc_replace

    props = dict(properties or {})
    jdbc_replace(sales_fact(current_rows(_feed(spark, source_dir))), url, table, max_connections, props)
    return spark.read.options(preferTimestampNTZ="true", **props).jdbc(url, table).select(
        "date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount")


def approx_top_goods(feed: DataFrame, top: int = 20) -> DataFrame:
    """Most frequently sold items over all rows (repeats counted), from one bounded-memory pass."""
    from martkit.operators.sketches import top_items

    return top_items(feed, "item_id", top).select(F.col("item").alias("item_id"),
                                                  F.col("est_count").alias("est_rows"))


def approx_top_goods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_goods(_feed(spark, source_dir))
