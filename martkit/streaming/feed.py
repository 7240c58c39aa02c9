"""Streams of the daily reports: event deduplication and hourly activity counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.streaming.common import read_batches, run_available, start_stateful, write_batch

ORDER_FEED_SCHEMA = T.StructType([
    T.StructField("uniq_id", T.StringType()), T.StructField("report_date", T.DateType()),
    T.StructField("event_at", T.TimestampNTZType()), T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()), T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
    T.StructField("item_id", T.LongType()), T.StructField("item_name", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("payment_amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
ACTIVITY_FEED_SCHEMA = T.StructType([
    T.StructField("uniq_id", T.StringType()), T.StructField("report_date", T.DateType()),
    T.StructField("event_at", T.TimestampNTZType()), T.StructField("action_id", T.IntegerType()),
    T.StructField("customer_id", T.LongType()), T.StructField("quantity", T.LongType()),
])
# Stored per micro-batch by the hourly stream: counts and greatest event time per hour and action.
COUNTS_SCHEMA = ("hour timestamp_ntz, action_id int, actions bigint, quantity bigint, "
                 "max_event_at timestamp_ntz, batch_id bigint")
DEDUP_COLUMNS = ["uniq_id", "report_date", "event_at", "customer_id", "item_id", "quantity",
                 "payment_amount", "status"]


def report_stream(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Report files of ``source`` as a stream, one file per micro-batch, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(source)


def dedup_events(spark: SparkSession, source: str, checkpoint: str, sink: str,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Pass each ``uniq_id`` on once: the first report that delivers it wins.

    The seen ids are the query's state (kept in RocksDB), so a restart on the
    same checkpoint never emits an id twice.
    ``state_partitions`` fixes the number of state partitions when the
    checkpoint is new (size it to the id count; it cannot change later).
    """
    events = report_stream(spark, source, ORDER_FEED_SCHEMA).select(*DEDUP_COLUMNS).dropDuplicates(["uniq_id"])
    writer = events.writeStream.foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return run_available(start_stateful(spark, writer, state_partitions))


def deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    out = read_batches(spark, sink)
    if out is None:
        return spark.createDataFrame([], ORDER_FEED_SCHEMA).select(*DEDUP_COLUMNS)
    return out.select(*DEDUP_COLUMNS)


def _hourly_batch(spark: SparkSession, sink: str, lateness_hours: int):
    """The micro-batch function; it keeps the greatest event time seen so far between batches.

    On the first batch of a run (a start or a restart) the greatest event time
    of all earlier batches is read back from the sink, so a replayed batch
    sees the same watermark as the first time.
    """
    seen = {"max": None, "loaded": False}
    hour = F.date_trunc("hour", "event_at").alias("hour")
    totals = [F.count(F.lit(1)).alias("actions"), F.sum("quantity").alias("quantity"), F.max("event_at").alias("max_event_at")]
    latest_at = F.max("max_event_at").cast("string").alias("at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not seen["loaded"]:
            stored = read_batches(spark, f"{sink}/counts", COUNTS_SCHEMA)
            if stored is not None:
                seen["max"] = stored.filter(F.col("batch_id") < batch_id).agg(F.max("max_event_at")).first()[0]
            seen["loaded"] = True
        recent = "event_at IS NOT NULL"
        if seen["max"] is not None:
            recent = f"event_at >= TIMESTAMP_NTZ'{seen['max'].isoformat(sep=' ')}' - INTERVAL '{lateness_hours}' HOUR"
        # Dropped rows are older than earlier batches, so the kept ones hold the greatest event time.
        counts, latest = batch.filter(recent).groupBy(hour, "action_id").agg(*totals), Observation()
        write_batch(counts.observe(latest, latest_at), f"{sink}/counts", batch_id)
        if latest.get["at"] is not None:
            newest = dt.datetime.fromisoformat(latest.get["at"])
            seen["max"] = newest if seen["max"] is None else max(seen["max"], newest)
    return apply


def hourly_actions(spark: SparkSession, source: str, checkpoint: str, sink: str,
                   lateness_hours: int = 48) -> StreamingQuery:
    """Hourly action counts, accepting events up to ``lateness_hours`` behind.

    Before each micro-batch the watermark is the greatest event time of all
    earlier micro-batches minus the lateness; rows below it (or without a
    time) are dropped. Each batch stores its counts and its greatest event
    time under its batch id, so the watermark of a replayed batch is the same
    as the first time.
    """
    activity = report_stream(spark, source, ACTIVITY_FEED_SCHEMA)
    query = activity.writeStream.foreachBatch(_hourly_batch(spark, sink, lateness_hours)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return run_available(query)


def hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    counts = read_batches(spark, f"{sink}/counts", COUNTS_SCHEMA)
    if counts is None:
        return spark.createDataFrame([], "hour timestamp_ntz, action_id int, actions bigint, quantity bigint")
    return counts.filter(F.col("hour").isNotNull()).groupBy("hour", "action_id").agg(
        F.sum("actions").cast("long").alias("actions"), F.sum("quantity").cast("long").alias("quantity"))
