"""Keeping the latest state of each shipment while state changes stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.streaming.common import read_batches, run_available, start_stateful, write_batch

STATE_CHANGE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("shipping_id", T.LongType()),
    T.StructField("state", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("state_at", T.TimestampNTZType()),
])


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("shipping_id").agg(
        F.max(F.struct("state_at", "row_id", "state", "status")).alias("latest"))


def track_latest_state(spark: SparkSession, source: str, checkpoint: str, sink: str,
                       files_per_batch: int = 1, state_partitions: int | None = None) -> StreamingQuery:
    """Stream state changes from ``source``; the state store keeps each shipment's latest row.

    A row that arrives later but is older in ``state_at`` (ties by ``row_id``)
    never replaces a newer one. Each micro-batch stores the shipments it
    changed under its batch id.
    """
    changes = spark.readStream.schema(STATE_CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch) \
        .option("recursiveFileLookup", "true").parquet(source)
    writer = _latest(changes).writeStream.outputMode("update") \
        .foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return run_available(start_stateful(spark, writer, state_partitions))


def latest_states(spark: SparkSession, sink: str) -> DataFrame:
    stored = read_batches(spark, sink)
    if stored is None:
        return spark.createDataFrame([], "shipping_id bigint, state string, status string, state_at timestamp_ntz")
    return stored.groupBy("shipping_id").agg(F.max("latest").alias("latest")).select(
        "shipping_id", "latest.state", "latest.status", "latest.state_at")
