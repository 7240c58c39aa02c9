"""Shared pieces of the streaming jobs: replay-safe batch sinks and time conversion."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.sources.sinks import read_if_written

EPOCH_NTZ = "1970-01-01 00:00:00"
# Spark's default store copies every key it holds for each micro-batch. RocksDB reads and stores the keys of
# the micro-batch's own rows, so the work stays in proportion to the input however many keys were seen before.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows in ``<path>/batch_id=<id>``, replacing an earlier attempt.

    Reading ``path`` gives every stored batch with its ``batch_id`` column.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def write_batches(outputs: dict[str, DataFrame], batch_id: int) -> None:
    """Store several outputs of one micro-batch at the same time, each as ``write_batch`` does."""
    with ThreadPoolExecutor(len(outputs)) as pool:
        writes = [pool.submit(inheritable_thread_target(df.sparkSession)(write_batch), df, path, batch_id)
                  for path, df in outputs.items()]
    for write in writes:
        write.result()


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All stored micro-batch outputs under ``path``; None when nothing was written yet."""
    return read_if_written(spark, path, schema)


def instant(ntz: Column) -> Column:
    """A wall-clock (timestamp_ntz) value as the instant with the same UTC reading, in any session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), ntz))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start_stateful(spark: SparkSession, writer, partitions: int | None) -> StreamingQuery:
    """Start a query that keeps its keys in RocksDB, dealt over ``partitions`` shuffle (state) partitions.

    The query takes a copy of the session's settings when it starts, so the
    session's own are restored right after the start. A query that goes on
    from a checkpoint keeps the store and the partitions it began with.
    """
    settings = dict(STATE_SETTINGS)
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
