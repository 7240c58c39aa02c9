"""Report streams: one micro-batch per report file, restartable on the same checkpoint."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from martkit.streaming import common, feed, shipping
from martkit.streaming.feed import ACTIVITY_FEED_SCHEMA, ORDER_FEED_SCHEMA


def write_ordered(spark, df, folder, column):
    """One file per value of ``column``, modification times in value order."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    t = time.time() - 1000
    for i, v in enumerate(values):
        target = os.path.join(folder, f"part={i:04d}")
        df.filter(F.col(column) == F.lit(v)).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            if not name.startswith((".", "_")):
                os.utime(os.path.join(target, name), (t + i, t + i))


def feed_rows(spark, rows):
    data = [(u, d, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), 1, "c", c, "a", "b", 5, "i", 1, 1.0, None)
            for u, d, h, c in rows]
    return spark.createDataFrame(data, ORDER_FEED_SCHEMA)


def test_dedup_survives_restart(spark, workdir):
    d1, d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)
    first = feed_rows(spark, [("u1", d1, 1, 1), ("u1", d1, 1, 2), ("u2", d1, 2, 1)])
    second = feed_rows(spark, [("u2", d2, 2, 9), ("u3", d2, 3, 1), ("u3", d3, 3, 2), ("u4", d3, 4, 1)])
    source, ck, sink = f"{workdir}/src", f"{workdir}/ck", f"{workdir}/sink"
    write_ordered(spark, first, f"{source}/a", "report_date")
    feed.dedup_events(spark, source, ck, sink)
    write_ordered(spark, second, f"{source}/b", "report_date")
    feed.dedup_events(spark, source, ck, sink)
    feed.dedup_events(spark, source, ck, sink)
    out = {r["uniq_id"]: r for r in feed.deduplicated(spark, sink).collect()}
    assert sorted(out) == ["u1", "u2", "u3", "u4"]
    assert feed.deduplicated(spark, sink).count() == 4
    assert out["u2"]["report_date"] == d1 and out["u3"]["report_date"] == d2


def test_dedup_reads_and_stores_only_the_ids_of_a_new_report(spark, workdir):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    source, ck, sink = f"{workdir}/src", f"{workdir}/ck", f"{workdir}/sink"
    write_ordered(spark, feed_rows(spark, [(f"u{n}", d1, 1, 1) for n in range(500)]), f"{source}/a", "report_date")
    settings = {key: spark.conf.get(key, None) for key in [*common.STATE_SETTINGS, "spark.sql.shuffle.partitions"]}
    feed.dedup_events(spark, source, ck, sink, state_partitions=2)
    assert settings == {key: spark.conf.get(key, None) for key in settings}
    write_ordered(spark, feed_rows(spark, [("u7", d2, 1, 1), ("new", d2, 1, 1)]), f"{source}/b", "report_date")
    progress = feed.dedup_events(spark, source, ck, sink, state_partitions=2).recentProgress[-1]
    state = progress.stateOperators[0].customMetrics
    assert (progress.numInputRows, state["rocksdbGetCount"], state["rocksdbPutCount"]) == (2, 2, 1)
    assert feed.deduplicated(spark, sink).count() == 501


def test_hourly_stream_drops_rows_behind_the_watermark(spark, workdir):
    base = dt.datetime(2024, 1, 10)
    rows = [("a", dt.date(2024, 1, 10), base + dt.timedelta(hours=50), 1, 1, 2),
            ("b", dt.date(2024, 1, 11), base + dt.timedelta(hours=2), 1, 1, 3),
            ("c", dt.date(2024, 1, 11), base + dt.timedelta(hours=1, minutes=59), 1, 1, 4),
            ("d", dt.date(2024, 1, 11), None, 1, 1, 5),
            ("e", dt.date(2024, 1, 12), base + dt.timedelta(hours=2, minutes=30), 1, 1, 6),
            ("f", dt.date(2024, 1, 12), base + dt.timedelta(hours=2, minutes=30), 1, 1, 6)]
    df = spark.createDataFrame(rows, ACTIVITY_FEED_SCHEMA)
    source, ck, sink = f"{workdir}/src", f"{workdir}/ck", f"{workdir}/sink"
    write_ordered(spark, df, source, "report_date")
    feed.hourly_actions(spark, source, ck, sink)
    feed.hourly_actions(spark, source, ck, sink)
    got = sorted((str(r["hour"]), r["actions"], r["quantity"]) for r in feed.hourly_counts(spark, sink).collect())
    assert got == [("2024-01-10 02:00:00", 3, 15), ("2024-01-12 02:00:00", 1, 2)]


def test_hourly_stream_stores_counts_only_and_passes_reports_without_recent_rows(spark, workdir):
    base = dt.datetime(2024, 1, 10)
    rows = [("a", dt.date(2024, 1, 10), base + dt.timedelta(hours=90), 1, 1, 2), ("b", dt.date(2024, 1, 11), None, 1, 1, 3),
            ("c", dt.date(2024, 1, 12), base, 1, 1, 4), ("d", dt.date(2024, 1, 13), base + dt.timedelta(hours=42), 1, 1, 5)]
    source, ck, sink = f"{workdir}/src", f"{workdir}/ck", f"{workdir}/sink"
    write_ordered(spark, spark.createDataFrame(rows, ACTIVITY_FEED_SCHEMA), source, "report_date")
    feed.hourly_actions(spark, source, ck, sink)
    stored = sorted((r["batch_id"], str(r["hour"]), r["quantity"]) for r in spark.read.parquet(f"{sink}/counts").collect())
    assert stored == [(0, "2024-01-13 18:00:00", 2), (3, "2024-01-11 18:00:00", 5)]


def test_latest_shipping_state_in_any_order(spark, workdir):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 7, "booked", "in_progress", t), (2, 7, "delivered", "finished", t + dt.timedelta(days=2)),
            (3, 7, "packed", "in_progress", t + dt.timedelta(days=1)), (4, 8, "booked", "in_progress", t),
            (5, 8, "packed", "in_progress", t)]
    df = spark.createDataFrame(rows, shipping.STATE_CHANGE_SCHEMA)
    source, ck, sink = f"{workdir}/src", f"{workdir}/ck", f"{workdir}/sink"
    write_ordered(spark, df.withColumn("k", F.col("row_id") % 3), source, "k")
    shipping.track_latest_state(spark, source, ck, sink)
    got = {r["shipping_id"]: (r["state"], r["status"]) for r in shipping.latest_states(spark, sink).collect()}
    assert got == {7: ("delivered", "finished"), 8: ("packed", "in_progress")}
