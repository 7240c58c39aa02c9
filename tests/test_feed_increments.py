"""Incremental loads of the order report equal a full rebuild, in any order and when repeated."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.plans import feed
from martkit.streaming.feed import ORDER_FEED_SCHEMA

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 4)


def row(uid, report, event, cust, item, qty, amount, status="shipped", city=1, first=" Ann ", name="mug "):
    ts = dt.datetime.fromisoformat(event) if event else None
    return (uid, report, ts, city, "City ", cust, first, "Lee", item, name, qty, amount, status)


# Made-up report rows: copies, a lost value, a row moving to another day, a refund, a late row.
FEED = [
    row("u1", D1, "2024-01-01 10:00:00", 1, 10, 1, 10.0, None),
    row("u2", D1, "2024-01-01 11:00:00", 2, 10, 2, 20.0, None),
    row("u3", D1, "2024-01-02 09:00:00", 3, 11, 3, 30.0, None, first="Bo"),
    row("u3", D1, "2024-01-02 09:00:00", 3, 11, 3, None, None),
    row("u2", D2, "2024-01-01 11:00:00", 2, 10, 2, 25.0),
    row("u3", D2, "2024-01-03 08:00:00", 3, 11, 3, 30.0, first="Cy"),
    row("u4", D2, "2024-01-03 12:00:00", 4, 12, 1, 40.0, "Refunded "),
    row("u4", D2, "2024-01-03 12:00:00", None, 12, 1, 40.0, "refunded"),
    row("u5", D3, "2023-12-20 12:00:00", 1, 10, 5, 50.0, name="Mug"),
    row("u1", D3, None, 1, 10, 1, 10.0),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(FEED, ORDER_FEED_SCHEMA)


def snapshot(wh):
    return {"fact": sorted(wh.sales_fact().collect()), "retention": sorted(wh.retention().collect()),
            "current": sorted(wh.current().collect()),
            **{w: sorted(wh.dimension(w).collect()) for w in feed.DIMENSIONS}}


def rebuilt(raw):
    cur = feed.current_rows(raw)
    return {"fact": sorted(feed.sales_fact(cur).collect()), "retention": sorted(feed.retention_weekly(cur).collect()),
            "current": sorted(cur.collect()),
            **{w: sorted(feed.dimension(cur, w).collect()) for w in feed.DIMENSIONS}}


def test_load_all_equals_rebuild(spark, raw, workdir):
    wh = feed.FeedWarehouse(spark, workdir)
    wh.load_all(raw)
    assert snapshot(wh) == rebuilt(raw)


def test_bulk_load_shuffles_whole_rows_once_for_each_table(spark, workdir, monkeypatch, capsys):
    """Made-up history in which ids move to other days, and every report repeats some of them."""
    raw = spark.createDataFrame([row(f"u{i}", d, f"2024-01-{(i * k) % 9 + 1:02} 10:00:00", i, 10, k, 1.0)
                                 for k, d in enumerate((D1, D2, D3), 1) for i in range(0, 120, k)], ORDER_FEED_SCHEMA)
    plans, replace = {}, feed.sinks.replace_partitions

    def explained(spark, name, rows, column, **options):
        dealt = rows.hint("rebalance", column) if options.get("rebalance", True) else rows
        capsys.readouterr()
        dealt.explain("formatted")
        steps = capsys.readouterr().out.split("\n\n")
        plans[column] = sum(") Exchange" in x and "uniq_id" in x for x in steps)
        replace(spark, name, rows, column, **options)

    monkeypatch.setattr(feed.sinks, "replace_partitions", explained)
    wh = feed.FeedWarehouse(spark, workdir, ("staging",))
    wh.load_all(raw)
    assert sorted(wh.current().collect()) == sorted(feed.current_rows(raw).collect())
    assert plans["report_date"] == 1
    assert plans["event_day"] == 2  # the second one holds ids and days only


@pytest.mark.parametrize("order", [[D1, D2, D3], [D3, D1, D2, D2], [D1, D1, D3, D2]])
@pytest.mark.parametrize("kept", [1, 8])
def test_one_by_one_equals_rebuild(spark, raw, workdir, order, kept, monkeypatch):
    monkeypatch.setattr(feed.FeedWarehouse, "KEPT_ROWS", kept)
    wh = feed.FeedWarehouse(spark, f"{workdir}/wh")
    for d in order:
        wh.load_report(raw, d)
    assert snapshot(wh) == rebuilt(raw)


@pytest.mark.parametrize("published", range(1, 8))
def test_stopped_load_is_finished_by_the_next(spark, workdir, monkeypatch, published):
    """A load that stops after any of its seven tables, then runs again from a new process."""
    moved = row("u1", D2, "2024-01-02 10:00:00", 9, 13, 1, 10.0, city=2)  # other day, customer, item and city
    raw = spark.createDataFrame([r for r in FEED if r[1] < D3] + [moved], ORDER_FEED_SCHEMA)
    feed.FeedWarehouse(spark, workdir).load_all(raw.filter(F.col("report_date") < D2))
    done = []

    def stopping(publish):
        def run(*args, **kwargs):
            publish(*args, **kwargs)
            done.append(args[1])
            if len(done) == published:
                raise InterruptedError
        return run

    with monkeypatch.context() as patched:
        for name in ("replace_partitions", "replace_table"):
            patched.setattr(feed.sinks, name, stopping(getattr(feed.sinks, name)))
        with pytest.raises(InterruptedError):
            feed.FeedWarehouse(spark, workdir).load_report(raw, D2)
    again = feed.FeedWarehouse(spark, workdir)
    again.load_report(raw, D2)
    assert snapshot(again) == rebuilt(raw)


def test_refresh_after_bulk_and_emptied_date(spark, raw, workdir):
    wh = feed.FeedWarehouse(spark, workdir)
    wh.load_all(raw.filter(F.col("report_date") < D2))
    assert any(r["date_id"] == dt.date(2024, 1, 2) for r in wh.sales_fact().collect())
    wh.load_report(raw, D2)
    wh.load_report(raw, D2)
    expected = rebuilt(raw.filter(F.col("report_date") <= D2))
    assert snapshot(wh) == expected
    assert not any(r["date_id"] == dt.date(2024, 1, 2) for r in wh.sales_fact().collect())
    staged = wh.staging().filter(F.col("report_date") == D2).collect()
    assert sorted(r["uniq_id"] for r in staged) == ["u2", "u3", "u4"]
    assert {r["uniq_id"]: r["status"] for r in staged}["u4"] == "refunded"


def test_report_reads_only_its_own_ids_and_keys(spark, workdir):
    """Made-up history of one day per id: a report of one id looks at one bucket, one day and one dimension bucket."""
    day = lambda i: f"2024-01-{i % 28 + 1:02} 10:00:00"
    raw = spark.createDataFrame([row(f"u{i}", D1, day(i), i, 10, 1, 1.0) for i in range(200)]
                                + [row("u5", D2, day(6), 5, 10, 1, 2.0)], ORDER_FEED_SCHEMA)
    wh = feed.FeedWarehouse(spark, workdir, ("sales_fact", "customer_dim"), buckets=4)
    wh.load_all(raw.filter(F.col("report_date") == D1))
    files = lambda table: {r[0] for r in spark.table(wh.t[table]).select("_metadata.file_path").distinct().collect()}
    before = {t: files(t) for t in ("current", "customer_dim")}
    assert {r["event_day"].day for r in wh._known_days(raw.filter(F.col("report_date") == D2)).collect()} == {6}
    wh.load_report(raw, D2)
    assert len(before["current"] - files("current")) == 2  # the day that it leaves and the day that it moves to
    assert len(before["customer_dim"] - files("customer_dim")) == 1
    assert sorted(wh.sales_fact().collect()) == sorted(feed.sales_fact(feed.current_rows(raw)).collect())
    assert wh.dimension("customer").count() == 200


def test_copy_rule(spark, raw):
    cur = {r["uniq_id"]: r for r in feed.current_rows(raw).collect()}
    assert cur["u2"]["payment_amount"] == 25.0
    assert cur["u4"]["customer_id"] == 4
    assert cur["u1"]["event_at"] is None and cur["u1"]["report_date"] == D3
    assert cur["u3"]["first_name"] == "Cy" and cur["u3"]["city_name"] == "City"


def test_gate_blocks_and_publishes(spark, raw, workdir):
    goods = spark.createDataFrame([(10,), (11,), (12,)], "product_id long")
    gate = feed.FeedGate(spark, workdir, raw.schema)
    log = {(r["report_date"], r["check_name"]): r for r in gate.run(raw, goods, [D2]).collect()}
    assert not log[(D2, "customer_null_share")]["passed"] and not log[(D2, "row_count")]["published"]
    assert spark.table(gate.published).count() == 0
    assert spark.table(gate.incoming).filter(F.col("report_date") == D2).count() == 4
    gate.run(raw, goods, [D1])
    gate.run(raw, goods, [D1])
    assert spark.table(gate.published).count() == 4
    assert spark.table(gate.log).filter(F.col("report_date") == D1).count() == 7
