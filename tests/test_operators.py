"""Operators whose results SQL cannot state, against brute-force versions on made-up rows."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martkit.operators.dedup import latest_per_key
from martkit.operators.sketches import heavy_hitters, top_items
from martkit.plans import activity


def test_sessions_match_pandas(spark):
    random.seed(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        cust = 1 if i % 2 == 0 else random.randint(2, 20)
        rows.append((f"u{i:04d}", dt.date(2024, 1, 5), base + dt.timedelta(minutes=random.randint(0, 3000)),
                     random.randint(1, 6), cust, 1))
    rows.append(("null", dt.date(2024, 1, 5), base, 6, None, 1))
    df = spark.createDataFrame(rows, "uniq_id string, report_date date, event_at timestamp_ntz, action_id int, "
                                     "customer_id long, quantity long")
    got = sorted(tuple(r) for r in activity.sessions(df).collect())
    pdf = pd.DataFrame(rows, columns=["uniq_id", "report_date", "event_at", "action_id", "customer_id", "quantity"])
    pdf = pdf.dropna(subset=["customer_id"]).sort_values(["customer_id", "event_at", "uniq_id"])
    expected = []
    for cust, g in pdf.groupby("customer_id"):
        gap = g["event_at"].diff() > pd.Timedelta(minutes=30)
        sid = gap.cumsum()
        for _, s in g.groupby(sid):
            expected.append((int(cust), s["event_at"].min().to_pydatetime(), s["event_at"].max().to_pydatetime(),
                             len(s), int((s["action_id"] == 6).sum())))
    assert got == sorted(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_heavy_hitters_never_overcount(spark, partitions):
    random.seed(partitions)
    values = [1] * 3000 + [2] * 800 + [3] * 300 + [random.randint(4, 5000) for _ in range(6000)]
    random.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "item_id long").repartition(partitions)
    n, k = len(values), 50
    exact = pd.Series(values).value_counts()
    est = {r["item"]: r["est_count"] for r in heavy_hitters(df, "item_id", k=k).collect()}
    for item, count in est.items():
        assert count <= exact[item]
        assert exact[item] - count <= n / (k + 1)
    for item, count in exact.items():
        if count > n / (k + 1):
            assert item in est
    top = [r["item"] for r in top_items(df, "item_id", top=3, k=k, share=0.5).collect()]
    assert top == [1, 2, 3]


def test_every_frequent_item_is_listed(spark):
    """30 items with 3.3% of the rows each: all are listed, though the report usually ends after 20."""
    df = spark.range(3000).select((F.col("id") % 30).alias("item_id"))
    assert top_items(df, "item_id").count() == 30
    assert top_items(spark.range(1500).withColumnRenamed("id", "item_id"), "item_id").count() == 20


def test_latest_per_key_holds_each_column_once(spark, capsys):
    rows = spark.createDataFrame([(1, 2, "a", None), (1, 3, "b", 5), (1, None, "c", 6), (2, None, None, 7)],
                                 "id long, at long, name string, other long")
    latest = latest_per_key(rows, ["id"], ["at", F.col("name")])
    assert sorted(tuple(r) for r in latest.collect()) == [(1, 3, "b", 5), (2, None, None, 7)]
    latest = latest_per_key(rows, ["id"], ["at", "name", "other"])
    capsys.readouterr()
    latest.explain()
    ranked = next(line for line in capsys.readouterr().out.splitlines() if "partial_max" in line)
    assert ranked.split("partial_max")[1].count("name#") == 1
    assert latest.columns == rows.columns
