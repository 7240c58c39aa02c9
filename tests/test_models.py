"""Learning jobs: held-out checks and brute-force equivalents."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from martkit.plans import models, rfm
from martkit.plans.feed import current_rows


def test_kmeans_assigns_each_shopper_to_a_cluster(spark, data_dir):
    shoppers = spark.read.parquet(f"{data_dir}/sf0.01/shoppers.parquet")
    orders = spark.read.parquet(f"{data_dir}/sf0.01/shop_orders.parquet")
    metrics = rfm.rfm_metrics(shoppers, rfm.closed_shop_orders(orders))
    out = rfm.kmeans_segments(metrics, k=4).toPandas()
    assert len(out) == shoppers.count() and set(out["cluster"]) <= {0, 1, 2, 3}
    worst = out["recency_days"].max()
    x = np.column_stack([out["recency_days"].fillna(worst + 1), out["frequency"], out["monetary"].astype(float)])
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    centers = np.array([x[out["cluster"] == c].mean(axis=0) for c in sorted(set(out["cluster"]))])
    nearest = np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(set(out["cluster"])))[nearest] == out["cluster"].values).mean() > 0.97


def test_forecast_matches_pandas(spark):
    rows = [(10, dt.date(2024, 1, 1) + dt.timedelta(days=d), (d % 7) + 1) for d in range(35)] + \
           [(11, dt.date(2024, 2, 4), 7)]
    daily = spark.createDataFrame(rows, "item_id long, date_id date, quantity long")
    last = dt.date(2024, 2, 4)
    got = {(r["item_id"], r["forecast_date"]): r["forecast_quantity"]
           for r in models.demand_forecast(daily, last).collect()}
    days = [last - dt.timedelta(days=i) for i in range(28)]
    for item in (10, 11):
        series = {d: q for i, d, q in rows if i == item}
        values = [series.get(d, 0) for d in days]
        for h in range(1, 8):
            target = last + dt.timedelta(days=h)
            same = [series.get(d, 0) for d in days if d.weekday() == target.weekday()]
            expected = 0.5 * sum(same) / 4 + 0.5 * sum(values) / 28
            assert abs(got[(item, target)] - expected) < 1e-9


def test_refund_model_is_calibrated_on_held_out_lines(spark, data_dir):
    current = current_rows(spark.read.parquet(f"{data_dir}/sf0.01/order_feed.parquet"))
    scored, auc = models.refund_propensity(current)
    assert scored.count() == current.filter("event_at is not null").count()
    stats = scored.filter("held_out").agg(F.avg("refund_probability").alias("p"), F.avg("refunded").alias("y"), F.count("*").alias("n")).first()
    assert stats["n"] > 0 and 0.0 <= auc <= 1.0
    assert abs(stats["p"] - stats["y"]) < 0.03


def test_refund_model_ranks_held_out_lines_and_ignores_own_label(spark):
    start = dt.datetime(2024, 11, 1)
    # Every fourth line of item 1 is shipped, every other one refunded; item 2 the other way round.
    rows = [(f"u{i}", start + dt.timedelta(hours=i), 1 + i % 2, None if i % 5 == 0 else 1000 + i, 1, 10.0,
             "refunded" if (i // 2 % 4 > 0) == (i % 2 == 0) else "shipped") for i in range(600)]
    current = spark.createDataFrame(rows, "uniq_id string, event_at timestamp_ntz, item_id long, customer_id long, "
                                          "quantity long, payment_amount double, status string")
    scored, auc = models.refund_propensity(current)
    assert auc > 0.7 and scored.count() == 600
    # Each customer has one line, so a customer rate that knew the line's own label would give it away.
    by_item = scored.filter("not held_out and customer_id is not null").groupBy("item_id") \
        .agg((F.max("refund_probability") - F.min("refund_probability")).alias("spread")).collect()
    assert all(r["spread"] < 0.3 for r in by_item)


def test_refund_result_reads_lines_that_are_rated_once(spark, capsys):
    start = dt.datetime(2024, 11, 1)
    rows = [(f"u{i}", start + dt.timedelta(hours=i), i % 3, i % 7, 1, 10.0, "refunded" if i % 4 == 0 else "shipped") for i in range(100)]
    scored, _ = models.refund_propensity(spark.createDataFrame(
        rows, "uniq_id string, event_at timestamp_ntz, item_id long, customer_id long, quantity long, payment_amount double, status string"))
    capsys.readouterr()
    scored.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan and "Exchange" not in plan
    assert scored.count() == 100


def test_demand_counts_sales_without_a_customer(spark):
    day = dt.datetime(2025, 1, 3, 12)
    current = spark.createDataFrame([(day, 1, None, 3, "shipped"), (day, 1, 7, 2, "shipped"), (day, 1, 7, 1, "refunded"),
                                     (None, 1, 7, 9, "shipped")],
                                    "event_at timestamp_ntz, item_id long, customer_id long, quantity long, status string")
    assert [tuple(r) for r in models.daily_item_quantity(current).collect()] == [(1, day.date(), 4)]
