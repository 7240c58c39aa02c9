"""Approximate aggregates and the order report's check suite against pandas."""

import numpy as np

from martkit.plans import feed, orders


def test_distinct_customers_are_within_five_percent(spark, data_dir):
    got = feed.approx_daily_distinct_customers_job(spark, f"{data_dir}/sf0.01").toPandas().set_index("report_date").sort_index()
    rows = spark.read.parquet(f"{data_dir}/sf0.01/order_feed.parquet").select("report_date", "customer_id").toPandas()
    exact = rows.groupby("report_date")["customer_id"].agg(["size", "nunique"])
    assert len(got) == len(exact) and (got["rows"] == exact["size"]).all()
    assert ((got["customers"] - exact["nunique"]).abs() <= 0.05 * exact["nunique"]).all()


def test_cost_quantiles_have_the_right_rank(spark, data_dir):
    got = orders.approx_order_cost_quantiles_job(spark, f"{data_dir}/sf0.01").collect()
    rows = spark.read.parquet(f"{data_dir}/sf0.01/shop_orders.parquet").select("order_ts", "cost").toPandas().dropna(subset=["cost"])
    months = {m.date().replace(day=1): np.sort(g["cost"].astype(float)) for m, g in
              rows.groupby(rows["order_ts"].dt.normalize() - (rows["order_ts"].dt.day - 1).astype("timedelta64[D]"))}
    assert {r["month"] for r in got} == set(months)
    for r in got:
        costs = months[r["month"]]
        assert r["orders"] == len(costs)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            low, high = np.searchsorted(costs, float(r[name]), "left"), np.searchsorted(costs, float(r[name]), "right")
            assert low < high and low - 0.01 * len(costs) <= q * len(costs) <= high + 0.01 * len(costs)


def test_check_suite_counts_failing_rows(spark):
    rows = [("a", 1, "x", 1.0, 1, "shipped", 1, 1), ("a", None, "x", None, 0, " Refunded ", 2, 1),
            ("b", 2, None, 1.0, -1, "lost", 9, 9), ("c", 3, "x", 1.0, 2, None, 1, None)]
    report = spark.createDataFrame(rows, "uniq_id string, customer_id long, event_at string, payment_amount double, "
                                         "quantity long, status string, item_id long, city_id int")
    goods = spark.createDataFrame([(1,), (2,)], "product_id long")
    cities = spark.createDataFrame([(1,)], "city_id int")
    got = {r["check_name"]: r for r in feed.feed_check_suite(report, goods, cities, "run 1").collect()}
    assert {k: r["observed"] for k, r in got.items()} == {
        "customer_not_null": 1, "event_at_not_null": 1, "payment_not_null": 1, "uniq_id_unique": 2,
        "quantity_positive": 2, "status_domain": 1, "item_known": 1, "city_known": 1}
    assert {k for k, r in got.items() if r["blocking"]} == {"customer_not_null", "item_known"}
    assert not any(r["passed"] for r in got.values()) and {r["run_id"] for r in got.values()} == {"run 1"}
