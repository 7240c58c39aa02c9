"""RFM metrics and scores on a hand-computed case."""

import datetime as dt

from pyspark.sql import functions as F

from martkit.plans import rfm

# Orders: order_id, customer, status, amount, date.
ORDERS = [(1, 1, "F", "100.00", "2024-01-30"), (2, 1, "F", "50.00", "2024-01-10"), (3, 1, "F", "25.00", "2024-01-05"),
          (4, 2, "F", "500.00", "2024-01-01"), (5, 3, "F", "20.00", "2024-01-20"), (6, 3, "F", "20.00", "2024-01-15"),
          (7, 4, "F", "40.00", "2024-01-20"), (8, 5, "O", "900.00", "2024-01-29"), (9, 6, "F", "10.00", "2024-01-25"),
          (10, 6, "F", "700.00", "2024-02-02")]
EXPECTED = {1: (1, 3, "175.00", 5, 5, 4), 2: (30, 1, "500.00", 2, 2, 5), 3: (11, 2, "40.00", 2, 4, 2),
            4: (11, 1, "40.00", 3, 2, 3), 5: (None, 0, "0.00", 1, 1, 1), 6: (6, 1, "10.00", 4, 3, 2),
            7: (None, 0, "0.00", 1, 1, 1)}


def test_rfm_fixture(spark):
    shoppers = spark.createDataFrame([(i,) for i in range(1, 8)], "shopper_id long")
    orders = spark.createDataFrame(ORDERS, "order_id long, shopper_id long, status string, amount string, d string") \
        .select("order_id", "shopper_id", "status", F.col("amount").cast("decimal(18,2)").alias("cost"),
                F.col("d").cast("timestamp_ntz").alias("order_ts"))
    metrics = rfm.rfm_metrics(shoppers, orders.filter(F.col("status") == "F"), dt.datetime(2024, 1, 31))
    scored = {r["shopper_id"]: r for r in rfm.all_scores(metrics).collect()}
    for sid, (rec, freq, mon, r, f, m) in EXPECTED.items():
        row = scored[sid]
        assert (row["recency_days"], row["frequency"], str(row["monetary"])) == (rec, freq, mon)
        assert (row["r_score"], row["f_score"], row["m_score"]) == (r, f, m), sid


def test_fewer_shoppers_than_buckets(spark):
    shoppers = spark.createDataFrame([(1,), (2,)], "shopper_id long")
    orders = spark.createDataFrame([], "order_id long, shopper_id long, cost decimal(18,2), order_ts timestamp_ntz")
    scored = rfm.all_scores(rfm.rfm_metrics(shoppers, orders)).orderBy("shopper_id").collect()
    assert [r["r_score"] for r in scored] == [1, 2]


def write_shop(spark, folder, orders):
    """A made-up shop with shoppers 1 to 3; all its orders are closed."""
    spark.createDataFrame([(1,), (2,), (3,)], "shopper_id long").write.parquet(f"{folder}/shoppers.parquet")
    spark.createDataFrame(orders, "order_id long, shopper_id long, amount string").select(
        "order_id", "shopper_id", F.lit("2025-01-01").cast("timestamp_ntz").alias("order_ts"), F.lit("Paid").alias("status"),
        *[F.col("amount").cast("decimal(18,2)").alias(c) for c in ("cost", "payment")],
        F.lit(0).cast("decimal(18,2)").alias("bonus_payment")).write.parquet(f"{folder}/shop_orders.parquet")
    spark.createDataFrame([(i, i, "Closed") for i in range(1, 5)], "log_id long, order_id long, status string") \
        .withColumn("changed_at", F.lit("2025-01-02").cast("timestamp_ntz")).write.parquet(f"{folder}/order_status_log.parquet")


def test_mart_is_not_built_when_a_blocking_check_fails(spark, workdir):
    write_shop(spark, workdir, [(1, 1, "10.00"), (1, 2, "20.00")])
    mart = rfm.rfm_segments_mart_job(spark, workdir, results_path=f"{workdir}/results")
    assert mart.count() == 0
    results = spark.read.parquet(f"{workdir}/results").filter("blocking and not passed")
    assert [r["check_name"] for r in results.collect()] == ["orders_id_unique"]


def test_mart_rebuild_gives_same_table(spark, data_dir, workdir):
    first = rfm.rfm_segments_mart_job(spark, f"{data_dir}/sf0.001", mart_path=f"{workdir}/mart").collect()
    second = rfm.rfm_segments_mart_job(spark, f"{data_dir}/sf0.001", mart_path=f"{workdir}/mart").collect()
    assert len(first) > 0 and sorted(first) == sorted(second)


def test_orders_without_a_known_shopper_are_set_aside(spark, workdir):
    """Shopper 2 spends most; orders of nobody and of an unknown shopper change nothing."""
    write_shop(spark, workdir, [(1, 1, "10.00"), (2, 2, "90.00"), (3, None, "500.00"), (4, 99, "700.00")])
    mart = rfm.rfm_segments_mart_job(spark, workdir)
    assert sorted(map(tuple, mart.collect())) == [(1, 2, 2, 2, "222"), (2, 3, 3, 3, "333"), (3, 1, 1, 1, "111")]
