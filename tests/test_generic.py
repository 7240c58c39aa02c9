"""General operators: file and HTTP ingestion, dimension joins, reconciliation, upserts, period marts, SQL."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators import tables as O
from martkit.plans.feed import column_profile
from martkit.sources.files import file_ingest
from martkit.sources.http import http_ingest


def test_file_ingest_keeps_malformed_records(spark, workdir):
    folder = os.path.join(workdir, "csv")
    os.makedirs(folder)
    # Made-up export with one corrupted line.
    with open(os.path.join(folder, "a.csv"), "w") as handle:
        handle.write("id,v\n1,10\n2,x\n3,30\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", T.IntegerType())])
    rows = {r["id"]: r for r in file_ingest(spark, folder, "csv", schema).collect()}
    assert rows[1]["v"] == 10 and rows[1]["_corrupt_record"] is None
    assert rows[2]["v"] is None and rows[2]["_corrupt_record"] == "2,x"
    assert rows[3]["source_file"].endswith("a.csv")
    jfolder = os.path.join(workdir, "json")
    os.makedirs(jfolder)
    with open(os.path.join(jfolder, "b.json"), "w") as handle:
        handle.write('{"id": 1, "v": 5}\n{"id": 2, "v": \n')
    jrows = sorted(file_ingest(spark, jfolder, "json", schema).collect(), key=lambda r: r["_corrupt_record"] or "")
    assert jrows[0]["v"] == 5 and jrows[1]["_corrupt_record"].startswith('{"id": 2')


def test_http_ingest_retries_and_parses(spark):
    # A made-up transport: one URL fails once then succeeds, one always fails, one is not found.
    calls = {}

    def transport(url):
        calls[url] = calls.get(url, 0) + 1
        if url.endswith("/flaky") and calls[url] == 1:
            return 503, ""
        if url.endswith("/down"):
            raise ConnectionError("refused")
        if url.endswith("/missing"):
            return 404, '{"error": "not found"}'
        return 200, '{"rows": 7}'

    urls = spark.createDataFrame([(f"http://reports.test/{p}",) for p in ("ok", "flaky", "down", "missing")], "url string")
    out = {r["url"].rsplit("/", 1)[1]: r for r in
           http_ingest(urls, "url", "rows long, error string", transport, retries=2, tasks=2, backoff=0).collect()}
    assert out["ok"]["http_status"] == 200 and out["ok"]["parsed"]["rows"] == 7 and out["ok"]["attempts"] == 1
    assert out["flaky"]["http_status"] == 200 and out["flaky"]["attempts"] == 2
    assert out["down"]["http_status"] is None and "refused" in out["down"]["error"] and out["down"]["attempts"] == 3
    assert out["missing"]["http_status"] == 404 and out["missing"]["parsed"]["error"] == "not found"


def test_dimension_join(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, 99)], "k long, v long")
    dim = spark.createDataFrame([(10, "a"), (20, "b")], "v long, name string")
    assert O.dimension_join(fact, dim, ["v"]).count() == 3
    assert O.dimension_join(fact, dim, ["v"], "inner").count() == 2
    with pytest.raises(ValueError):
        O.dimension_join(fact, dim.unionByName(dim.limit(1)), ["v"])


def test_reconcile_tables(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None)], "k long, v string")
    after = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d"), (1, "z")], "k long, v string")
    plain = sorted((r["side"], r["k"], r["v"]) for r in O.reconcile_tables(before, after).collect())
    assert plain == [("extra", 1, "z"), ("extra", 4, "d"), ("missing", 2, "b")]
    assert O.reconcile_tables(before, before).count() == 0
    b2 = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    a2 = spark.createDataFrame([(1, "a"), (2, "c"), (3, "e")], "k long, v string")
    keyed = sorted((r["side"], r["k"], r["v"]) for r in O.reconcile_tables(b2, a2, ["k"]).collect())
    assert keyed == [("changed", 2, "c"), ("extra", 3, "e")]


def test_upsert_versions(spark):
    # The increment case: stale, superseded within the batch, update, move, insert.
    target = spark.createDataFrame([(1, "2024-01-01", 10.0, 1), (2, "2024-01-01", 20.0, 1), (3, "2024-01-02", 30.0, 1)],
                                   "order_id long, day string, amount double, version long")
    batch = spark.createDataFrame([(1, "2024-01-01", 99.0, 0), (2, "2024-01-01", 22.0, 2), (2, "2024-01-01", 25.0, 3),
                                   (3, "2024-01-03", 30.0, 2), (4, "2024-01-03", 40.0, 1)],
                                  "order_id long, day string, amount double, version long")
    nxt = O.upsert(target, batch, ["order_id"], "version")
    assert sorted(tuple(r) for r in nxt.collect()) == [
        (1, "2024-01-01", 10.0, 1), (2, "2024-01-01", 25.0, 3), (3, "2024-01-03", 30.0, 2), (4, "2024-01-03", 40.0, 1)]
    assert sorted(O.upsert(nxt, batch, ["order_id"], "version").collect()) == sorted(nxt.collect())
    mart = {r["period_start"]: r["amount"] for r in O.period_mart(
        nxt.withColumn("day", F.to_date("day")), "day", "day", [], {"amount": F.sum("amount")}).collect()}
    assert mart == {dt.date(2024, 1, 1): 35.0, dt.date(2024, 1, 3): 70.0}
    with pytest.raises(ValueError):
        O.upsert(target, batch.unionByName(spark.createDataFrame([(4, "x", 1.0, 1)], batch.schema)), ["order_id"], "version")


def test_period_starts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 10, 15, 0),)], "ts timestamp_ntz")
    row = df.select(O.period_start("ts", "week").alias("w"), O.period_start("ts", "month").alias("m")).first()
    assert row["w"] == dt.date(2024, 1, 8) and row["m"] == dt.date(2024, 1, 1)


def test_cte_query_and_materialize(spark, workdir):
    orders = spark.createDataFrame([(1, 5.0), (2, 7.0)], "id long, cost double")
    sql = "WITH big AS (SELECT * FROM {orders} WHERE cost > :floor) SELECT count(*) AS n FROM big"
    assert O.cte_query(spark, sql, {"orders": orders}, {"floor": 6.0}).first()["n"] == 1
    stored = O.sql_materialize(spark, sql, "big_orders_count", f"{workdir}/t", {"orders": orders}, {"floor": 1.0})
    stored = O.sql_materialize(spark, sql, "big_orders_count", f"{workdir}/t", {"orders": orders}, {"floor": 1.0})
    assert [r["n"] for r in stored.collect()] == [2]


def test_approximate_profile(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/order_feed.parquet")
    exact = {r["column_name"]: r for r in column_profile(feed).collect()}
    approx = {r["column_name"]: r for r in column_profile(feed, exact=False).collect()}
    for name, row in exact.items():
        assert approx[name]["nulls"] == row["nulls"] and approx[name]["min_value"] == row["min_value"]
        assert abs(approx[name]["distinct_values"] - row["distinct_values"]) <= 0.1 * row["distinct_values"] + 2
