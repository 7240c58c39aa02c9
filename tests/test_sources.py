"""Readers and writers: typed scans, JDBC round trips, API bodies, catalogue joins."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import types as T

from martkit.plans import feed
from martkit.sources.sinks import read_if_written
from martkit.sources.tables import SchemaMismatch, typed_scan

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_typed_scan(spark, workdir):
    spark.createDataFrame([(1, "x")], "order_id long, status string").write.parquet(f"{workdir}/t")
    ok = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("status", T.StringType())])
    assert typed_scan(spark, f"{workdir}/t", ok).count() == 1
    with pytest.raises(SchemaMismatch, match="status"):
        typed_scan(spark, f"{workdir}/t", T.StructType([T.StructField("status", T.IntegerType())]))
    with pytest.raises(SchemaMismatch, match="cost"):
        typed_scan(spark, f"{workdir}/t", T.StructType([T.StructField("cost", T.DecimalType(18, 2))]))


def test_only_missing_data_reads_as_none(spark, workdir):
    assert read_if_written(spark, f"{workdir}/none") is None
    spark.range(3).write.parquet(f"{workdir}/some")
    assert read_if_written(spark, f"{workdir}/some").count() == 3
    spark.createDataFrame([("not Parquet",)], "value string").write.text(f"{workdir}/broken")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_written(spark, f"{workdir}/broken").count()


def test_enrich_rejects_repeated_catalogue_keys(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/sf0.001/order_feed.parquet")
    goods = spark.read.parquet(f"{data_dir}/sf0.001/goods.parquet")
    assert feed.goods_enrich(orders, goods).count() == orders.count()
    with pytest.raises(ValueError, match="product_id"):
        feed.goods_enrich(orders, goods.unionByName(goods.limit(1)))
