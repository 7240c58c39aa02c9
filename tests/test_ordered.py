"""Skew-safe ordered scans equal plain windows, whatever the data and ranges."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.operators.ordered import Sort, equal_count_scores, ordered_scan

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3, None]), st.one_of(st.none(), st.integers(-3, 3)),
              st.floats(-100, 100, allow_nan=False)),
    min_size=0, max_size=120)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, descending=st.booleans(), ranges=st.integers(1, 9))
def test_scan_matches_window(spark, rows, descending, ranges):
    data = [(i, g, t, v) for i, (g, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g long, t int, v double")
    order = [Sort("t", descending=descending), Sort("id")]
    out = ordered_scan(df, ["g"], order, sum_cols=["v"], lag_cols=["id"], lead_cols=["id"], first_cols=["id"],
                       ranges=ranges)
    w = Window.partitionBy("g").orderBy(*[s.column() for s in order])
    ref = df.select("id", (F.row_number().over(w) - 1).alias("pos"),
                    F.count("*").over(Window.partitionBy("g")).alias("n"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                    F.lag("id").over(w).alias("p1"), F.lag("id", 2).over(w).alias("p2"),
                    F.lead("id").over(w).alias("n1"),
                    F.first("id").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("f"))
    got = {r["id"]: r for r in out.collect()}
    for r in ref.collect():
        o = got[r["id"]]
        assert o["_pos"] == r["pos"] and o["_group_rows"] == r["n"]
        assert abs(o["running_v"] - r["run"]) < 1e-6
        assert (o["prev_id"], o["prev2_id"], o["next_id"]) == (r["p1"], r["p2"], r["n1"])
        assert o["first_id"] == r["f"]


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=0, max_size=90),
       buckets=st.integers(1, 7), partitions=st.integers(1, 5))
def test_equal_count_scores_match_ntile(spark, values, buckets, partitions):
    df = spark.createDataFrame(list(enumerate(values)), "id long, x int").repartition(partitions)
    order = [Sort("x", descending=True, nulls_first=True), Sort("id")]
    scored = equal_count_scores(df, order, buckets, "score", ranges=6)
    ref = df.select("id", F.ntile(buckets).over(Window.orderBy(*[s.column() for s in order])).alias("nt"))
    assert {r["id"]: r["score"] for r in scored.collect()} == {r["id"]: r["nt"] for r in ref.collect()}


def test_hot_group_is_split_across_ranges(spark):
    rows = [(i, 1 if i % 3 else i % 50, i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g long, t long")
    out = ordered_scan(df, ["g"], [Sort("t"), Sort("id")], ranges=300)
    hot = out.filter("g = 1").orderBy("_pos").select("id").collect()
    expected = sorted((r for r in rows if r[1] == 1), key=lambda r: (r[2], r[0]))
    assert [r["id"] for r in hot] == [r[0] for r in expected]
