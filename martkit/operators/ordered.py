"""Skew-safe ordered scans: positions, running sums and neighbours within groups.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a key that holds a third of the table is processed by a single
core. ``ordered_scan`` splits the ordered rows into ranges at split points
sampled once and fixed as literals, runs the window per (group, range)
segment, and then repairs the segments of the few groups that straddle a
split point with a small, bounded table of offsets (at most three rows per
segment of such groups, and at most ``2 * split_points`` segments).

The same operator with no group columns gives table-wide positions without a
single-partition sort, which is what equal-count scoring (``ntile`` over the
whole customer base) needs.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Sort:
    """One ordering column: ascending or descending, with NULLs first or last."""

    name: str
    descending: bool = False
    nulls_first: bool | None = None  # default: NULLs first ascending, last descending

    @property
    def nulls_go_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first

    def column(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()


def ordered_scan(df: DataFrame, group_cols: Sequence[str], order: Sequence[Sort], *,
                 sum_cols: Sequence[str] = (), lag_cols: Sequence[str] = (),
                 lead_cols: Sequence[str] = (), first_cols: Sequence[str] = (), ranges: int | None = None,
                 total_rows: int | None = None, materialize: bool = True) -> DataFrame:
    """Add positions and running values within ``group_cols`` under ``order``.

    ``order`` must be a total order within a group (end it with a unique
    column). Added columns:

    * ``_pos`` -- 0-based position in the group; ``_group_rows`` -- group size;
    * ``running_<c>`` / ``total_<c>`` -- running and whole-group sums of each
      ``sum_cols`` column (NULLs count as 0);
    * ``prev_<c>`` and ``prev2_<c>`` -- the previous two values of each
      ``lag_cols`` column; ``next_<c>`` -- the next value of each ``lead_cols``;
      ``first_<c>`` -- the group's first value of each ``first_cols`` column.

    The rows are dealt into ``ranges`` of the order; by default their number
    and their size both grow with the square root of the table. With
    ``materialize`` the input is checkpointed first, so costly inputs are not
    computed again for the count and for sampling the range bounds.
    """
    spark = df.sparkSession
    group_cols, order = list(group_cols), list(order)
    if materialize:
        df = df.checkpoint(eager=True)
    n = df.count() if total_rows is None else total_rows
    ranges = ranges or max(1, round((n / 50) ** 0.5))
    by = [F.col(g).asc_nulls_first() for g in group_cols] + [s.column() for s in order]
    ranged = df.repartitionByRange(ranges, *by).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    def windowed(rows: DataFrame) -> DataFrame:
        seg = Window.partitionBy(*group_cols, "_range")
        w = seg.orderBy(*[s.column() for s in order])
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = rows.withColumn("_lpos", (F.row_number().over(w) - 1).cast("long")) \
            .withColumn("_seg_rows", F.count(F.lit(1)).over(seg))
        for c in sum_cols:
            local = local.withColumn(f"_run_{c}", F.coalesce(F.sum(c).over(running), F.lit(0))) \
                .withColumn(f"_segsum_{c}", F.coalesce(F.sum(c).over(seg), F.lit(0)))
        for c in lag_cols:
            local = local.withColumn(f"_lag1_{c}", F.lag(c, 1).over(w)) \
                .withColumn(f"_lag2_{c}", F.lag(c, 2).over(w))
        for c in lead_cols:
            local = local.withColumn(f"_lead1_{c}", F.lead(c, 1).over(w))
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        for c in first_cols:
            local = local.withColumn(f"_first_{c}", F.first(c).over(whole))
        return local

    local = windowed(ranged)
    # Only groups that lie in several ranges need repair: at most one for each bound between ranges.
    split = ranged
    if group_cols:
        groups = ranged.groupBy(*group_cols).agg(F.min("_range").alias("_low"), F.max("_range").alias("_high")) \
            .filter("_low < _high")
        split = ranged.join(F.broadcast(groups), [ranged[g].eqNullSafe(groups[g]) for g in group_cols], "left_semi")
    if lag_cols or lead_cols or first_cols:
        edge = windowed(split).filter((F.col("_lpos") == 0) | (F.col("_lpos") >= F.col("_seg_rows") - 2))
    else:  # offsets need only counts and sums, so nothing is sorted for them
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(f"_segsum_{c}") for c in sum_cols]
        edge = split.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_seg_rows"), *sums).withColumn("_lpos", F.lit(0))
    edge_cols = group_cols + ["_range", "_lpos", "_seg_rows"] + \
        [f"_segsum_{c}" for c in sum_cols] + list(dict.fromkeys(list(lag_cols) + list(lead_cols) + list(first_cols)))
    edge_rows = edge.select(*edge_cols).collect()

    fix_rows = _segment_fixups(edge_rows, group_cols, sum_cols, lag_cols, lead_cols, first_cols)
    fix_schema = T.StructType(
        [T.StructField(g, df.schema[g].dataType) for g in group_cols]
        + [T.StructField("_range", T.IntegerType()), T.StructField("_off_rows", T.LongType()),
           T.StructField("_grp_rows", T.LongType())]
        + [T.StructField(f"_off_{c}", local.schema[f"_run_{c}"].dataType) for c in sum_cols]
        + [T.StructField(f"_grp_{c}", local.schema[f"_run_{c}"].dataType) for c in sum_cols]
        + [T.StructField(f"_fprev1_{c}", df.schema[c].dataType) for c in lag_cols]
        + [T.StructField(f"_fprev2_{c}", df.schema[c].dataType) for c in lag_cols]
        + [T.StructField(f"_fnext1_{c}", df.schema[c].dataType) for c in lead_cols]
        + [T.StructField(f"_ffirst_{c}", df.schema[c].dataType) for c in first_cols])
    fix = spark.createDataFrame(fix_rows, fix_schema)

    cond = [local[g].eqNullSafe(fix[g]) for g in group_cols] + [local["_range"] == fix["_range"]]
    joined = local.join(F.broadcast(fix), cond, "left").drop(*[fix[g] for g in group_cols], fix["_range"])

    out = joined.withColumn("_pos", F.col("_lpos") + F.coalesce(F.col("_off_rows"), F.lit(0))) \
        .withColumn("_group_rows", F.coalesce(F.col("_grp_rows"), F.col("_seg_rows")))
    for c in sum_cols:
        out = out.withColumn(f"running_{c}", F.col(f"_run_{c}") + F.coalesce(F.col(f"_off_{c}"), F.lit(0))) \
            .withColumn(f"total_{c}", F.coalesce(F.col(f"_grp_{c}"), F.col(f"_segsum_{c}")))
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_lpos") >= 1, F.col(f"_lag1_{c}"))
                             .otherwise(F.col(f"_fprev1_{c}"))) \
            .withColumn(f"prev2_{c}", F.when(F.col("_lpos") >= 2, F.col(f"_lag2_{c}"))
                        .when(F.col("_lpos") == 1, F.col(f"_fprev1_{c}"))
                        .otherwise(F.col(f"_fprev2_{c}")))
    for c in lead_cols:
        out = out.withColumn(f"next_{c}", F.when(F.col("_lpos") < F.col("_seg_rows") - 1,
                                                 F.col(f"_lead1_{c}")).otherwise(F.col(f"_fnext1_{c}")))
    for c in first_cols:
        out = out.withColumn(f"first_{c}", F.when(F.col("_grp_rows").isNotNull(), F.col(f"_ffirst_{c}"))
                             .otherwise(F.col(f"_first_{c}")))
    keep = df.columns + ["_pos", "_group_rows"] + [f"first_{c}" for c in first_cols] \
        + [x for c in sum_cols for x in (f"running_{c}", f"total_{c}")] \
        + [x for c in lag_cols for x in (f"prev_{c}", f"prev2_{c}")] + [f"next_{c}" for c in lead_cols]
    return out.select(*keep)


def _segment_fixups(edge_rows, group_cols, sum_cols, lag_cols, lead_cols, first_cols=()) -> list[tuple]:
    """Offsets and neighbours that each straddling segment inherits from the others."""
    segments: dict[tuple, dict[int, dict]] = {}
    for r in edge_rows:
        g = tuple(r[c] for c in group_cols)
        seg = segments.setdefault(g, {}).setdefault(r["_range"], {
            "rows": r["_seg_rows"], "sums": {c: r[f"_segsum_{c}"] for c in sum_cols}, "by_pos": {}})
        seg["by_pos"][r["_lpos"]] = r
    out = []
    for g, by_range in segments.items():
        ranges = sorted(by_range)
        grp_rows = sum(by_range[x]["rows"] for x in ranges)
        zero = {c: by_range[ranges[0]]["sums"][c] * 0 for c in sum_cols}
        grp_sums = {c: sum((by_range[x]["sums"][c] for x in ranges), zero[c]) for c in sum_cols}
        off_rows, off_sums = 0, dict(zero)
        tail: dict[str, list] = {c: [] for c in lag_cols}
        for idx, x in enumerate(ranges):
            seg = by_range[x]
            nxt = by_range[ranges[idx + 1]]["by_pos"][0] if idx + 1 < len(ranges) else None
            row = list(g) + [x, off_rows, grp_rows] + [off_sums[c] for c in sum_cols] \
                + [grp_sums[c] for c in sum_cols] \
                + [(tail[c][-1] if tail[c] else None) for c in lag_cols] \
                + [(tail[c][-2] if len(tail[c]) > 1 else None) for c in lag_cols] \
                + [(nxt[c] if nxt is not None else None) for c in lead_cols] \
                + [by_range[ranges[0]]["by_pos"][0][c] for c in first_cols]
            out.append(tuple(row))
            for c in lag_cols:
                last = [seg["by_pos"][p][c] for p in sorted(seg["by_pos"]) if p >= seg["rows"] - 2]
                tail[c] = (tail[c] + last)[-2:]
            off_rows += seg["rows"]
            for c in sum_cols:
                off_sums[c] = off_sums[c] + seg["sums"][c]
    return out


def ntile_expr(position: Column, n: int, buckets: int) -> Column:
    """Equal-count bucket (1-based) of a 0-based position among ``n`` rows, as ``ntile``.

    With ``q, r = divmod(n, buckets)`` the first ``r`` buckets hold ``q + 1`` rows.
    """
    q, r = divmod(n, buckets)
    big = r * (q + 1)
    first = (position / F.lit(q + 1)).cast("long") + 1
    if q == 0:
        return first
    rest = F.lit(r) + ((position - F.lit(big)) / F.lit(q)).cast("long") + 1
    return F.when(position < F.lit(big), first).otherwise(rest).cast("long")


def equal_count_scores(df: DataFrame, order: Sequence[Sort], buckets: int, score_col: str,
                       materialize: bool = True, **scan_options) -> DataFrame:
    """Table-wide ``ntile(buckets)`` over ``order`` without a single-partition sort."""
    if materialize:
        df = df.checkpoint(eager=True)
    n = df.count()
    scanned = ordered_scan(df, [], order, total_rows=n, materialize=False, **scan_options)
    return scanned.withColumn(score_col, ntile_expr(F.col("_pos"), n, buckets)) \
        .drop("_pos", "_group_rows")


def tie_shares(scanned: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Add ``share_below`` and ``share_at_most`` of ``value`` within its group, as ``percent_rank`` and ``cume_dist``.

    ``scanned`` comes from ``ordered_scan`` over the same groups with ``value`` descending. Rows with equal values are
    counted by an aggregate, so neither a large group nor a large tie is held by one task. ``share_below`` is the share
    of the other rows that are smaller (0 in a group of one), ``share_at_most`` that of all rows that are not greater.
    """
    keys = [*group_cols, value]
    ties = scanned.groupBy(*keys).agg(F.min("_pos").alias("_greater"), F.count(F.lit(1)).alias("_equal"))
    joined = scanned.join(ties, [scanned[k].eqNullSafe(ties[k]) for k in keys]).drop(*[ties[k] for k in keys])
    at_most = F.col("_group_rows") - F.col("_greater")
    return joined.withColumn("share_below", F.coalesce(F.try_divide(at_most - F.col("_equal"), F.col("_group_rows") - 1), F.lit(0.0))) \
        .withColumn("share_at_most", at_most / F.col("_group_rows")).drop("_greater", "_equal")
