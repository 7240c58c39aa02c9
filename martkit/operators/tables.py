"""General table operators: joins to dimensions, reconciliation, versioned upserts, period marts, SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.dedup import latest_per_key


def dimension_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Add dimension attributes to every fact row; fails when the dimension repeats a key.

    A repeated key would multiply fact rows, so it is rejected before joining.
    The optimizer broadcasts the dimension when its estimated size allows.
    """
    if how not in ("left", "inner"):
        raise ValueError("dimension_join supports 'left' and 'inner'")
    repeated = dim.groupBy(*on).count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"dimension repeats a key of {list(on)}")
    return fact.join(dim, list(on), how)


def reconcile_tables(before: DataFrame, after: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows missing from ``after`` and extra in it, respecting duplicates (NULLs compare equal).

    With ``keys``, a key present on both sides with different values is
    reported once as 'changed' (with the after values) instead of as a
    missing and an extra row.
    """
    missing = before.exceptAll(after).withColumn("side", F.lit("missing"))
    extra = after.exceptAll(before).withColumn("side", F.lit("extra"))
    if not keys:
        return missing.unionByName(extra)
    changed_keys = missing.select(*keys).intersect(extra.select(*keys))
    changed = extra.join(changed_keys, [extra[k].eqNullSafe(changed_keys[k]) for k in keys], "left_semi") \
        .withColumn("side", F.lit("changed"))
    only_missing = missing.join(changed_keys, [missing[k].eqNullSafe(changed_keys[k]) for k in keys], "left_anti")
    only_extra = extra.join(changed_keys, [extra[k].eqNullSafe(changed_keys[k]) for k in keys], "left_anti")
    return only_missing.unionByName(only_extra).unionByName(changed)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """The next snapshot: new keys are inserted and the highest version wins.

    On equal versions the batch beats the target. Two batch rows with the same
    key and version but different values are an error, as the winner would be
    arbitrary.
    """
    conflicts = batch.groupBy(*keys, version_col).agg(F.count_distinct(F.struct(*batch.columns)).alias("n")) \
        .filter(F.col("n") > 1).limit(1).count()
    if conflicts:
        raise ValueError("the batch holds conflicting rows for one key and version")
    tagged = target.withColumn("_from_batch", F.lit(0)).unionByName(batch.withColumn("_from_batch", F.lit(1)))
    return latest_per_key(tagged, list(keys), [version_col, "_from_batch"]).drop("_from_batch")


def period_start(date_col: Column | str, grain: str) -> Column:
    """First day of the day, week (from Monday) or month of ``date_col``."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    if grain == "day":
        return F.to_date(col)
    if grain in ("week", "month"):
        return F.to_date(F.date_trunc(grain, col))
    raise ValueError(f"unknown grain {grain}")


def period_mart(fact: DataFrame, date_col: str, grain: str, dims: Sequence[str],
                measures: dict[str, Column]) -> DataFrame:
    """A mart by period and dimensions with the given aggregate measures (name -> aggregate)."""
    return fact.groupBy(period_start(date_col, grain).alias("period_start"), *dims) \
        .agg(*[m.alias(name) for name, m in measures.items()])


def cte_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame] | None = None,
              params: dict | None = None) -> DataFrame:
    """Run Spark SQL (CTEs included) over named inputs and bound values.

    Inputs are named in braces (``{orders}``) and values with markers
    (``:as_of``), so no value is pasted into the SQL text.
    """
    return spark.sql(sql, args=params or {}, **(tables or {}))


def sql_materialize(spark: SparkSession, sql: str, target: str, location: str,
                    tables: dict[str, DataFrame] | None = None, params: dict | None = None,
                    mode: str = "overwrite") -> DataFrame:
    """Store a query's result as the catalog table ``target`` at ``location``; return the stored table."""
    cte_query(spark, sql, tables, params).write.mode(mode).format("parquet").option("path", location) \
        .saveAsTable(target)
    spark.catalog.refreshTable(target)
    return spark.table(target)
