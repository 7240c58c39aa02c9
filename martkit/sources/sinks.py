"""Writing tables: partitioned catalog tables whose partitions are replaced in place.

A refresh writes its new rows to a staging folder first and publishes from
there, so a job never overwrites a table it is reading, and a retried task
re-writes the same staged files instead of appending duplicates.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.session import shared_dir


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_cols: Sequence[str] = ()) -> None:
    """Register a Parquet table at ``location`` (columns in ``schema`` order, partitions last)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{location}'")
    if partition_cols:
        try:
            spark.catalog.recoverPartitions(name)
        except Exception:
            pass  # a new location has no partitions to recover yet


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new staging folder on shared storage and return it read back."""
    folder = folder or f"{shared_dir(df.sparkSession)}/martkit/staging/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet rows under ``path``; None when nothing was written there yet. Other failures are raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _sql_literal(value, dtype: T.DataType) -> str:
    if isinstance(dtype, T.DateType):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def replace_partitions(spark: SparkSession, name: str, rows: DataFrame, partition_col: str,
                       touched: Iterable | None = None, reads_target: bool = True, rebalance: bool = True) -> None:
    """Replace the partitions of ``name`` present in ``rows``; clear ``touched`` ones left empty.

    When ``rows`` is computed from ``name`` itself (``reads_target``) it is
    staged first, so the table is never overwritten while it is read. The
    rows are rebalanced by the partition column before writing: adaptive
    execution then writes few, evenly sized files per partition and splits a
    partition that holds far more rows than the others. Rows that are already
    dealt by that column can do without (``rebalance``).
    """
    table_cols = spark.table(name).columns
    out = rows.select(*table_cols)
    staged = stage(out) if reads_target else out
    dealt = staged.hint("rebalance", partition_col) if rebalance else staged
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(partition_col).parquet(table_location(spark, name))
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    if touched is None:
        return
    present = {r[0] for r in staged.select(partition_col).distinct().collect()}
    dtype = spark.table(name).schema[partition_col].dataType
    data_cols = [f for f in spark.table(name).schema.fields if f.name != partition_col]
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    for value in sorted(set(touched) - present, key=lambda v: (v is None, v)):
        if value is None:
            continue
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = "
                  f"{_sql_literal(value, dtype)}) SELECT {nulls} WHERE false")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def replace_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace all rows of the unpartitioned table ``name`` (``rows`` may read ``name``)."""
    staged = stage(rows.select(*spark.table(name).columns))
    staged.write.mode("overwrite").parquet(table_location(spark, name))
    spark.catalog.refreshTable(name)


def distinct_values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (dates, weeks) for partition bookkeeping."""
    return [r[0] for r in df.select(col).distinct().collect()]


def date_list(values: Iterable) -> list[dt.date]:
    return sorted(v for v in values if v is not None)


def partition_filter(col: str, values: Sequence) -> F.Column:
    """``col IN values`` for partition pruning (values are a bounded list of periods)."""
    if not values:
        return F.lit(False)
    return F.col(col).isin(list(values))
