"""Reading stored tables, optionally against a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as Parquet under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


class SchemaMismatch(ValueError):
    """A declared column is missing from the stored table or has another type."""


def validate_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` naming the first declared column that is absent or mistyped."""
    stored = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in stored:
            raise SchemaMismatch(f"column {f.name} is missing from the table")
        if stored[f.name] != f.dataType:
            raise SchemaMismatch(
                f"column {f.name} has type {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")


def typed_scan(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a Parquet table after checking its stored schema against ``declared``.

    The check reads only the file footers, before any row is read. Returns the
    declared columns, every row unchanged.
    """
    stored = spark.read.parquet(path)
    validate_schema(stored.schema, declared)
    return stored.select(*[f.name for f in declared.fields])
