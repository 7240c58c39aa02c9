"""Reading delimited and JSON files with a declared schema, keeping malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def file_ingest(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                options: dict | None = None) -> DataFrame:
    """Rows of CSV or JSON files read with ``schema`` (never inferred).

    A record that does not fit the schema keeps its text in ``_corrupt_record``
    with the typed fields NULL; every row carries its ``source_file``. The
    parsed rows are checkpointed before use, because Spark refuses queries
    that read only the corrupt-record column of raw files.
    """
    if fmt not in ("csv", "json"):
        raise ValueError("file_ingest reads csv or json")
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    reader = spark.read.format(fmt).schema(with_corrupt).option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", CORRUPT)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    rows = reader.load(path).withColumn("source_file", F.col("_metadata.file_path"))
    return rows.checkpoint(eager=True)
