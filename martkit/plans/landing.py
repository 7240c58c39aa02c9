"""Expected CSV drops: arrival, timeliness and declared row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import clean_status
from martkit.operators.checks import RESULT_COLUMNS
from martkit.operators.dedup import latest_per_key
from martkit.plans.feed import sales_fact
from martkit.session import new_run_dir
from martkit.sources.landing import parse_csv_lines
from martkit.sources.tables import read_table


def arrivals(lines: DataFrame) -> DataFrame:
    """Per arrived file name: earliest arrival and number of data lines."""
    return lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"))


def file_sensor(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether each expected file arrived, when, on time, and whether it holds data."""
    joined = manifest.join(arrivals(lines), "file_name", "left")
    arrived = F.col("arrived_at").isNotNull()
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0))
    on_time = arrived & (F.col("arrived_at") <= F.col("due_at"))
    state = F.when(~arrived, "missing").when(data_lines == 0, "header_only") \
        .when(~on_time, "late").otherwise("ready")
    return joined.select(
        "file_name", "business_date", arrived.alias("arrived"), "arrived_at", on_time.alias("on_time"),
        data_lines.cast("long").alias("data_lines"), state.alias("state"),
        (F.col("required") & state.isin("missing", "header_only")).alias("blocks_run"))


def row_count_checks(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One check per file with a declared row count: data lines against the declaration."""
    joined = manifest.filter(F.col("expected_rows").isNotNull()).join(arrivals(lines), "file_name", "left")
    observed = F.coalesce(F.col("data_lines"), F.lit(0))
    return joined.select(
        F.concat(F.lit("row_count:"), F.col("file_name")).alias("check_name"),
        observed.cast("double").alias("observed"), F.col("expected_rows").cast("double").alias("expected"),
        (observed == F.col("expected_rows")).alias("passed"), F.col("required").alias("blocking")) \
        .select(*RESULT_COLUMNS)


def file_outcomes(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per expected file: which landed file stands for it, and whether that is ``loaded``, ``held back`` or ``missing``.

    A re-sent file (``_v2`` before ``.csv``) with any line replaces the original. A file without a data line count that
    matches the declared one is held back whole; without a declaration any count will do.
    """
    landed = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    resent = F.regexp_replace("file_name", r"\.csv$", "_v2.csv")
    names = manifest.select("file_name", "business_date", "expected_rows", F.explode(F.array(F.lit(False), F.lit(True))).alias("resent")) \
        .withColumn("name", F.when(F.col("resent"), resent).otherwise(F.col("file_name")))
    arrived = names.join(landed.withColumnRenamed("file_name", "name"), "name", "left")
    newest = arrived.groupBy("file_name", "business_date", "expected_rows").agg(
        F.max(F.when(F.col("data_lines").isNotNull(), F.struct("resent", "name", "data_lines"))).alias("as"))
    complete = F.col("expected_rows").isNull() | (F.col("expected_rows") == F.col("as.data_lines"))
    return newest.select("file_name", "business_date", F.col("as.name").alias("loaded_name"), "expected_rows",
                         F.col("as.data_lines").alias("data_lines"),
                         F.when(F.col("as").isNull(), "missing").when(complete, "loaded").otherwise("held back").alias("outcome"))


def load_landed_sales(manifest: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Bring the landed order files to the daily sales fact and return it.

    Writes three tables below ``target``, each replaced as a whole: ``file_log`` (the outcome of every expected file),
    ``quarantine`` (malformed lines of loaded files, with file name and line number) and ``sales_fact``, partitioned by
    ``date_id``. Of lines that share a ``uniq_id``, the one from the latest business date counts, then that from the
    greater file name and line number; lines without an id all count.
    """
    spark = manifest.sparkSession
    lines = lines.dropDuplicates(["file_name", "line_no"])
    file_outcomes(manifest, lines).write.mode("overwrite").parquet(f"{target}/file_log")
    loaded = spark.read.parquet(f"{target}/file_log").filter("outcome = 'loaded'") \
        .select(F.col("loaded_name").alias("file_name"), "business_date")
    text = F.regexp_replace("line", "\r$", "").alias("line")
    parsed = parse_csv_lines(lines.join(loaded.select("file_name"), "file_name", "left_semi").select("file_name", "line_no", text))
    parsed.write.mode("overwrite").parquet(f"{target}/lines")
    stored = spark.read.parquet(f"{target}/lines")
    stored.filter("malformed").select("file_name", "line_no", "raw_line").write.mode("overwrite").parquet(f"{target}/quarantine")
    rows = stored.filter("not malformed").drop("malformed", "raw_line").join(loaded, "file_name") \
        .withColumnRenamed("date_time", "event_at").withColumn("status", clean_status("status", null_as="shipped"))
    known = latest_per_key(rows.filter("uniq_id is not null"), ["uniq_id"], ["business_date", "file_name", "line_no"])
    fact = sales_fact(known.unionByName(rows.filter("uniq_id is null")))
    fact.hint("rebalance", "date_id").write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("date_id").parquet(f"{target}/sales_fact")
    return spark.read.schema(fact.schema).parquet(f"{target}/sales_fact")


def landed_sales_load_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return load_landed_sales(read_table(spark, source_dir, "landing_files"), read_table(spark, source_dir, "landing_lines"),
                             target or new_run_dir(spark, "landed_sales_load"))


def landing_file_sensor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_sensor(read_table(spark, source_dir, "landing_files"),
                       read_table(spark, source_dir, "landing_lines"))


def increment_row_count_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_count_checks(read_table(spark, source_dir, "landing_files"),
                            read_table(spark, source_dir, "landing_lines"))


def increment_rows(increments: DataFrame, feed: DataFrame) -> DataFrame:
    """Per report date: rows that its increments declare against rows that the feed holds.

    A date without increments, or with one that declares no count, has nothing to compare with and fails.
    """
    declared = increments.groupBy("report_date").agg(
        F.when(F.count_if(F.col("declared_rows").isNull()) == 0, F.sum("declared_rows")).alias("expected"))
    held = feed.groupBy("report_date").agg(F.count(F.lit(1)).alias("observed"))
    both = declared.join(held, "report_date", "full").withColumn("observed", F.coalesce("observed", F.lit(0)))
    return both.select(
        "report_date", F.lit("increment_rows").alias("check_name"), F.col("observed").cast("double").alias("observed"),
        F.col("expected").cast("double").alias("expected"),
        F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)).alias("passed"), F.lit(True).alias("blocking"))


def increment_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return increment_rows(spark.read.parquet(f"{source_dir}/feed_increments.parquet"),
                          read_table(spark, source_dir, "order_feed"))
