"""Judge URLs by allow and block rules on hosts and path prefixes, as a sort-merge range join.

A rule covers an interval of sorted URLs: those of its host (and subdomains) whose path starts with the
rule's path. URLs are keyed by each suffix of their host that has rules, then rules and URLs of one host
are sorted together by path and swept once. The sweep keeps the stack of rules that enclose the last
rule seen; the innermost one that still encloses the URL applies. Busy hosts are dealt out over several
sweeps, each with a copy of the host's rules. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _with_enclosing(rules: DataFrame) -> DataFrame:
    """Each rule with ``stack``: the rules of its host whose path its own path starts with, shortest first."""
    starts = rules.withColumn("_start", F.explode(F.expr(
        "transform(sequence(0, char_length(path)), n -> substring(path, 1, n))")))
    outer = rules.toDF("_host", "_outer", "_verdict")
    return starts.join(outer,
                       (F.col("host") == F.col("_host")) & (F.col("_start") == F.col("_outer"))) \
        .groupBy("host", "path").agg(F.sort_array(F.collect_list(
            F.struct(F.length("_outer").alias("length"), F.col("_outer").alias("path"),
                     F.col("_verdict").alias("verdict")))).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, *, otherwise: str = "allow", urls_per_sweep: int = 10_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rules`` holds ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains when the
    URL's path starts with the rule's; of those that fit, the longest (host and path together) applies.
    A URL without one gets ``rule`` NULL and the verdict ``otherwise``. The host is what follows the
    first ``://``, in lower case; a NULL url or one without ``://`` has an empty host and path, and no
    rule. Of equal rules with different verdicts the alphabetically last (block) applies; rules with a
    NULL in host, path or verdict are ignored. Columns of ``pages`` named like the new ones are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    part = lambda n: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    split = pages.withColumn("host", F.translate(part(1), _UPPER, _LOWER)).withColumn("path", part(2))
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict") \
        .dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    ruled_hosts = rules.select("host").distinct()

    urls = split.filter("host != ''").select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixed = urls.withColumn("_labels", labels).withColumn("key", F.explode(F.expr(
        "transform(sequence(1, size(_labels)), n -> array_join(slice(_labels, n, size(_labels)), '.'))"))) \
        .join(ruled_hosts.withColumnRenamed("host", "key"), "key", "left_semi")
    sweeps = suffixed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / urls_per_sweep).alias("sweeps"))
    dealt = suffixed.join(sweeps, "key").select(
        "key", F.pmod(F.xxhash64("host", "path"), "sweeps").alias("sweep"), "path", F.lit(1).alias("kind"), "host",
        F.lit(None).cast("array<struct<length:int,path:string,verdict:string>>").alias("stack"))
    copies = _with_enclosing(rules).join(sweeps.withColumnRenamed("key", "host"), "host").select(
        F.col("host").alias("key"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("sweeps") - 1)).alias("sweep"),
        "path", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"), "stack")

    order = Window.partitionBy("key", "sweep").orderBy("path", "kind").rowsBetween(Window.unboundedPreceding, 0)
    # Both sides lie by key alone after the joins; a busy host's sweeps go to tasks of their own.
    found = dealt.unionByName(copies).repartition("key", "sweep").withColumn("stack", F.last("stack", ignorenulls=True).over(order)) \
        .filter("kind = 1").withColumn("_in", F.expr("try_element_at(filter(stack, r -> startswith(path, r.path)), -1)")) \
        .filter("_in is not null").withColumn("_rule", F.concat("key", "_in.path"))
    longest = found.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max(F.struct(
        F.length("_rule"), F.length("key"), F.col("_rule").alias("rule"), F.col("_in.verdict").alias("verdict"))).alias("_best"))
    return split.join(longest, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left") \
        .withColumn("rule", F.col("_best.rule")) \
        .withColumn("verdict", F.coalesce("_best.verdict", F.lit(otherwise))).drop("_host", "_path", "_best")


def judged_pages_job(spark: SparkSession, source: str) -> DataFrame:
    """Verdict of the standing allow and block rules on the url of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
