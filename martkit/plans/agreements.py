"""Vendor agreements over time: the terms that shipments were made under, and how they changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.compound import agreement_parts
from martkit.operators.ordered import Sort, ordered_scan
from martkit.sources.tables import read_table

TERMS = ["agreement_number", "agreement_rate", "agreement_commission"]


def shipment_terms(wide: DataFrame, archive: DataFrame) -> DataFrame:
    """Every shipment with a readable agreement: ``shipping_id, vendor_id, start``, agreement id and terms.

    Archived shipments start when they were booked, those of the wide table with their first state; their vendor and
    agreement come from their latest row. An id in both tables stands for two shipments.
    """
    latest = wide.groupBy("shipping_id").agg(
        F.max(F.struct("state_at", "row_id", "vendor_id", "agreement_info")).alias("last"), F.min("state_at").alias("start")) \
        .select("shipping_id", "last.vendor_id", "last.agreement_info", "start")
    both = latest.union(archive.select("shipping_id", "vendor_id", "agreement_info", F.col("booked_at").alias("start")))
    parts = [c.alias(n) for n, c in agreement_parts("agreement_info").items()]
    return both.select("shipping_id", "vendor_id", "start", *parts).filter("agreement_id is not null")


def agreement_terms_history(shipments: DataFrame) -> DataFrame:
    """One row per agreement and unbroken run of shipments with the same terms, with the time it was valid.

    Shipments are put in order once for all agreements, in ranges; the second scan sees only those that start a run.
    """
    ordered = ordered_scan(
        shipments.withColumn("terms", F.struct(*TERMS)), ["agreement_id"],
        [Sort("start"), Sort("shipping_id"), Sort("vendor_id"), *map(Sort, TERMS)], lag_cols=["terms"])
    starts = ordered.filter((F.col("_pos") == 0) | (F.col("terms") != F.col("prev_terms"))) \
        .select("agreement_id", *TERMS, "start", F.col("_pos").alias("at"), F.col("_group_rows").alias("rows"))
    return ordered_scan(starts, ["agreement_id"], [Sort("at")], lead_cols=["at", "start"]).select(
        "agreement_id", (F.col("_pos") + 1).cast("long").alias("version"), *TERMS, F.col("start").alias("valid_from"),
        F.col("next_start").alias("valid_to"), (F.coalesce("next_at", "rows") - F.col("at")).cast("long").alias("shipments"))


def vendor_agreement_drift(shipments: DataFrame) -> DataFrame:
    """Vendors' agreements whose shipments have more than one rate or commission, with the range of both."""
    measures = [f(c).alias(name) for c, many in (("agreement_rate", "rates"), ("agreement_commission", "commissions"))
                for f, name in ((F.count_distinct, many), (F.min, c.replace("agreement", "min")), (F.max, c.replace("agreement", "max")))]
    return shipments.groupBy("vendor_id", "agreement_id").agg(F.count(F.lit(1)).alias("shipments"), *measures) \
        .filter("rates > 1 or commissions > 1")


def _shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipment_terms(read_table(spark, source_dir, "shipping_wide"), read_table(spark, source_dir, "shipping_archive"))


def agreement_terms_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return agreement_terms_history(_shipments(spark, source_dir))


def vendor_agreement_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor_agreement_drift(_shipments(spark, source_dir))
