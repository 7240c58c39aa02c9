"""Control totals of the marts against the SQL that states the marts."""

from pathlib import Path

import pytest

from martkit.plans.control import control_totals, mart_control_totals_job

SQL_DIR = Path(__file__).resolve().parents[1] / "martkit" / "plans" / "sql"
OBSERVED = {"sales_quantity": ("sum(quantity)", "sales_fact_daily"), "sales_revenue": ("sum(payment_amount)", "sales_fact_daily"),
            "rfm_shoppers": ("count(*)", "rfm_segments_mart"), "rfm_revenue": ("sum(monetary)", "rfm_monetary_scores"),
            }


def test_lost_rows_fail(spark):
    mart, source = spark.range(97), spark.range(100)
    checks = {"all": (source, "count(*)", source, "count(*)"), "few lost": (spark.range(99), "count(*)", source, "count(*)"),
              "lost": (mart, "count(*)", source, "count(*)"), "empty": (spark.range(0), "sum(id)", spark.range(0), "sum(id)")}
    assert [r["passed"] for r in control_totals(spark, checks, 0.01).collect()] == [True, True, False, True]
