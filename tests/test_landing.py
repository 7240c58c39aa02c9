"""Landed CSV files: declared-schema parsing, malformed lines, and the arrival stream."""

import csv
import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.plans.landing import landed_sales_load_job, load_landed_sales

HEADER = "﻿uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount,status"
# Made-up landed lines, including each kind of malformed line.
LINES = [
    'a1,2024-09-22 04:26:23,22,Tenmipo,10000384,Lika,Polison,50624,"eco, watch 674",4,12081.20,shipped',
    "a2,2024-09-22 04:58:47,16,Riosgargar,,Garzelan,Mar,50417,lamp,1,21741.50,refunded",
    "a3,22.09.2024 16:31,18,Los,10000015,Kafen,Mar,50112,mug,2,2992.60,shipped",
    "a4,2024-09-22 16:31:13,18,Los,10000015,Kafen,Mar,50112,mug,two,2992.60,shipped",
    "a5,2024-09-22 16:31:13,18,Los,10000015,Kafen",
    'a6,2024-09-22 16:31:13,18,Los,10000015,Kafen,Mar,50112,"mug,2,2992.60,shipped',
    'a7,2024-09-22 16:31:13,18,"Los ""Big""",10000015,Kafen,Mar,50112,mug,2,2992.60,shipped\r',
]


def write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))


def expected_sales(manifest, lines):
    """The daily sales by plain dictionaries and Python's own CSV reader."""
    held = defaultdict(dict)
    for r in lines:
        held[r["file_name"]][r["line_no"]] = r["line"].rstrip("\r")
    best, rest, log = {}, [], {}
    for m in manifest:
        name = m["file_name"].replace(".csv", "_v2.csv")
        name = name if held.get(name) else m["file_name"]
        data = {n: text for n, text in held.get(name, {}).items() if n > 1}
        log[m["file_name"]] = ("missing" if name not in held else
                               "loaded" if m["expected_rows"] in (None, len(data)) else "held back")
        for n, text in data.items() if log[m["file_name"]] == "loaded" else ():
            row = next(csv.reader([text]), [])
            try:
                if len(row) != 12 or text.count('"') % 2:
                    continue
                at = dt.datetime.strptime(row[1], "%Y-%m-%d %H:%M:%S") if row[1] else None
                city, customer, item, quantity = (int(row[i]) if row[i] else None for i in (2, 4, 7, 9))
                amount = float(row[10]) if row[10] else None
            except ValueError:
                continue
            sign = -1 if row[11].strip().lower() == "refunded" else 1
            sale = ((m["business_date"], name, n), (at, item, customer, city, sign, quantity, amount))
            if not row[0]:
                rest.append(sale)
            else:
                best[row[0]] = max(sale, best.get(row[0], sale), key=lambda s: s[0])
    fact = defaultdict(lambda: [None, None])
    for _, (at, item, customer, city, sign, *values) in [*best.values(), *rest]:
        if at and customer is not None:
            sums = fact[at.date(), item, customer, city]
            for i, v in enumerate(values):
                if v is not None:
                    sums[i] = (sums[i] or 0) + sign * v
    return log, {k: (q, a if a is None else round(a, 4)) for k, (q, a) in fact.items()}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_landed_sales_match_dictionaries(spark, data_dir, workdir, size):
    source = f"{data_dir}/{size}"
    manifest, lines = (spark.read.parquet(f"{source}/{t}.parquet").collect() for t in ("landing_files", "landing_lines"))
    log, fact = expected_sales(manifest, lines)
    for _ in range(2):
        rows = landed_sales_load_job(spark, source, workdir).collect()
        got = {tuple(r[c] for c in ("date_id", "item_id", "customer_id", "city_id")):
               (r["quantity"], None if r["payment_amount"] is None else round(r["payment_amount"], 4)) for r in rows}
        assert len(got) == len(rows) and got == fact
    assert {r["file_name"]: r["outcome"] for r in spark.read.parquet(f"{workdir}/file_log").collect()} == log


def test_resent_and_incomplete_files(spark, workdir):
    """Made-up drops: a complete re-send replaces a file, a short one is held back, one never came."""
    line = lambda i, quantity: f"{i},2024-09-22 10:00:00,1,Town,7,A,B,5,mug,{quantity},10.5,shipped"
    manifest = spark.createDataFrame([("a.csv", 1), ("b.csv", 2), ("c.csv", None), ("d.csv", 1)], "file_name string, expected_rows long") \
        .withColumn("business_date", F.to_date(F.lit("2024-09-22")))
    files = {"a.csv": [line("x", 1), line("y", 1)], "a_v2.csv": [line("x", 2) + "\r"], "b.csv": [line("z", 50)],
             "c.csv": [line("x", 3), line("", 10), line("", 10), "broken,line"]}
    lines = spark.createDataFrame([(name, n, text) for name, texts in files.items() for n, text in enumerate([HEADER, *texts], 1)],
                                  "file_name string, line_no int, line string")
    fact = load_landed_sales(manifest, lines, workdir)
    assert [tuple(r)[1:] for r in fact.select("date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount").collect()] == [(5, 7, 1, 23, 31.5)]
    outcomes = {r["file_name"]: (r["outcome"], r["loaded_name"]) for r in spark.read.parquet(f"{workdir}/file_log").collect()}
    assert outcomes == {"a.csv": ("loaded", "a_v2.csv"), "b.csv": ("held back", "b.csv"), "c.csv": ("loaded", "c.csv"), "d.csv": ("missing", None)}
    assert [tuple(r) for r in spark.read.parquet(f"{workdir}/quarantine").collect()] == [("c.csv", 5, "broken,line")]
