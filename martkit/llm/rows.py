"""Carry a table's further columns through joins without their names clashing with helper columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id, text, text_key, rest``: ``rest`` holds all columns but the text, numbered instead of named."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.struct(
        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text"]).alias("rest"))


def unpacked(rows: DataFrame, columns: Sequence[str], *more: str) -> DataFrame:
    """The table that was ``packed``, with ``text`` as it is now, and ``more`` columns."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"rest.c{i}").alias(c) for i, c in enumerate(columns)], *more)
