"""Keeping one row per key.

``latest_per_key`` picks the greatest row of each key under a total order
with an aggregate (``max`` of a struct), not a window: the aggregate combines
map-side before the shuffle, so a key holding a third of the rows is reduced
on every task instead of landing whole in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_field(c: Column | str, i: int) -> Column:
    return (F.col(c) if isinstance(c, str) else c).alias(f"_o{i}")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` fields compare ascending with NULL lowest; negate a field (or
    compare a flag) to flip its direction. Include a unique column last to make
    the choice deterministic.
    """
    # Columns that the order names are read from there: a wide row isn't shuffled twice over.
    places = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str) and c not in keys}
    payload = [c for c in df.columns if c not in keys and c not in places]
    ranked = F.struct(*[_order_field(c, i) for i, c in enumerate(order)], *[F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)])
    places |= {c: f"_p{i}" for i, c in enumerate(payload)}
    return (df.groupBy(*keys)
            .agg(F.max(ranked).alias("_best"))
            .select(*[F.col("_best")[places[c]].alias(c) if c in places else c for c in df.columns]))


def null_count(columns: Sequence[str]) -> Column:
    """Number of NULL fields among ``columns``."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, place: str = "place") -> DataFrame:
    """The first ``n`` rows per key under ``order``, numbered from 1 in ``place`` (long).

    Every task cuts its share of a key to ``n`` rows before the shuffle (Spark plans a window group limit), so a hot
    key sends ``n`` rows per task at most.
    """
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(place, number).filter(F.col(place) <= n).withColumn(place, F.col(place).cast("long"))
