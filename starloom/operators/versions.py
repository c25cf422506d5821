"""Versioned rows: latest version per key and validity histories.

``latest_version`` is an aggregation, not a window: the greatest
``(order_by, rest-of-row)`` struct per key is kept with ``max``, which Spark
computes with map-side partial aggregation, so a key with many versions never
has to sit in one task.  Ties on ``order_by`` are broken by the remaining
columns, which makes reruns return the same row.

``version_history`` derives ``valid_to`` from the distinct version dates of a
key: only one row per (key, date) enters the window, so the window group of a
key is bounded by the number of distinct dates it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The row with the greatest non-null ``order_by`` per key (rows with null never win)."""
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in rest])
    best = df.where(F.col(order_by).isNotNull()).groupBy(*keys).agg(F.max(packed).alias("__v"))
    return best.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in rest], F.col("__v.__o").alias(order_by)).select(
        *df.columns
    )


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
) -> DataFrame:
    """Distinct versions with ``valid_from``, exclusive ``valid_to`` and a current flag."""
    versions = df.where(F.col(order_by).isNotNull()).distinct()
    dates = versions.select(*keys, order_by).distinct()
    w = Window.partitionBy(*keys).orderBy(order_by)
    bounds = dates.withColumn(valid_to, F.lead(order_by).over(w))
    out = versions.join(bounds, [*keys, order_by])
    rest = [c for c in df.columns if c not in keys and c != order_by]
    return out.select(
        *keys, *rest, F.col(order_by).alias(valid_from), valid_to, F.col(valid_to).isNull().alias(is_current)
    )
