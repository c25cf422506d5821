"""Ranking without gathering a whole group into one task.

``Window.partitionBy(g).orderBy(v)`` sends every row of a group to one task.
When a group can grow with the data (all suppliers of a nation, all clerks of
a month, or a global ranking with no group at all) that task becomes the
bottleneck.  ``scalable_rank`` splits the value range into buckets at
approximate quantiles of the value, ranks rows inside each (group, bucket)
slice with a window, and adds to each rank the number of rows (or distinct
values, for dense ranks) of the same group in the buckets ranked before it.
The bucket is a pure function of the value, so equal values share a slice and
ties are ranked exactly as ``rank``/``dense_rank`` would rank them, whatever
the evaluation order.  Only a table of slice sizes (groups x buckets rows)
is joined back.  The input is checkpointed first, so the bucket bounds and
the ranking read the same materialised rows.

For top-k per group use a plain window with ``rank() <= k``: Catalyst then
inserts a partial per-partition limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_root
from .joins import bounded_broadcast


def _bucket_bounds(df: DataFrame, value_col: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    vals = df.select(F.col(value_col).cast("double").alias("v")).approxQuantile("v", probs, 0.001)
    return sorted(set(vals))


def scalable_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    alias: str,
    descending: bool = True,
    dense: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``alias`` = rank (or dense rank) of ``value_col`` within ``group_cols``.

    Nulls rank last in either direction.
    """
    spark = df.sparkSession
    n = buckets or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The bucket bounds and the ranking both read ``df``; materialise it once in
    # the shared checkpoint folder so its upstream (typically an aggregation
    # over a large table) runs a single time.
    work_root(spark)
    df = df.checkpoint(eager=True)
    bounds = _bucket_bounds(df, value_col, n)
    v = F.col(value_col)
    below = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < v.cast("double"))) if bounds else F.lit(0)
    nb = len(bounds)
    slot = (F.lit(nb) - below) if descending else below
    slot = F.when(v.isNull(), F.lit(nb + 1)).otherwise(slot).alias("__slot")
    order = F.desc_nulls_last(value_col) if descending else F.asc_nulls_last(value_col)
    slotted = df.withColumn("__slot", slot)
    keys = [*group_cols, "__slot"]
    local_w = Window.partitionBy(*keys).orderBy(order)
    local = slotted.withColumn("__local", (F.dense_rank() if dense else F.rank()).over(local_w))
    size = (F.count_distinct(v) + F.max(v.isNull().cast("int"))) if dense else F.count(F.lit(1))
    sizes = slotted.groupBy(*keys).agg(size.alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    r = offsets.select(*[F.col(k).alias(f"__r{i}") for i, k in enumerate(keys)], "__offset")
    cond = None
    for i, k in enumerate(keys):
        c = local[k].eqNullSafe(r[f"__r{i}"])
        cond = c if cond is None else cond & c
    joined = local.join(bounded_broadcast(r), cond, "left").drop(*[f"__r{i}" for i in range(len(keys))])
    return joined.withColumn(alias, (F.col("__local") + F.col("__offset")).cast("int")).drop("__slot", "__local", "__offset")
