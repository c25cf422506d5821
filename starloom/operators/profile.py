"""Layout profiling: how rows would spread over partitions at several date grains."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAINS = ("day", "month", "year")


def partition_profile(df: DataFrame, date_col: str, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Per grain: partition count, total rows and the smallest, largest and mean partition.

    Rows are counted per day once (partial aggregation keeps one counter per
    day per task); coarser grains roll those counts up, so the table is
    scanned a single time whatever the number of grains.
    """
    per_day = df.where(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("__d")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    frames = []
    for grain in grains:
        key = F.col("__d") if grain == "day" else F.trunc("__d", grain)
        groups = per_day.groupBy(key.alias("__g")).agg(F.sum("__n").alias("__n"))
        frames.append(
            groups.agg(
                F.count(F.lit(1)).alias("partitions"),
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.min("__n").cast("bigint").alias("min_rows"),
                F.max("__n").cast("bigint").alias("max_rows"),
            ).select(F.lit(grain).alias("grain"), "*")
        )
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.withColumn("avg_rows", F.col("total_rows") / F.col("partitions"))
