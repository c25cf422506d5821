"""Column statistics of partitioned tables, kept current at the price of what a load replaced.

For each partition the job stores row and null counts, the smallest and the
largest value, and a sketch of the distinct values of every column.  All of them can
be merged, so the statistics of any group of partitions, or of the whole table, come
from this small table without reading the data again.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import quote_ident
from ..sinks.tables import drop_partitions, table_exists, write_incremental

#: Sketches of 2^13 cells estimate distinct counts within about 1 % (one standard deviation), small counts exactly.
SKETCH_BITS = 13


def _col(name: str) -> Column:
    return F.col(quote_ident(name))


def partition_statistics(rows: DataFrame, partition_col: str, columns: Sequence[str]) -> DataFrame:
    """One row for each partition: ``row_count`` and, for the k-th column, ``nulls_k``, ``least_k``, ``most_k`` and ``values_k``."""
    measures = [F.count(F.lit(1)).alias("row_count")]
    for k, c in enumerate(columns):
        measures += [
            F.count_if(_col(c).isNull()).alias(f"nulls_{k}"), F.min(_col(c)).alias(f"least_{k}"), F.max(_col(c)).alias(f"most_{k}"),
            F.hll_sketch_agg(_col(c).cast("string"), SKETCH_BITS).alias(f"values_{k}"),
        ]
    return rows.groupBy(partition_col).agg(*measures)


def refresh_statistics(
    spark: SparkSession, table: str, store: str, partition_col: str, columns: Sequence[str], replaced: Collection | None = None
) -> None:
    """Bring the statistics in ``store`` up to date after the partitions with the ``replaced`` values were loaded.

    Only these partitions are read.  Without ``replaced``, or before the first run, the whole table is.
    """
    rows = spark.table(table)
    if replaced is not None and table_exists(spark, store):
        rows = rows.where(F.col(partition_col).isin(list(replaced)))
        left = {r[0] for r in rows.select(partition_col).distinct().collect()}
        drop_partitions(spark, store, partition_col, [v for v in replaced if v not in left])
        if not left:
            return
    write_incremental(partition_statistics(rows, partition_col, columns).repartition(1), store, [partition_col])


def merged_statistics(stored: DataFrame, columns: Sequence[str], group: Column) -> DataFrame:
    """(group, column_name, row_count, null_count, est_distinct, min_value, max_value) over groups of partitions.

    Minimum and maximum compare by the column's own type and are shown as text.
    """
    measures = [F.sum("row_count").alias("row_count")]
    shown = []
    for k, c in enumerate(columns):
        measures += [
            F.sum(f"nulls_{k}").alias(f"nulls_{k}"), F.min(f"least_{k}").alias(f"least_{k}"), F.max(f"most_{k}").alias(f"most_{k}"),
            F.hll_sketch_estimate(F.hll_union_agg(f"values_{k}")).alias(f"values_{k}"),
        ]
        shown.append(
            F.struct(
                F.lit(c).alias("column_name"), F.col("row_count"), F.col(f"nulls_{k}").alias("null_count"), F.col(f"values_{k}").alias("est_distinct"),
                F.col(f"least_{k}").cast("string").alias("min_value"), F.col(f"most_{k}").cast("string").alias("max_value"),
            )
        )
    return stored.groupBy(group.alias("group")).agg(*measures).select("group", F.inline(F.array(*shown)))
