"""Merge the small files that appended batches leave in a partitioned table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import quote_ident, quote_str, run_together
from .tables import _fresh_location, _partition_columns, qualified

FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """One row for each partition of a table with a single partition column: its rows, files and bytes."""
    column = _partition_columns(spark, table)[0]
    files = spark.table(table).groupBy(column, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    return files.agg(F.count(F.lit(1)).alias("rows")).groupBy(column).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
    )


def compact_partitions(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> list:
    """Rewrite partitions that have more files than their size needs; returns the values of those rewritten.

    The merged files of each partition are written to a new folder, and the partition is then pointed at it in one
    catalog update.  Readers find all rows at any moment, and after a stop midway the job is simply run again.  The
    small files stay where they are until the storage is cleaned up.
    """
    column = _partition_columns(spark, table)[0]
    # One row for each partition.
    found = partition_files(spark, table).where(F.col("files") > F.ceil(F.col("bytes") / file_bytes)).collect()
    if not found:
        return []
    path, rows = _fresh_location(spark, table), spark.table(table)

    def merge(number: int, value: object, size: int) -> None:
        # The tasks that read a partition's files also write the merged ones, so its rows are not shuffled.
        folder = f"{path}/{number}"
        own = rows.where(F.col(column).eqNullSafe(F.lit(value))).drop(column)
        own.coalesce(-(-size // file_bytes)).write.parquet(folder)
        spec = "null" if value is None else quote_str(str(value))
        spark.sql(f"ALTER TABLE {qualified(table)} PARTITION ({quote_ident(column)} = {spec}) SET LOCATION {quote_str(folder)}")

    run_together(spark, [partial(merge, k, r[column], r.bytes) for k, r in enumerate(found)])
    spark.catalog.refreshTable(table)
    return sorted((r[column] for r in found), key=str)
