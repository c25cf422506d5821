"""Exporting tables as CSV, Parquet or JSON lines, with a manifest of row counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import quote_ident, run_together
from ..sources.csv import TEXT_FILE_OPTIONS, csv_scan_typed, write_csv

EXPORT_FORMATS = ("csv", "parquet", "json")


def export_csv(df: DataFrame, path: str) -> None:
    write_csv(df, path)


def export_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def export_json(df: DataFrame, path: str) -> None:
    """One JSON object per line, in compressed files; null fields are written, not dropped."""
    w = df.write.mode("errorifexists").options(**TEXT_FILE_OPTIONS)
    w.option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(path)


_WRITERS = {"csv": export_csv, "parquet": export_parquet, "json": export_json}


def check_format(fmt: str) -> str:
    f = fmt.lower()
    if f not in _WRITERS:
        raise ValueError(f"unknown export format {fmt!r}; use one of {', '.join(EXPORT_FORMATS)}")
    return f


def export_table(df: DataFrame, path: str, fmt: str) -> None:
    _WRITERS[check_format(fmt)](df, path)


def read_export(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read an export back under the table's declared types."""
    fmt = check_format(fmt)
    if fmt == "csv":
        return csv_scan_typed(spark, path, schema)
    if fmt == "json":
        return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").json(path)
    return spark.read.schema(schema).parquet(path)


def namespace_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the stored tables of a namespace; temporary views are left out."""
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary and t.tableType != "VIEW")


def export_dataset(spark: SparkSession, namespace: str, fmt: str, folder: str) -> DataFrame:
    """Write every table of ``namespace`` to ``<folder>/<table>.<fmt>``, several at a time; return the manifest.

    An unknown format raises before anything is written.  The manifest counts the
    rows of the written files, read back under each table's schema.
    """
    fmt = check_format(fmt)

    def export(name: str) -> DataFrame:
        df = spark.table(f"{quote_ident(namespace)}.{quote_ident(name)}")
        path = f"{folder.rstrip('/')}/{name}.{fmt}"
        export_table(df, path, fmt)
        back = read_export(spark, path, fmt, df.schema)
        return back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), F.lit(fmt).alias("format"), "row_count")

    counts = run_together(spark, [partial(export, name) for name in namespace_tables(spark, namespace)])
    if not counts:
        return spark.createDataFrame([], "table_name string, format string, row_count bigint")
    return reduce(lambda a, b: a.unionByName(b), counts)


def export_partitions(df: DataFrame, column: str, values: Sequence, folder: str, fmt: str = "csv") -> DataFrame:
    """Write the rows whose ``column`` is among ``values`` to ``<folder>/data``, with a manifest beside them.

    ``values`` are partition values, so only their files are read.  The manifest
    counts the exported rows per value.
    """
    spark, fmt = df.sparkSession, check_format(fmt)
    export_table(df.where(F.col(column).isin(list(values))), f"{folder}/data", fmt)
    back = read_export(spark, f"{folder}/data", fmt, df.schema)
    back.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def csv_roundtrip_fidelity(spark: SparkSession, folder: str, name: str = "order_feed_lines") -> DataFrame:
    """Export a table to CSV and read it back under its declared schema.

    The rows returned are the rows read back from the files, so comparing them
    with the table proves that commas, quotes, outer spaces, empty strings,
    nulls and non-ASCII text survive the export exactly.
    """
    from ..session import scratch_path
    from ..sources.specs import spec_for
    from ..sources.tables import read_table

    spec = spec_for(name)
    path = scratch_path(spark, f"{name}-csv")
    export_csv(read_table(spark, folder, name), path)
    return csv_scan_typed(spark, path, spec.schema(with_comments=False))


CSV_ROUNDTRIP_FIDELITY_SQL = "SELECT * FROM order_feed_lines"
