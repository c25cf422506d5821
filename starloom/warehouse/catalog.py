"""Building and inspecting the raw warehouse in the session catalog.

``load_warehouse`` lands nothing itself: it reads already landed CSV files
under their declared types, proves every value parses, and only then replaces
the tables, each with its column descriptions in the schema.  The inspection
helpers list namespaces and tables with row counts and describe columns, for
choosing partitioning and pipeline designs.  Row counts are computed as one
Spark job over a union of per-table counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import create_namespace, quote_ident, quote_str, run_together
from ..sinks.export import namespace_tables
from ..sinks.tables import append_rows, create_empty_table, qualified, table_exists, write_partitioned, write_snapshot
from ..sources.calendar import dim_date
from ..sources.csv import csv_scan_typed, validate_parse
from ..sources.specs import DIM_DATE, TableSpec, spec_for


def seed_table(spark: SparkSession, spec: TableSpec, rows: Sequence[tuple]) -> DataFrame:
    """A typed DataFrame of literal rows under a declared spec."""
    return spark.createDataFrame(list(rows), spec.schema())


def provision_tables(spark: SparkSession, namespace: str, specs: Iterable[TableSpec], recreate: bool = False) -> list[str]:
    """Create the namespace and empty typed tables; existing tables are kept unless ``recreate``."""
    ensure = spark.catalog.databaseExists(namespace)
    if not ensure:
        create_namespace(spark, namespace)
    made = []
    for spec in specs:
        name = f"{namespace}.{spec.name}"
        if table_exists(spark, name):
            if not recreate:
                continue
            spark.sql(f"DROP TABLE {qualified(name)}")
        create_empty_table(spark, name, spec.schema(), spec.partition_by)
        made.append(name)
    return made


def seed_lookups(spark: SparkSession, namespace: str, seeds: Mapping[str, DataFrame]) -> None:
    """Create each lookup table anew under its declared types and append its seed rows by column name."""
    provision_tables(spark, namespace, [spec_for(name) for name in seeds], recreate=True)
    for name, rows in seeds.items():
        append_rows(rows, f"{namespace}.{name}")


def filled_columns(spark: SparkSession, namespace: str, tables: Sequence[str]) -> DataFrame:
    """Per column of each table: its type, the table's rows and the rows in which it is not null."""
    frames = []
    for name in tables:
        df = spark.table(f"{namespace}.{name}")
        columns = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.count(c).alias("non_null_count"))
            for c, t in df.dtypes
        ])
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), columns.alias("columns"))
            .select(F.lit(name).alias("table_name"), "row_count", F.inline("columns"))
        )
    return reduce(DataFrame.unionByName, frames).select(
        "table_name", "column_name", "data_type", "row_count", "non_null_count"
    )


def _comments(spec: TableSpec) -> dict[str, str]:
    return {c.name: c.description for c in spec.columns}


def load_warehouse(
    spark: SparkSession,
    landing: Mapping[str, str],
    namespace: str,
    specs: Mapping[str, TableSpec],
    rebuild: bool = False,
    holidays_table: str | None = "holiday_calendar",
) -> DataFrame:
    """Load landed CSV files into typed, documented tables; report rows per table.

    ``landing`` maps table name to its CSV folder.  Nothing happens unless
    ``rebuild`` is set.  Every input is read and fully parsed before any table
    is replaced, so a malformed number or a reordered header fails the run
    with the warehouse untouched.  The calendar is added as ``dim_date`` when
    a holiday table is among the inputs.
    """
    if not rebuild:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    frames = {name: csv_scan_typed(spark, path, specs[name]) for name, path in landing.items()}
    run_together(spark, [partial(validate_parse, df) for df in frames.values()])
    if not spark.catalog.databaseExists(namespace):
        create_namespace(spark, namespace)
    run_together(spark, [partial(write_snapshot, df, f"{namespace}.{name}", _comments(specs[name])) for name, df in frames.items()])
    if holidays_table and holidays_table in frames:
        cal_name = f"{namespace}.dim_date"
        if table_exists(spark, cal_name):
            spark.sql(f"DROP TABLE {qualified(cal_name)}")
        cal = dim_date(spark, holidays=spark.table(f"{namespace}.{holidays_table}"))
        write_partitioned(cal, cal_name, ["year"], _comments(DIM_DATE))
        return table_row_counts(spark, namespace, [*landing, "dim_date"])
    return table_row_counts(spark, namespace, list(landing))


def document_columns(spark: SparkSession, table: str, comments: Mapping[str, str]) -> list[str]:
    """Attach descriptions to existing columns; returns the columns documented.

    Spark cannot alter a partition column in place.  If one gets a new description,
    the table is written anew with all of them.
    """
    parts = {c.name for c in spark.catalog.listColumns(table) if c.isPartition}
    known = {f.name: (f.metadata or {}).get("comment") for f in spark.table(table).schema.fields}
    if any(c in parts and known[c] != text for c, text in comments.items()):
        write_snapshot(spark.table(table), table, comments)
        return list(comments)
    done = []
    for col, text in comments.items():
        if col in parts:
            done.append(col)
            continue
        spark.sql(f"ALTER TABLE {qualified(table)} ALTER COLUMN {quote_ident(col)} COMMENT {quote_str(text)}")
        done.append(col)
    return done


def table_row_counts(spark: SparkSession, namespace: str, tables: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, row_count)`` for tables of a namespace, computed in one job."""
    names = list(tables) if tables is not None else namespace_tables(spark, namespace)
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    frames = [
        spark.table(f"{quote_ident(namespace)}.{quote_ident(n)}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n.lower()).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Stored tables of a namespace (no temporary views) with their row counts."""
    return table_row_counts(spark, namespace)


def list_schemas(spark: SparkSession, namespaces: Sequence[str] | None = None) -> DataFrame:
    """Namespaces with the number of tables and rows each holds."""
    names = list(namespaces) if namespaces is not None else [d.name for d in spark.catalog.listDatabases()]
    frames = []
    for ns in names:
        counts = table_row_counts(spark, ns)
        frames.append(
            counts.agg(F.count(F.lit(1)).alias("table_count"), F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows"))
            .select(F.lit(ns).alias("namespace"), "table_count", "total_rows")
        )
    if not frames:
        return spark.createDataFrame([], "namespace string, table_count bigint, total_rows bigint")
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_descriptions(spark: SparkSession, namespace: str, tables: Sequence[str]) -> DataFrame:
    """Catalog metadata: one row per column with position, SQL type and description."""
    rows = []
    for t in tables:
        for i, c in enumerate(spark.catalog.listColumns(f"{namespace}.{t}")):
            rows.append((t, c.name, i + 1, c.dataType, c.description))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, description string"
    )


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a stored table: type, description, partitioning, nulls, minimum and maximum."""
    from ..reports.quality import column_profile

    cols = spark.catalog.listColumns(table)
    meta = spark.createDataFrame(
        [(c.name, c.description, bool(c.isPartition)) for c in cols],
        "column_name string, description string, is_partition boolean",
    )
    df = spark.table(table)
    profile = column_profile(df, {c.name: c.dataType for c in cols})
    return profile.join(F.broadcast(meta), "column_name", "left").orderBy("position")


def table_details(spark: SparkSession, table: str) -> DataFrame:
    """Table-level facts from the catalog: location, provider, partitioning and properties."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(table)}").collect()
    details, in_detail = [], False
    for r in rows:
        name = (r.col_name or "").strip()
        if name.startswith("# Detailed Table Information"):
            in_detail = True
            continue
        if in_detail and name and not name.startswith("#"):
            details.append((name, (r.data_type or "").strip()))
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    details.append(("Partition Columns", ", ".join(parts)))
    return spark.createDataFrame(details, "property string, value string")


def storage_profile(spark: SparkSession, table: str) -> DataFrame:
    """How a stored table is laid out: partitions, files and rows per partition and per file.

    Rows are grouped by the file they live in (Spark's hidden ``_metadata``
    column), so the profile reflects the files actually written, which is what
    decides scan parallelism and small-file overhead.
    """
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    df = spark.table(table).select(*[F.col(p) for p in parts], F.col("_metadata.file_path").alias("__file"))
    per_file = df.groupBy(*parts, "__file").agg(F.count(F.lit(1)).alias("__rows"))
    per_part = per_file.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("__files"), F.sum("__rows").alias("__rows"), F.max("__rows").alias("__max_file")
    )
    return per_part.agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("__files").cast("bigint").alias("files"),
        F.sum("__rows").cast("bigint").alias("total_rows"),
        F.min("__rows").cast("bigint").alias("min_rows_per_partition"),
        F.max("__rows").cast("bigint").alias("max_rows_per_partition"),
        F.max("__files").cast("bigint").alias("max_files_per_partition"),
        F.max("__max_file").cast("bigint").alias("max_rows_per_file"),
    )
