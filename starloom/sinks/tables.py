"""Table sinks: snapshots, partitioned loads, partition overwrites and appends.

Storage is plain Parquet in the session's catalog, so the write semantics a
table format would give are built from Spark's own primitives:

* ``write_snapshot`` writes a complete new copy under a fresh folder and only
  then gives it the table's name.  A failed write or check leaves the previous
  snapshot readable and unchanged.
* ``write_incremental`` creates a partitioned table whose storage option
  ``partitionOverwriteMode=dynamic`` is recorded at creation; later loads use
  ``insertInto(overwrite=True)``, which then replaces only the partitions that
  receive rows.  A table without that option is refused, because an overwrite
  would delete every other partition.
* ``append_rows`` adds rows, matching columns by name.

Before a partitioned write the rows are rebalanced on the partition columns
(``rebalance`` hint): one task, hence one file, per partition value, and
adaptive execution splits a value that holds too many rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.windows import as_date
from ..session import create_namespace, quote_ident, quote_str, remove_folder


def split_name(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def qualified(table: str) -> str:
    return ".".join(quote_ident(p) for p in table.split("."))


def ensure_namespace(spark: SparkSession, table: str) -> None:
    ns, _ = split_name(table)
    if ns and not spark.catalog.databaseExists(ns):
        create_namespace(spark, ns)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach column descriptions as field metadata, which tables keep in their schema."""
    cols = []
    for f in df.schema.fields:
        if f.name in comments:
            meta = dict(f.metadata or {})
            meta["comment"] = comments[f.name]
            cols.append(F.col(quote_ident(f.name)).alias(f.name, metadata=meta))
        else:
            cols.append(F.col(quote_ident(f.name)))
    return df.select(*cols)


def _fresh_location(spark: SparkSession, table: str) -> str:
    """A new folder beside the table's own, so dropping or replacing the table never removes it."""
    ns, name = split_name(table)
    root = spark.catalog.getDatabase(ns or spark.catalog.currentDatabase()).locationUri.rstrip("/")
    return f"{root}/{name}__data/{uuid.uuid4().hex[:12]}"


def _create_stored(df: DataFrame, table: str, partition_by: Sequence[str], path: str) -> None:
    """Write the rows to ``path`` and register them as ``table``, ready for dynamic partition overwrite."""
    w = df.write.format("parquet").option("path", path).option("compression", "zstd")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.saveAsTable(table)


def write_snapshot(
    df: DataFrame, table: str, comments: Mapping[str, str] | None = None, gate: Callable[[DataFrame], object] | None = None,
    partition_by: Sequence[str] = (), arranged: bool = False,
) -> str:
    """Create or wholly replace ``table`` with the rows of ``df``; returns the folder written.

    The new rows are written and registered under a name of their own first.  ``gate``
    is then called with them; if it raises, they are removed again.  The old table gives
    up its name only after that, so a failed write leaves it readable.  If columns and
    descriptions stay the same and there are no partitions, the table is pointed at the
    new folder in one step, and readers find it at any moment.
    Its partitioning and column descriptions are kept for the columns that remain; ``partition_by`` is for a new table.
    ``arranged`` says that the rows of each partition are together already.
    """
    spark = df.sparkSession
    ensure_namespace(spark, table)
    parts = list(partition_by)
    if table_exists(spark, table):
        names = {c.lower() for c in df.columns}
        parts = [p for p in _partition_columns(spark, table) if p.lower() in names]
        comments = {
            f.name: f.metadata["comment"]
            for f in spark.table(table).schema.fields
            if f.name in df.columns and (f.metadata or {}).get("comment") and not (df.schema[f.name].metadata or {}).get("comment")
        } | dict(comments or {})
    if comments:
        df = with_comments(df, comments)
    path = _fresh_location(spark, table)
    ns, name = split_name(table)
    staged = f"{name}__{uuid.uuid4().hex[:12]}"
    staged = f"{ns}.{staged}" if ns else staged
    _create_stored(cluster_for_write(df, parts) if parts and not arranged else df, staged, parts, path)
    if gate:
        try:
            gate(spark.table(staged))
        except Exception:
            spark.sql(f"DROP TABLE {qualified(staged)}")
            remove_folder(spark, path)
            raise
    if _same_layout(spark, table, staged):
        spark.sql(f"ALTER TABLE {qualified(table)} SET LOCATION {quote_str(path)}")
        spark.sql(f"DROP TABLE {qualified(staged)}")
        spark.catalog.refreshTable(table)
        return path
    if table_exists(spark, table):
        spark.sql(f"DROP TABLE {qualified(table)}")
    spark.sql(f"ALTER TABLE {qualified(staged)} RENAME TO {qualified(table)}")
    return path


def _same_layout(spark: SparkSession, table: str, other: str) -> bool:
    """Whether both are unpartitioned tables at explicit folders, with the same columns and descriptions."""
    if not table_exists(spark, table) or spark.catalog.getTable(table).tableType != "EXTERNAL":
        return False
    if _partition_columns(spark, table) or _partition_columns(spark, other):
        return False
    described = [{(c.name, c.dataType, c.description) for c in spark.catalog.listColumns(t)} for t in (table, other)]
    return described[0] == described[1] and spark.table(table).columns == spark.table(other).columns


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def has_dynamic_overwrite(spark: SparkSession, table: str) -> bool:
    """Whether the table's storage properties carry ``partitionOverwriteMode=dynamic``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(table)}").collect()
    for r in rows:
        if (r.col_name or "").strip() == "Storage Properties":
            return "partitionoverwritemode=dynamic" in (r.data_type or "").replace(" ", "").lower()
    return False


# Rows per output file when a load knows how many rows each partition value receives.
TARGET_ROWS_PER_FILE = 1_000_000


def cluster_for_write(
    df: DataFrame,
    partition_by: Sequence[str],
    rows_per_value: Mapping[object, int] | None = None,
    target_rows_per_file: int = TARGET_ROWS_PER_FILE,
) -> DataFrame:
    """Arrange rows so each task writes whole files of one partition value.

    Without counts, the rows are rebalanced on the partition columns and
    adaptive execution sizes the tasks (splitting a value that is too big).
    When the caller measured the rows of each value of a single partition
    column (``rows_per_value``, at most one entry per partition value), each
    value gets ``ceil(rows / target_rows_per_file)`` files: a row goes to the
    file given by a hash of the row, and the (value, file) pairs are spread
    over tasks.  A hot value is split into many files, and small values stay
    one file each, written in parallel.
    """
    if rows_per_value is None or len(partition_by) != 1 or not rows_per_value:
        return df.hint("rebalance", *partition_by)
    col = partition_by[0]
    files = {v: max(1, -(-int(n) // target_rows_per_file)) for v, n in rows_per_value.items() if v is not None}
    total = sum(files.values()) + (1 if None in rows_per_value else 0)
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        slots = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(1, min(total, 4 * slots))
    if all(f == 1 for f in files.values()):
        return df.repartition(n, F.col(col))
    pairs = [x for v, f in files.items() if f > 1 for x in (F.lit(v), F.lit(f))]
    per_value = F.coalesce(F.element_at(F.create_map(*pairs), F.col(col)), F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(quote_ident(c)) for c in df.columns]), per_value.cast("long"))
    return df.repartition(n, F.col(col), salt)


def write_partitioned(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    comments: Mapping[str, str] | None = None,
    rows_per_value: Mapping[object, int] | None = None,
    arranged: bool = False,
) -> None:
    """First load of a partitioned table; later loads replace partitions dynamically."""
    spark = df.sparkSession
    ensure_namespace(spark, table)
    if comments:
        df = with_comments(df, comments)
    _create_stored(df if arranged else cluster_for_write(df, partition_by, rows_per_value), table, partition_by, _fresh_location(spark, table))


def _conform_to_table(df: DataFrame, target: T.StructType, table: str) -> DataFrame:
    names = {c.lower(): c for c in df.columns}
    missing = [f.name for f in target.fields if f.name.lower() not in names]
    extra = [c for c in df.columns if c.lower() not in {f.name.lower() for f in target.fields}]
    if missing or extra:
        raise ValueError(f"{table}: columns differ from the table (missing {missing}, extra {extra})")
    cols = []
    for f in target.fields:
        src = names[f.name.lower()]
        e = F.col(quote_ident(src))
        if df.schema[src].dataType != f.dataType:
            e = e.cast(f.dataType)
        cols.append(e.alias(f.name))
    return df.select(*cols)


def write_incremental(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    comments: Mapping[str, str] | None = None,
    rows_per_value: Mapping[object, int] | None = None,
    verified: bool = False,
    arranged: bool = False,
) -> None:
    """Create ``table`` if absent, else replace only the partitions present in ``df``.

    Reruns of the same rows are idempotent, and partitions that receive no
    rows are untouched.  Columns are matched by name.  ``rows_per_value``
    (rows per partition value, when the caller has measured them) lets the
    write size its files exactly; see ``cluster_for_write``.  ``verified``
    skips the partitioning and overwrite-mode checks when the caller has
    already made them for this table in the same run.  ``arranged`` says that
    the rows of each partition are together already, so they are not shuffled.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        write_partitioned(df, table, partition_by, comments, rows_per_value, arranged)
        return
    if not verified:
        parts = _partition_columns(spark, table)
        if [p.lower() for p in parts] != [p.lower() for p in partition_by]:
            raise ValueError(f"{table} is partitioned by {parts}, not {list(partition_by)}")
        if not has_dynamic_overwrite(spark, table):
            raise ValueError(
                f"{table} was not created for dynamic partition overwrite; "
                "overwriting it would delete partitions outside this load"
            )
    aligned = _conform_to_table(df, spark.table(table).schema, table)
    (aligned if arranged else cluster_for_write(aligned, partition_by, rows_per_value)).write.insertInto(table, overwrite=True)


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, placing values by column name."""
    spark = df.sparkSession
    aligned = _conform_to_table(df, spark.table(table).schema, table)
    aligned.write.insertInto(table, overwrite=False)


def create_empty_table(spark: SparkSession, table: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Create an empty Parquet table with a declared schema (comments included)."""
    ensure_namespace(spark, table)
    _create_stored(spark.createDataFrame([], schema), table, partition_by, _fresh_location(spark, table))


def drop_partitions(spark: SparkSession, table: str, column: str, values: Sequence) -> None:
    """Drop the given values of a single partition column."""
    for v in values:
        spark.sql(
            f"ALTER TABLE {qualified(table)} DROP IF EXISTS PARTITION ({quote_ident(column)} = {quote_str(str(v))})"
        )


def empty_partitions(spark: SparkSession, table: str, column: str, start, end, keep: set) -> list[str]:
    """The partitions whose value lies in ``[start, end)`` and is not among ``keep``.

    Values are dates, or years where the column holds whole numbers.
    """
    start, end = as_date(start), as_date(end)
    stale = set()
    for r in spark.sql(f"SHOW PARTITIONS {qualified(table)}").collect():
        value = dict(p.split("=", 1) for p in r[0].split("/"))[column]
        if value == "__HIVE_DEFAULT_PARTITION__":
            continue
        year = value.isdigit()
        day = dt.date(int(value), 1, 1) if year else dt.date.fromisoformat(value)
        if start <= day < end and (int(value) if year else day) not in keep:
            stale.add(value)
    return sorted(stale)


def drop_partitions_between(spark: SparkSession, table: str, column: str, start, end, keep: set) -> None:
    """Drop the partitions whose value lies in ``[start, end)`` and is not among ``keep``."""
    drop_partitions(spark, table, column, empty_partitions(spark, table, column, start, end, keep))


class WindowLossError(ValueError):
    """A reload would delete stored rows that its window does not bring back; the table is unchanged."""

    def __init__(self, table: str, rows_at_risk: int):
        super().__init__(f"reloading this window would delete {rows_at_risk} rows of {table} that lie outside it")
        self.rows_at_risk = rows_at_risk


def refuse_window_loss(spark: SparkSession, table: str, replaced: DataFrame, dropped: Sequence[str], window: Column) -> None:
    """Raise ``WindowLossError`` if partitions to be replaced or dropped hold rows outside ``window``.

    ``replaced`` has one row for each partition to be replaced and ``dropped`` names values of its first column.
    Only these partitions are read, and of them only the columns that partitions and window need.
    """
    first, *others = replaced.columns
    named = F.col(first).cast("string")
    filled = [r[0] for r in replaced.select(named).distinct().collect()]
    stored = spark.table(table).where(named.isin([*filled, *dropped]))
    if others:
        gone = stored.where(named.isin(list(dropped)))
        stored = stored.join(F.broadcast(replaced), replaced.columns, "left_semi").unionByName(gone)
    lost = stored.where(~F.coalesce(window, F.lit(False))).count()
    if lost:
        raise WindowLossError(table, lost)
