"""Reading source tables under their declared types.

``read_table`` loads one Parquet table from a folder and conforms it to the
declared spec: columns in declared order, cast to declared types, matched by
name.  Columns the spec declares but the file lacks are refused rather than
invented.  The cast is a projection, so Catalyst still prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .specs import TableSpec, spec_for


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns by name, in declared order, cast to declared types."""
    have = {c.lower(): c for c in df.columns}
    missing = [c.name for c in spec.columns if c.name.lower() not in have]
    if missing:
        raise ValueError(f"{spec.name}: input lacks declared columns {missing}")
    cols = []
    for c in spec.columns:
        src = have[c.name.lower()]
        current = df.schema[src].dataType
        e = F.col(src)
        if current != c.data_type:
            e = e.cast(c.data_type)
        cols.append(e.alias(c.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` conformed to its declared spec.

    ``columns`` narrows the projection early; Catalyst would prune anyway, this
    only keeps the intent visible at the call site.
    """
    df = conform(spark.read.parquet(table_path(folder, name)), spec_for(name))
    if columns is not None:
        df = df.select(*columns)
    return df


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table."""
    return spark.table(name)


def rest_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """A 64-bit hash of all columns but the given ones; nulls count, in whichever column they are."""
    rest = [c for c in df.columns if c not in columns]
    return F.xxhash64(*rest, F.array(*(F.col(c).isNull() for c in rest)))


def distinct_rows(df: DataFrame, columns: Sequence[str], join_key: str | None = None) -> DataFrame:
    """The given columns of all rows, with exact repeats of whole rows removed.

    Give the key among them: rows are told apart by these columns and a hash of the others, so only rows
    with the same key depend on the hash, and the texts that nobody asks for are not shuffled.
    If the rows are to be joined by one of the columns, name it as ``join_key``: then they are shuffled once for both.
    """
    rows = df.select(*columns, rest_hash(df, columns).alias("__rest"))
    return (rows.repartition(join_key) if join_key else rows).distinct().drop("__rest")


def distinct_orders(orders: DataFrame, condition: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Orders that meet the condition, with exact repeated rows removed.

    With ``columns``, the order key among them, repeats are told by these alone.  That
    hashes rows instead of sorting them, which Spark does to keep the first text of a group.

    A repeated order key always repeats its whole row, so removing repeats by
    key is the same as removing exact repeats, and shuffles only on the key.
    Unused columns are pruned through the aggregate by Catalyst.  A filter is not
    pushed through it, so the condition is applied first and reaches the scan.
    """
    if condition is not None:
        orders = orders.where(condition)
    if columns is not None:
        return orders.select(*columns).distinct()
    return orders.dropDuplicates(["o_orderkey"])
