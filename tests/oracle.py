"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb

_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "HUGEINT": "decimal(38,0)",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_type(t: str) -> str:
    t = str(t).upper()
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return _DUCK_TO_SPARK.get(t, t.lower())


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (1, str(v.normalize()) if v == v.to_integral() else format(v, "f").rstrip("0"))
    return (1, str(v))


def rows_as_keys(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def run_duck(folder: str, sql: str):
    con = duck_connection(folder)
    rel = con.sql(sql)
    cols = rel.columns
    types = [duck_type(t) for t in rel.types]
    return cols, types, rel.fetchall()


def compare(df, folder: str, sql: str, check_types: bool = True) -> None:
    """Assert the Spark DataFrame equals the DuckDB result as a multiset of rows."""
    cols, types, expected = run_duck(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if check_types:
        spark_types = [t.replace(" ", "") for _, t in df.dtypes]
        assert spark_types == types, f"types differ: {spark_types} vs {types}"
    got = df.collect()
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    a, b = rows_as_keys(got), rows_as_keys(expected)
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first mismatches: {diff}")
