"""Removing repeated rows: what may be told by a hash, and what is compared as a whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starloom.reports.deliveries import daily_open_line_backlog
from starloom.session import fresh_namespace, scratch_path
from starloom.sources.specs import ORDER_HEADERS, ORDER_LINES
from starloom.sources.tables import distinct_rows
from starloom.streaming import jobs


def test_distinct_rows_tells_nulls_in_different_columns_apart(spark):
    rows = [(1, "a", None, 5), (1, "a", None, 5), (1, None, "a", 5), (1, None, None, 5), (2, "a", "b", None), (2, "a", "b", None)]
    df = spark.createDataFrame(rows, "k int, s string, t string, n int")
    assert sorted(map(tuple, distinct_rows(df, ["k"]).collect())) == [(1,), (1,), (1,), (2,)]
    assert distinct_rows(df, ["k", "n"]).columns == ["k", "n"]


def test_distinct_rows_shuffles_no_text_that_is_not_asked_for(spark):
    df = spark.range(10).selectExpr("id as k", "repeat('x', 100) as s")
    plan = distinct_rows(df, ["k"])._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouped = [line for line in plan if line.lstrip(" +-:").startswith("Aggregate")]
    assert grouped and not any("s#" in line for line in grouped)


def test_stream_passes_rows_that_differ_only_in_which_date_is_missing(spark):
    """Such rows share a fingerprint, within a batch and with stored rows."""
    day = dt.date(1995, 1, 1)

    def line(key, ship, commit):
        amount = Decimal("1.00")
        return (key, 1, 1, 1, amount, amount, amount, amount, "N", "O", ship, commit, day, "NONE", "AIR", "made up for the test")

    first = [line(1, day, None), line(1, None, day), line(1, None, day), line(2, day, None)]
    second = [line(2, None, day), line(2, day, None), line(2, None, day), line(3, day, day)]
    landing, ckpt = scratch_path(spark, "arrivals"), scratch_path(spark, "ckpt")
    table = f"{fresh_namespace(spark, 's')}.lines"
    schema = ORDER_LINES.schema(with_comments=False)
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_to_end(jobs.start_line_dedup(jobs.table_stream(spark, landing, ORDER_LINES), table, ckpt))
    stored = [tuple(r) for r in spark.table(table).select(*ORDER_LINES.column_names).collect()]
    assert len(stored) == 5
    assert set(stored) == set(first + second)


def test_backlog_counts_equal_rows_once_and_different_rows_each(spark, tmp_path):
    day, price = dt.date(1995, 1, 1), Decimal("10.00")

    def line(comment):
        return (1, 1, 1, 1, price, price, price, price, "N", "O", day, day, dt.date(1995, 1, 3), "NONE", "AIR", comment)

    # Comments made up for the test.
    spark.createDataFrame([line("a"), line("a"), line("b")], ORDER_LINES.schema()).write.parquet(f"{tmp_path}/order_lines.parquet")
    order = (1, 1, "O", price, day, "1-URGENT", "clerk", 0, "made up")
    spark.createDataFrame([order, order], ORDER_HEADERS.schema()).write.parquet(f"{tmp_path}/order_headers.parquet")
    days = daily_open_line_backlog(spark, str(tmp_path), "1995-01-01", "1995-01-04").orderBy("snapshot_date").collect()
    assert [(r.open_lines, r.open_value) for r in days] == [(2, Decimal("20.00")), (2, Decimal("20.00")), (0, Decimal("0.00"))]
