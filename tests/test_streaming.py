"""Streaming jobs over rows that arrive in two parts, with a stop and restart in between."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.session import fresh_namespace, scratch_path
from starloom.sources.specs import CUST_PROFILE_VERSIONS, ORDER_LINES
from starloom.streaming import jobs

D = dt.date


def _line(key, line, qty, price, disc, ship, comment="c"):
    return (key, 1, 1, line, Decimal(qty), Decimal(price), Decimal(disc) if disc is not None else None,
            Decimal("0.01"), "N", "O", ship, ship, ship, "NONE", "AIR", comment)


FIRST = [
    _line(1, 1, "1.00", "10.00", "0.10", D(1995, 1, 1)),
    _line(1, 2, "2.00", "20.00", None, D(1995, 1, 1)),
    _line(2, 1, "3.00", "30.00", "0.00", D(1995, 1, 2)),
]
# The second part repeats a row of the first and brings a late row for an earlier day.
SECOND = [
    _line(1, 1, "1.00", "10.00", "0.10", D(1995, 1, 1)),
    _line(3, 1, "4.00", "40.00", "0.05", D(1995, 1, 1)),
    _line(4, 1, "5.00", "50.00", "0.00", None),
]


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _run_in_two_parts(spark, first, second, schema, spec, start):
    landing = scratch_path(spark, "arrivals")
    _land(spark, first, schema, landing)
    jobs.run_to_end(start(jobs.table_stream(spark, landing, spec)))
    _land(spark, second, schema, landing)
    jobs.run_to_end(start(jobs.table_stream(spark, landing, spec)))
    return landing


def test_daily_revenue_updates_earlier_days_without_double_counting(spark):
    schema = ORDER_LINES.schema(with_comments=False)
    table = f"{fresh_namespace(spark, 's')}.daily"
    ckpt = scratch_path(spark, "ckpt")
    landing = _run_in_two_parts(spark, FIRST, SECOND, schema, ORDER_LINES,
                                lambda s: jobs.start_daily_line_revenue(s, table, ckpt))
    got = {r.ship_date: (r.lines, r.quantity, r.revenue) for r in spark.table(table).collect()}
    assert got == {
        D(1995, 1, 1): (4, Decimal("8.00"), Decimal("9.0000") * 2 + Decimal("38.0000")),
        D(1995, 1, 2): (1, Decimal("3.00"), Decimal("30.0000")),
    }
    # A third start with nothing new changes nothing.
    jobs.run_to_end(jobs.start_daily_line_revenue(jobs.table_stream(spark, landing, ORDER_LINES), table, ckpt))
    assert {r.ship_date: r.lines for r in spark.table(table).collect()} == {D(1995, 1, 1): 4, D(1995, 1, 2): 1}


def test_line_dedup_passes_each_distinct_row_once(spark):
    schema = ORDER_LINES.schema(with_comments=False)
    table = f"{fresh_namespace(spark, 's')}.lines"
    ckpt = scratch_path(spark, "ckpt")
    _run_in_two_parts(spark, FIRST + FIRST[:1], SECOND, schema, ORDER_LINES,
                      lambda s: jobs.start_line_dedup(s, table, ckpt))
    stored = spark.table(table).select(*ORDER_LINES.column_names)
    assert stored.count() == 5
    assert stored.distinct().count() == 5


def test_profile_upsert_ignores_older_late_versions(spark):
    schema = CUST_PROFILE_VERSIONS.schema(with_comments=False)
    # Made-up contact versions.
    first = [("c1", "New", "new@example.test", D(2024, 1, 1), D(2024, 3, 1)),
             ("c2", "Only", "only@example.test", D(2024, 1, 1), D(2024, 1, 1))]
    second = [("c1", "Old", "old@example.test", D(2024, 1, 1), D(2024, 2, 1)),
              ("c3", "Undated", "u@example.test", D(2024, 1, 1), None)]
    table = f"{fresh_namespace(spark, 's')}.latest"
    ckpt = scratch_path(spark, "ckpt")
    _run_in_two_parts(spark, first, second, schema, CUST_PROFILE_VERSIONS,
                      lambda s: jobs.start_profile_upsert(s, table, ckpt, buckets=4))
    got = {r.customer_id: (r.name, r.updated_at) for r in spark.table(table).collect()}
    assert got == {"c1": ("New", D(2024, 3, 1)), "c2": ("Only", D(2024, 1, 1))}


def test_orders_fact_stream_writes_each_row_once(spark, small_folder):
    from starloom.plans.facts import standard_calendar
    from starloom.sources.specs import ORDER_HEADERS
    from starloom.sources.tables import read_table

    orders = read_table(spark, small_folder, "order_headers").where(F.year("o_orderdate") == 1995)
    rows = orders.collect()
    half = len(rows) // 2
    cal, n = standard_calendar(spark, small_folder)
    out, ckpt = f"{fresh_namespace(spark, 'stream')}.fct_orders", scratch_path(spark, "ckpt")
    _run_in_two_parts(spark, rows[:half], rows[half:], ORDER_HEADERS.schema(with_comments=False), ORDER_HEADERS,
                      lambda s: jobs.start_orders_fact(s, cal, out, ckpt, n))
    fact = jobs.read_orders_fact(spark, out)
    assert fact.count() == len(rows)
    assert fact.where(F.col("date_key").isNull()).count() == 0
