"""Jobs over large tables shuffle, read and write each row no more often than they need to."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import without_repeats
from starloom.operators.quality import QualityGateError
from starloom.reports import quality
from starloom.reports.deliveries import daily_open_line_backlog
from starloom.session import fresh_namespace, work_root
from starloom.sinks.compaction import compact_partitions
from starloom.sinks.tables import append_rows, create_empty_table
from starloom.sources.specs import ORDER_HEADERS, ORDER_LINES

DAY, PRICE, RATE = dt.date(1995, 1, 5), Decimal("10.00"), Decimal("0.05")


def plan(df, part: str) -> str:
    return getattr(df._jdf.queryExecution(), part)().toString()


def write_lines(spark, folder, rows):
    """Lines and orders made up for the test: (order key, ship date, discount), and order 1 of 5 January."""
    lines = [(k, 1, 1, n, PRICE, PRICE, discount, RATE, "N", "O", day, DAY, None, "NONE", "AIR", "made up") for n, (k, day, discount) in enumerate(rows)]
    spark.createDataFrame(lines, ORDER_LINES.schema()).write.parquet(f"{folder}/order_lines.parquet")
    order = (1, 1, "O", PRICE, DAY, "1-URGENT", "clerk", 0, "made up")
    spark.createDataFrame([order, order], ORDER_HEADERS.schema()).write.parquet(f"{folder}/order_headers.parquet")


def test_refused_lines_are_never_written(spark, tmp_path, monkeypatch):
    early = DAY - dt.timedelta(1)
    write_lines(spark, tmp_path, [(1, DAY, RATE), (1, DAY, RATE), (1, early, RATE), (1, None, RATE), (2, DAY, RATE), (None, DAY, RATE), (1, DAY, PRICE), (1, DAY, None)])
    written = []
    store = quality.write_snapshot
    monkeypatch.setattr(quality, "write_snapshot", lambda df, *a, **b: written.append(df.count()) or store(df, *a, **b))
    with pytest.raises(QualityGateError, match="discount_in_range: 2, ship_date_present: 1, order_exists: 2, ship_not_before_order: 1"):
        quality.store_checked_lines(quality.lines_with_order_dates(spark, str(tmp_path)), f"{fresh_namespace(spark, 'gate')}.t")
    assert written == []
    stored = quality.gated_line_load(spark, str(tmp_path))
    assert sorted(r.l_linenumber for r in stored.collect()) == [0, 1] and written == [2]


def test_backlog_reads_the_lines_once_and_keeps_lines_never_received(spark, tmp_path):
    write_lines(spark, tmp_path, [(1, DAY, RATE), (1, DAY, None)])
    days = daily_open_line_backlog(spark, str(tmp_path), "1995-01-04", "1995-01-07")
    assert [r.open_lines for r in days.orderBy("snapshot_date").collect()] == [0, 2, 2]
    assert plan(days, "optimizedPlan").count("Relation [l_orderkey") == 1


def test_rows_without_repeats_are_the_distinct_rows(spark):
    work_root(spark)
    rows = spark.createDataFrame([(1, None), (None, 1), (1, None), (2, 2), (None, None), (None, None)], "a int, `b c` int")
    assert sorted(without_repeats(rows).collect(), key=str) == sorted(rows.distinct().collect(), key=str)


def test_compaction_does_not_shuffle(spark, monkeypatch):
    table = f"{fresh_namespace(spark, 'files')}.t"
    rows = spark.range(40).select("id", (F.col("id") % 2).cast("int").alias("p"))
    create_empty_table(spark, table, rows.schema, ["p"])
    append_rows(rows.coalesce(1), table)
    append_rows(rows.coalesce(1), table)
    plans = []
    frame = type(rows)
    coalesce = frame.coalesce
    monkeypatch.setattr(frame, "coalesce", lambda self, n: plans.append(plan(self, "executedPlan")) or coalesce(self, n))
    assert compact_partitions(spark, table) == [0, 1]
    assert len(plans) == 2 and not any("Exchange" in p for p in plans)
    assert spark.table(table).count() == 80
