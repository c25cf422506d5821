"""Upkeep of stored tables: versions, statistics, compaction, and CSV files with values that span lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import Check, QualityGateError, gate_while_writing
from starloom.reports.sketches import stratified_sample
from starloom.session import fresh_namespace, scratch_path
from starloom.sinks.export import export_table, read_export
from starloom.sinks.compaction import compact_partitions, partition_files
from starloom.sinks.tables import append_rows, create_empty_table, drop_partitions, write_incremental
from starloom.sinks.versions import VersionedTable
from starloom.sources.csv import csv_scan_inferred, csv_scan_typed, files_with_breaks, write_csv
from starloom.warehouse.statistics import merged_statistics, refresh_statistics


def test_versions_roll_back_and_expire(spark):
    table = VersionedTable(spark, f"{fresh_namespace(spark, 'v')}.t")
    assert table.versions() == [] and table.current() is None
    folders = []
    for k in range(4):
        table.publish(spark.range(k + 1))
        folders.append(table.read(k + 1).inputFiles()[0])
    # A version may have other columns.
    assert table.publish(spark.range(2).withColumn("extra", F.lit("x"))) == 5
    assert spark.table(table.name).columns == ["id", "extra"]
    table.roll_back(2)
    assert table.current() == 2 and spark.table(table.name).count() == 2
    assert table.expire(4) == [1, 3, 4] and table.versions() == [2, 5]
    with pytest.raises(ValueError):
        table.roll_back(3)
    for k, file in enumerate(folders):
        if k == 1:
            assert spark.read.parquet(file).count() >= 0
        else:
            with pytest.raises(Exception, match="PATH_NOT_FOUND"):
                spark.read.parquet(file)
    assert table.publish(spark.range(9)) == 6 and spark.table(table.name).count() == 9


def test_a_refused_version_changes_nothing_and_other_runs_keep_their_files(spark):
    name = f"{fresh_namespace(spark, 'v')}.t"
    VersionedTable(spark, name).publish(spark.range(3))
    table = VersionedTable(spark, name)
    rows, gate = gate_while_writing(spark.range(5), [Check("none", F.col("id") < 0)])
    with pytest.raises(QualityGateError):
        table.publish(rows, gate=gate)
    assert table.versions() == [1] and spark.table(name).count() == 3
    files = table.read(1).inputFiles()
    table.publish(spark.range(4))
    assert table.expire(1) == [1]
    assert spark.read.parquet(*files).count() == 3


def test_statistics_follow_loads_and_dropped_partitions(spark):
    ns = fresh_namespace(spark, "stats")
    table, store, columns = f"{ns}.t", f"{ns}.s", ["k", "odd name", "d"]
    day = F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int"))
    rows = spark.range(300).select(
        F.when(F.col("id") % 10 > 0, F.col("id") % 70 - 9).alias("k"), F.col("id").cast("string").alias("odd name"),
        day.alias("d"), F.trunc(day, "month").alias("month"),
    )
    write_incremental(rows.unionAll(rows), table, ["month"])
    refresh_statistics(spark, table, store, "month", columns)
    months = [m for (m,) in rows.select("month").distinct().collect()]
    write_incremental(rows, table, ["month"])
    refresh_statistics(spark, table, store, "month", columns, months[:5])
    refresh_statistics(spark, table, store, "month", columns, months[5:])
    got = {r.column_name: tuple(r)[2:] for r in merged_statistics(spark.table(store), columns, F.lit(1)).collect()}
    assert got["k"] == (300, 30, 63, "-8", "60")
    assert got["d"][:2] == (300, 0) and got["d"][3:] == ("2024-01-01", "2024-10-26")
    assert got["odd name"][3:] == ("0", "99") and abs(got["odd name"][2] - 300) <= 15
    drop_partitions(spark, table, "month", [months[0]])
    refresh_statistics(spark, table, store, "month", columns, months[:1])
    left = merged_statistics(spark.table(store), columns, F.lit(1)).first().row_count
    assert left == rows.where(F.col("month") != F.lit(months[0])).count()


def test_compaction_merges_files_once_and_keeps_rows(spark):
    table = f"{fresh_namespace(spark, 'files')}.t"
    rows = spark.range(60).selectExpr("id as k", "date_add(date'2024-01-01', int(id % 3)) as d").unionAll(spark.sql("select 99L, cast(null as date)"))
    create_empty_table(spark, table, rows.schema, ["d"])
    append_rows(rows.where("d = '2024-01-03'").coalesce(1), table)
    for part in range(3):
        append_rows(rows.where(f"k % 3 != 2 and k % 4 >= {part}").coalesce(1), table)
    before = sorted(spark.table(table).collect(), key=str)
    assert compact_partitions(spark, table) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]
    assert {r.files for r in partition_files(spark, table).collect()} == {1}
    assert compact_partitions(spark, table) == []
    assert sorted(spark.table(table).collect(), key=str) == before
    # Later loads still replace and extend the merged partitions.
    write_incremental(rows.where("d = '2024-01-01'"), table, ["d"])
    append_rows(rows.where("d = '2024-01-02'"), table)
    assert spark.table(table).where("d = '2024-01-01'").count() == 20
    assert spark.table(table).where("d = '2024-01-02'").count() == 20 + sum(r.d == dt.date(2024, 1, 2) for r in before)


def test_only_csv_files_with_broken_lines_are_read_whole(spark):
    # Values made up for the test.
    plain = [(1, "a"), (2, 'say "hi", twice'), (3, None), (4, ""), (5, " outer ")]
    broken = [(6, 'two\nlines "x"'), (7, "three\n\nlines,")]
    path = scratch_path(spark, "csv [1]")
    write_csv(spark.createDataFrame(plain, "k int, s string").coalesce(1), path)
    escaped = path.replace("[", "\\[").replace("]", "\\]")
    assert files_with_breaks(spark, escaped) == set()
    assert sorted(csv_scan_typed(spark, escaped, spark.createDataFrame(plain, "k int, s string").schema).collect()) == sorted(map(tuple, plain), key=lambda r: r[0])
    write_csv(spark.createDataFrame(broken, "k int, s string").coalesce(1), path, "append")
    assert len(files_with_breaks(spark, escaped)) == 1
    rows = csv_scan_typed(spark, escaped, spark.createDataFrame(plain, "k int, s string").schema).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == plain + broken
    other = scratch_path(spark, "csv 2")
    write_csv(spark.createDataFrame(rows, "k int, s string"), other)
    assert [t for _, t in csv_scan_inferred(spark, other).dtypes] == ["int", "string"] and csv_scan_inferred(spark, other).count() == 7


def test_samples_do_not_depend_on_how_rows_are_stored(spark):
    rows = spark.range(4000).selectExpr("id % 3000 as k", "if(id % 7 = 0, null, 'v') as s", "if(id % 7 = 0, 'v', null) as t")
    sample = lambda df, seed=1: sorted(map(str, stratified_sample(df, F.lit(1), 0.1, seed).collect()))
    once = sample(rows.coalesce(1))
    assert once == sample(rows.repartition(7)) != sample(rows, 2)
    assert 300 < len(once) < 500
    five = spark.range(2000).selectExpr("1 as k")
    assert 140 < len(sample(five)) < 260


def test_text_exports_are_compressed_and_read_back_the_same(spark):
    # Values made up for the test.
    rows = [(i, f"row {i % 5}, some longer text that repeats") for i in range(5000)] + [(-1, None), (-2, ""), (-3, 'two\nlines "x"')]
    df = spark.createDataFrame(rows, "k int, s string").coalesce(1)
    for fmt in ("csv", "json"):
        path = scratch_path(spark, fmt)
        export_table(df, path, fmt)
        back = read_export(spark, path, fmt, df.schema)
        assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])
        stored = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
        assert stored < 5000 * 30
