"""CSV round trips, typed reads, feed parsing, exports and the catalog helpers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.session import fresh_namespace, scratch_path
from starloom.sinks.export import export_dataset, read_export
from starloom.sinks.tables import write_snapshot
from starloom.sources.csv import csv_scan_inferred, csv_scan_typed, inferred_types, validate_parse, write_csv
from starloom.sources.feeds import ORDER_HEADER_LINE, parse_order_lines, read_landed_lines, upsert_orders
from starloom.sources.specs import ORDER_HEADERS, RAW_TABLES, spec_for
from starloom.warehouse.catalog import (
    column_descriptions,
    describe_table,
    list_schemas,
    list_tables,
    load_warehouse,
    provision_tables,
)

D = dt.date

TRICKY = [
    ("f1", 1, 'a,b "quoted" , end'),
    ("f1", 2, ""),
    ("f1", 3, "  outer spaces  "),
    ("f1", 4, None),
    ("f1", 5, "007"),
    ("f1", 6, "naïve façade 東京"),
    ("f1", 7, "multi\nline"),
]


def test_csv_round_trip_is_exact(spark):
    spec = spec_for("order_feed_lines")
    df = spark.createDataFrame(TRICKY, spec.schema(with_comments=False))
    path = scratch_path(spark, "rt")
    write_csv(df, path)
    back = csv_scan_typed(spark, path, spec)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(TRICKY, key=str)


def test_typed_csv_rejects_bad_numbers_and_reordered_headers(spark):
    root = tempfile.mkdtemp(prefix="run-csv-")
    bad_number = os.path.join(root, "bad_number")
    os.makedirs(bad_number)
    with open(os.path.join(bad_number, "x.csv"), "w") as fh:
        fh.write("feed_file,line_no,raw_line\nf,1,a\nf,two,b\n")
    with pytest.raises(Exception):
        validate_parse(csv_scan_typed(spark, bad_number, spec_for("order_feed_lines")))
    reordered = os.path.join(root, "reordered")
    os.makedirs(reordered)
    with open(os.path.join(reordered, "x.csv"), "w") as fh:
        fh.write("line_no,feed_file,raw_line\n1,f,a\n")
    with pytest.raises(Exception):
        validate_parse(csv_scan_typed(spark, reordered, spec_for("order_feed_lines")))


def test_inferred_types_follow_the_text(spark, small_folder):
    from starloom.sources.tables import read_table

    path = scratch_path(spark, "infer")
    write_csv(read_table(spark, small_folder, "order_headers"), path)
    types = {r.column_name: r.guessed_type for r in inferred_types(csv_scan_inferred(spark, path)).collect()}
    assert types["o_totalprice"] == "double"
    assert types["o_orderdate"] == "date"
    assert types["o_shippriority"] == "int"
    assert types["o_orderkey"] in ("int", "bigint")
    assert types["o_comment"] == "string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "feed_file string, line_no bigint, raw_line string")


def test_feed_parsing_rules(spark):
    # Made-up feed lines, including deliberately malformed ones.
    rows = [
        ("a.csv", 1, ORDER_HEADER_LINE),
        ("a.csv", 2, '1,10,O,12.50,1995-01-02,1-URGENT,007,0," keep , ""this"" "'),
        ("a.csv", 3, ""),
        ("a.csv", 4, "2,,F,1,50,1995-01-02,2-HIGH,c,0,x"),
        ("a.csv", 5, "3,11,F,1.50,1995-02-30,2-HIGH,c,0,x"),
        ("a.csv", 6, "4,12,F"),
        ("a.csv", 7, '5,13,F,"1.5"x,1995-01-03,2-HIGH,c,0,x'),
        ("a.csv", 8, "6,,P,3.00,1995-01-04,,c,1,"),
        ("a.csv", 9, ",15,O,4.00,1995-01-05,3-MEDIUM,c,0,x"),
        ("a.csv", 10, ","),
        ("b.csv", 1, ORDER_HEADER_LINE.replace("o_totalprice,o_orderdate", "o_orderdate,o_totalprice")),
        ("b.csv", 2, "7,14,O,1995-01-05,3.00,3-MEDIUM,c,0,x"),
    ]
    good, bad = parse_order_lines(_lines(spark, rows))
    g = {r.line_no: r for r in good.where(F.col("feed_file") == "a.csv").collect()}
    assert sorted(g) == [2, 8, 9]
    assert g[9].o_orderkey is None and g[9].o_custkey == 15
    assert g[2].o_clerk == "007" and g[2].o_comment == ' keep , "this" ' and g[2].o_totalprice == Decimal("12.50")
    assert g[8].o_custkey is None and g[8].o_orderpriority is None and g[8].o_comment is None
    reasons = {(r.feed_file, r.line_no): r.reason for r in bad.collect()}
    assert set(reasons) == {
        ("a.csv", 4), ("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("a.csv", 10), ("b.csv", 1), ("b.csv", 2)
    }
    assert reasons[("a.csv", 10)] == "expected 9 fields, found 2"
    assert "header" in reasons[("b.csv", 2)]
    assert good.columns == ["feed_file", "line_no", *ORDER_HEADERS.column_names]


def test_landed_files_read_back_with_line_numbers(spark):
    root = tempfile.mkdtemp(prefix="run-land-")
    os.makedirs(os.path.join(root, "in"))
    with open(os.path.join(root, "in", "x.csv"), "w") as fh:
        fh.write(ORDER_HEADER_LINE + "\n1,2,O,1.00,1995-01-01,p,c,0,x\n\n3,4,O,2.00,1995-01-02,p,c,0,y\n")
    lines = read_landed_lines(spark, root)
    assert sorted((r.feed_file, r.line_no) for r in lines.collect()) == [("in/x.csv", i) for i in range(1, 5)]
    good, bad = parse_order_lines(lines)
    assert sorted(r.line_no for r in good.collect()) == [2, 4] and bad.count() == 0


def test_upsert_takes_latest_feed_row_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [(1, 1, "O", Decimal("1.00"), D(1995, 1, 1), "p", "c", 0, "old"),
         (2, 1, "O", Decimal("2.00"), D(1995, 1, 1), "p", "c", 0, "keep")],
        ORDER_HEADERS.schema(with_comments=False),
    )
    rows = [
        ("a.csv", 1, ORDER_HEADER_LINE), ("a.csv", 2, "1,1,F,5.00,1995-01-01,p,c,0,first"),
        ("b.csv", 1, ORDER_HEADER_LINE), ("b.csv", 2, "1,1,F,6.00,1995-01-01,p,c,0,second"),
        ("b.csv", 3, "3,1,O,7.00,1995-01-02,p,c,0,new"),
    ]
    good, _ = parse_order_lines(_lines(spark, rows))
    once = upsert_orders(target, good)
    twice = upsert_orders(once, good)
    got = {r.o_orderkey: r.o_comment for r in twice.collect()}
    assert got == {1: "second", 2: "keep", 3: "new"}


def test_export_formats_round_trip_and_unknown_format_fails_first(spark, odd_folder):
    from starloom.sources.tables import read_table

    ns = fresh_namespace(spark, "exp")
    write_snapshot(read_table(spark, odd_folder, "cust_accounts"), f"{ns}.cust_accounts")
    spark.range(3).createOrReplaceTempView("not_exported_view")
    target = scratch_path(spark, "export")
    with pytest.raises(ValueError):
        export_dataset(spark, ns, "xml", target)
    assert not os.path.exists(target.replace("file:", ""))
    for fmt in ("csv", "parquet", "json"):
        manifest = export_dataset(spark, ns, fmt, f"{target}/{fmt}").collect()
        assert [(r.table_name, r.row_count) for r in manifest] == [("cust_accounts", spark.table(f"{ns}.cust_accounts").count())]
        back = read_export(spark, f"{target}/{fmt}/cust_accounts.{fmt}", fmt, spark.table(f"{ns}.cust_accounts").schema)
        assert back.exceptAll(spark.table(f"{ns}.cust_accounts")).count() == 0
        assert spark.table(f"{ns}.cust_accounts").exceptAll(back).count() == 0
    text = spark.read.text(f"{target}/json/cust_accounts.json")
    assert text.where(F.col("value").contains(":null")).count() > 0


def test_catalog_listing_profile_and_provisioning(spark, small_folder):
    from starloom.sources.tables import read_table

    ns = fresh_namespace(spark, "cat")
    for t in ("segment_tiers", "holiday_calendar"):
        write_snapshot(read_table(spark, small_folder, t), f"{ns}.{t}", {c.name: c.description for c in spec_for(t).columns})
    spark.range(2).createOrReplaceTempView("a_temp_view")
    listed = {r.table_name: r.row_count for r in list_tables(spark, ns).collect()}
    assert listed == {"segment_tiers": 4, "holiday_calendar": read_table(spark, small_folder, "holiday_calendar").count()}
    (row,) = list_schemas(spark, [ns]).collect()
    assert row.table_count == 2 and row.total_rows == sum(listed.values())
    docs = column_descriptions(spark, ns, ["segment_tiers"]).collect()
    assert [d.position for d in docs] == [1, 2, 3] and all(d.description for d in docs)
    prof = {r.column_name: r for r in describe_table(spark, f"{ns}.holiday_calendar").collect()}
    assert prof["full_date"].data_type == "date" and prof["full_date"].null_count == 0
    made = provision_tables(spark, ns, [spec_for("segment_tiers"), spec_for("order_lines")])
    assert made == [f"{ns}.order_lines"]
    assert spark.table(f"{ns}.segment_tiers").count() == 4


def test_load_warehouse_does_nothing_without_rebuild_and_fails_before_dropping(spark, small_folder):
    from starloom.sources.tables import read_table

    ns = fresh_namespace(spark, "wh")
    write_snapshot(read_table(spark, small_folder, "segment_tiers"), f"{ns}.segment_tiers")
    assert load_warehouse(spark, {"segment_tiers": "/nonexistent"}, ns, RAW_TABLES).count() == 0
    root = tempfile.mkdtemp(prefix="run-wh-")
    with open(os.path.join(root, "x.csv"), "w") as fh:
        fh.write("segment_description,c_mktsegment,priority_tier\nd,S,High\n")
    with pytest.raises(Exception):
        load_warehouse(spark, {"segment_tiers": root}, ns, RAW_TABLES, rebuild=True)
    assert spark.table(f"{ns}.segment_tiers").count() == 4
    with pytest.raises(Exception):
        load_warehouse(spark, {"segment_tiers": os.path.join(root, "missing")}, ns, RAW_TABLES, rebuild=True)
    assert spark.table(f"{ns}.segment_tiers").count() == 4


def test_table_details_show_location_and_partitioning(spark):
    from starloom.sinks.tables import write_partitioned
    from starloom.warehouse.catalog import table_details

    t = f"{fresh_namespace(spark, 'det')}.daily"
    write_partitioned(spark.createDataFrame([(D(2020, 1, 1), 1)], "d date, v int"), t, ["d"])
    info = {r.property: r.value for r in table_details(spark, t).collect()}
    assert info["Partition Columns"] == "d"
    assert "Location" in info and info.get("Provider", "").lower() == "parquet"


def test_gated_line_load_writes_nothing_when_checks_fail(spark, small_folder):
    from starloom.operators.quality import QualityGateError
    from starloom.reports.quality import lines_with_order_dates, store_checked_lines

    t = f"{fresh_namespace(spark, 'gate')}.lines"
    with pytest.raises(QualityGateError, match="discount_in_range"):
        store_checked_lines(lines_with_order_dates(spark, small_folder), t)
    assert not spark.catalog.tableExists(t)


def test_storage_profile_counts_files_and_rows(spark):
    from starloom.sinks.tables import cluster_for_write
    from starloom.warehouse.catalog import storage_profile

    df = spark.range(600).select((F.col("id") % 3 == 0).cast("int").alias("p"), "id")
    counts = {r.p: r["count"] for r in df.groupBy("p").count().collect()}
    t = f"{fresh_namespace(spark, 'layout')}.split"
    cluster_for_write(df, ["p"], counts, target_rows_per_file=100).write.partitionBy("p").saveAsTable(t)
    row = storage_profile(spark, t).first()
    assert row.partitions == 2 and row.total_rows == 600
    assert row.min_rows_per_partition == 200 and row.max_rows_per_partition == 400
    assert 2 <= row.max_files_per_partition <= 4 and row.files >= 3


def test_document_columns_describes_all_columns(spark):
    from starloom.sinks.tables import write_partitioned
    from starloom.warehouse.catalog import document_columns

    t = f"{fresh_namespace(spark, 'doc')}.daily"
    write_partitioned(spark.createDataFrame([(D(2020, 1, 1), 1)], "d date, v int"), t, ["d"], {"d": "the day"})
    done = document_columns(spark, t, {"v": "a value", "d": "the day of the row"})
    assert done == ["v", "d"]
    desc = {c.name: c.description for c in spark.catalog.listColumns(t)}
    assert desc == {"v": "a value", "d": "the day of the row"}


def test_fail_fast_mode_names_the_first_bad_line(spark):
    from starloom.sources.feeds import require_clean

    # Made-up feed with one malformed line.
    rows = [("a.csv", 1, ORDER_HEADER_LINE), ("a.csv", 2, "1,2,O,1.00,1995-01-01,p,c,0,x"), ("a.csv", 3, "2,3")]
    good, bad = parse_order_lines(_lines(spark, rows))
    with pytest.raises(ValueError, match="a.csv:3"):
        require_clean(bad)
    require_clean(parse_order_lines(_lines(spark, rows[:2]))[1])
