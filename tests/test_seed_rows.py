"""Literal seed rows under declared specs, and the version operators on them."""

from __future__ import annotations

import datetime as dt

from starloom.operators.joins import enrich_with_segment
from starloom.operators.versions import latest_version, version_history
from starloom.sources.specs import CUST_ADDRESS_VERSIONS, CUST_PROFILE_VERSIONS, SEGMENT_TIERS
from starloom.warehouse.catalog import seed_table

D = dt.date

# Made-up contact details: four customers, c1 in two versions with a changed e-mail.
PROFILES = [
    ("c1", "Ada Example", "ada@example.test", D(2026, 1, 1), D(2026, 1, 1)),
    ("c2", "Bo Example", "bo@example.test", D(2026, 1, 2), D(2026, 1, 2)),
    ("c3", "Cy Example", "cy@example.test", D(2026, 1, 2), D(2026, 1, 2)),
    ("c4", "Di Example", "di@example.test", D(2026, 1, 3), D(2026, 1, 3)),
    ("c1", "Ada Example", "ada@new.example.test", D(2026, 1, 1), D(2026, 1, 3)),
]
ADDRESSES = [
    ("c1", "1 First Street", D(2026, 1, 1), D(2026, 1, 1)),
    ("c2", "2 Second Street", D(2026, 1, 2), D(2026, 1, 2)),
    ("c3", "3 Third Street", D(2026, 1, 2), D(2026, 1, 2)),
    ("c4", "4 Fourth Street", D(2026, 1, 3), D(2026, 1, 3)),
]
SEGMENTS = [
    ("MACHINERY", "Makers of industrial machines", "High"),
    ("AUTOMOBILE", "Vehicle makers", "High"),
    ("BUILDING", "Construction trade", "Medium"),
    ("HOUSEHOLD", "Home goods trade", "Medium"),
]


def test_seed_tables_take_declared_types(spark):
    df = seed_table(spark, CUST_PROFILE_VERSIONS, PROFILES)
    assert [t for _, t in df.dtypes] == ["string", "string", "string", "date", "date"]
    assert df.count() == 5


def test_latest_version_keeps_the_changed_row(spark):
    latest = {r.customer_id: r for r in latest_version(seed_table(spark, CUST_PROFILE_VERSIONS, PROFILES), ["customer_id"], "updated_at").collect()}
    assert len(latest) == 4
    assert latest["c1"].email == "ada@new.example.test" and latest["c1"].updated_at == D(2026, 1, 3)


def test_history_closes_the_first_version(spark):
    hist = version_history(seed_table(spark, CUST_PROFILE_VERSIONS, PROFILES), ["customer_id"], "updated_at")
    c1 = sorted((r.valid_from, r.valid_to, r.is_current) for r in hist.where("customer_id = 'c1'").collect())
    assert c1 == [(D(2026, 1, 1), D(2026, 1, 3), False), (D(2026, 1, 3), None, True)]
    assert hist.where("is_current").count() == 4


def test_segments_leave_unknown_segments_null(spark):
    customers = spark.createDataFrame(
        [(1, "FURNITURE"), (2, "MACHINERY"), (3, None), (4, "machinery")], "c_custkey int, c_mktsegment string"
    )
    out = {r.c_custkey: r.priority_tier for r in enrich_with_segment(customers, seed_table(spark, SEGMENT_TIERS, SEGMENTS)).collect()}
    assert out == {1: None, 2: "High", 3: None, 4: None}


def test_address_seed_rows(spark):
    assert seed_table(spark, CUST_ADDRESS_VERSIONS, ADDRESSES).select("customer_id").distinct().count() == 4
