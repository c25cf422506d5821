"""Customer dimensions: segment enrichment, current contact and type-2 history.

Contact details and postal addresses arrive as versions.  The current row per
customer comes from ``latest_version`` (an aggregation), the validity history
from ``version_history``.  The type-2 dimension stores open versions apart from
closed ones, so merging a batch leaves most of the history alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import enrich_with_segment
from ..operators.quality import Check
from ..operators.versions import latest_version, version_history
from ..session import fresh_namespace, work_root
from ..sinks.tables import drop_partitions, table_exists, write_incremental, write_partitioned
from ..sources.specs import CUST_ACCOUNTS
from ..sources.tables import read_table
from .pipeline import Pipeline, Source, run_snapshot


def segment_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with their segment description and tier; unmatched segments keep nulls."""
    return enrich_with_segment(read_table(spark, folder, "cust_accounts"), read_table(spark, folder, "segment_tiers"))


SEGMENT_ENRICHMENT_SQL = """
SELECT c.*, t.segment_description, t.priority_tier
FROM cust_accounts c LEFT JOIN segment_tiers t ON c.c_mktsegment = t.c_mktsegment
"""


def profile_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest contact version of each customer id (ids compared exactly)."""
    return latest_version(read_table(spark, folder, "cust_profile_versions"), ["customer_id"], "updated_at")


# Ties on the newest date are broken by the greatest name, then e-mail, then
# creation date (nulls lowest), which is what the aggregation above picks.
PROFILE_LATEST_VERSION_SQL = """
SELECT customer_id, name, email, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST,
                                 email DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM cust_profile_versions WHERE updated_at IS NOT NULL) WHERE rn = 1
"""


def profile_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Contact versions with valid_from, exclusive valid_to and a current flag."""
    return version_history(read_table(spark, folder, "cust_profile_versions"), ["customer_id"], "updated_at")


PROFILE_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM cust_profile_versions WHERE updated_at IS NOT NULL),
d AS (SELECT DISTINCT customer_id AS cid, updated_at AS ua FROM v),
b AS (SELECT cid, ua, lead(ua) OVER (PARTITION BY cid ORDER BY ua) AS valid_to FROM d)
SELECT customer_id, name, email, created_at, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM v JOIN b ON customer_id = cid AND updated_at = ua
"""


def customer_snapshot(details: DataFrame, addresses: DataFrame) -> DataFrame:
    """One current row per customer id: its latest contact version joined to its latest address."""
    p = latest_version(details, ["customer_id"], "updated_at")
    a = latest_version(addresses, ["customer_id"], "updated_at").select(
        F.col("customer_id").alias("__aid"), "address", F.col("updated_at").alias("address_updated_at")
    )
    return p.join(a, p["customer_id"] == a["__aid"], "left").select(
        "customer_id", "name", "email", F.col("updated_at").alias("profile_updated_at"), "address", "address_updated_at"
    )


def customer_current_contact(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per customer id: latest contact details and latest address."""
    return customer_snapshot(
        read_table(spark, folder, "cust_profile_versions"), read_table(spark, folder, "cust_address_versions")
    )


CUSTOMER_CURRENT_CONTACT_SQL = """
WITH p AS (SELECT customer_id, name, email, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST,
                                 email DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM cust_profile_versions WHERE updated_at IS NOT NULL) WHERE rn = 1),
a AS (SELECT customer_id AS aid, address, updated_at AS address_updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, address DESC NULLS LAST,
                                 created_at DESC NULLS LAST) AS rn
  FROM cust_address_versions WHERE updated_at IS NOT NULL) WHERE rn = 1)
SELECT customer_id, name, email, updated_at AS profile_updated_at, address, address_updated_at
FROM p LEFT JOIN a ON customer_id = aid
"""


def _customer_dimension(spark: SparkSession, inputs: dict[str, DataFrame]) -> DataFrame:
    accounts = inputs["cust_accounts"].distinct()
    enriched = enrich_with_segment(accounts, inputs["segment_tiers"]).withColumn(
        "__cid", F.concat(F.lit("c"), F.col("c_custkey").cast("string"))
    )
    p = latest_version(inputs["cust_profile_versions"], ["customer_id"], "updated_at").select(
        F.col("customer_id").alias("__pid"), F.col("name").alias("contact_name"), "email",
        F.col("updated_at").alias("profile_updated_at"),
    )
    a = latest_version(inputs["cust_address_versions"], ["customer_id"], "updated_at").select(
        F.col("customer_id").alias("__aid"), "address", F.col("updated_at").alias("address_updated_at")
    )
    j = enriched.join(p, F.col("__cid") == F.col("__pid"), "left").join(a, F.col("__cid") == F.col("__aid"), "left")
    return j.select(
        "c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment", "segment_description", "priority_tier",
        "contact_name", "email", "profile_updated_at", "address", "address_updated_at",
    )


def customer_dimension_pipeline(folder: str, target: str) -> Pipeline:
    def src(name):
        return Source(name, lambda spark: read_table(spark, folder, name))

    return Pipeline(
        target=target,
        sources=[src("cust_accounts"), src("segment_tiers"), src("cust_profile_versions"), src("cust_address_versions")],
        transform=_customer_dimension,
        checks=[
            Check("c_custkey_present", F.col("c_custkey").isNotNull()),
            Check("priority_tier_known", F.col("priority_tier").isin("High", "Medium"), allow_null=True),
        ],
        comments={c.name: c.description for c in CUST_ACCOUNTS.columns},
    )


def dim_customer_snapshot(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Rebuild the full customer dimension snapshot and return the stored table."""
    ns = namespace or fresh_namespace(spark, "dims")
    target = f"{ns}.dim_customer"
    run_snapshot(spark, customer_dimension_pipeline(folder, target))
    return spark.table(target)


DIM_CUSTOMER_SNAPSHOT_SQL = """
WITH acc AS (SELECT DISTINCT * FROM cust_accounts),
p AS (SELECT customer_id AS pid, name AS contact_name, email, updated_at AS profile_updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC NULLS LAST,
                                 email DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM cust_profile_versions WHERE updated_at IS NOT NULL) WHERE rn = 1),
a AS (SELECT customer_id AS aid, address, updated_at AS address_updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, address DESC NULLS LAST,
                                 created_at DESC NULLS LAST) AS rn
  FROM cust_address_versions WHERE updated_at IS NOT NULL) WHERE rn = 1)
SELECT c_custkey, c_name, c_nationkey, c_acctbal, acc.c_mktsegment, segment_description, priority_tier,
       contact_name, email, profile_updated_at, address, address_updated_at
FROM acc LEFT JOIN segment_tiers t ON acc.c_mktsegment = t.c_mktsegment
LEFT JOIN p ON 'c' || CAST(c_custkey AS VARCHAR) = pid
LEFT JOIN a ON 'c' || CAST(c_custkey AS VARCHAR) = aid
"""


# ------------------------------------------------------------ type-2 merge

SCD2_BUCKETS = 64
SCD2_COLUMNS = ["customer_id", "name", "email", "created_at", "valid_from", "valid_to", "is_current"]


def _part(buckets: int) -> Column:
    """Where a version is stored: open ones by hash of the id, closed ones by the month they were closed in."""
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("string")
    closed = F.concat(F.lit("closed-"), F.date_format("valid_to", "yyyy-MM"))
    return F.when(F.col("valid_to").isNull(), F.concat(F.lit("open-"), bucket)).otherwise(closed).alias("part")


def merge_profile_versions(
    spark: SparkSession, table: str, batch: DataFrame, buckets: int = SCD2_BUCKETS, verified: bool = False
) -> None:
    """Merge a batch of contact versions into a stored type-2 dimension.

    A newer version closes the open row of its customer.  As closed rows lie apart
    by month, a batch in date order rewrites open rows and its own months, and leaves
    the history alone.  Only for customers with a version older than their open
    one is the history read and put in order.  Merging the same batch twice
    changes nothing.  ``verified`` skips re-checking the stored table's layout when
    an earlier merge of the same run has already done so.
    """
    versions = batch.select("customer_id", "name", "email", "created_at", "updated_at").where(
        F.col("updated_at").isNotNull()
    )
    if not table_exists(spark, table):
        hist = version_history(versions, ["customer_id"], "updated_at")
        write_partitioned(hist.select("*", _part(buckets)), table, ["part"])
        return
    work_root(spark)
    stored = spark.table(table)
    first = versions.groupBy("customer_id").agg(F.min("updated_at").alias("__first"))
    # Read once, and only the open rows: who is in the batch, and who has a late version in it.
    seen = stored.where(F.col("part").startswith("open-")).join(first, "customer_id").checkpoint(eager=True)
    late = seen.where(F.col("__first") <= F.col("valid_from")).select("customer_id").distinct()
    old = seen.select(*SCD2_COLUMNS, "part")
    if not late.isEmpty():
        old = old.unionByName(stored.where(F.col("part").startswith("closed-")).join(late, "customer_id", "left_semi").select(*old.columns))
    before = old.select("customer_id", "name", "email", "created_at", F.col("valid_from").alias("updated_at"))
    new = version_history(before.unionByName(versions), ["customer_id"], "updated_at").select(*SCD2_COLUMNS, _part(buckets)).checkpoint(eager=True)
    # At most one part for each bucket and month.
    touched = [r.part for r in old.select("part").unionByName(new.select("part")).distinct().collect()]
    others = stored.where(F.col("part").isin(touched)).select(*new.columns)
    opened = F.col("part").startswith("open-")
    kept = others.where(opened).join(first, "customer_id", "left_anti").unionByName(others.where(~opened).join(late, "customer_id", "left_anti"))
    # Built from the table that it goes into, so it is stored first.
    merged = kept.unionByName(new).checkpoint(eager=True)
    write_incremental(merged, table, ["part"], verified=verified)
    filled = {r.part for r in merged.select("part").distinct().collect()}
    drop_partitions(spark, table, "part", [p for p in touched if p not in filled])


def read_profile_dimension(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*SCD2_COLUMNS)
