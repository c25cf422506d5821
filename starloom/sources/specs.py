"""Declared table specifications.

One ``TableSpec`` holds everything the library knows about a table: its
columns in declared order with SQL types and descriptions, its primary key and
its storage partitioning.  The same spec drives typed reads, table creation,
column documentation and key checks, so a table is described exactly once.
"""

from __future__ import annotations

import re

from dataclasses import dataclass, field

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def sql_type_to_spark(sql_type: str) -> T.DataType:
    """Map the SQL spelling used in specs to a Spark type."""
    t = sql_type.strip().lower()
    if t in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[t]
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", t)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported declared type {sql_type!r}")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    sql_type: str
    description: str

    @property
    def data_type(self) -> T.DataType:
        return sql_type_to_spark(self.sql_type)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    description: str = ""
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name!r}")

    def schema(self, with_comments: bool = True) -> T.StructType:
        """The declared Spark schema; descriptions ride along as field metadata."""
        fields = []
        for c in self.columns:
            meta = {"comment": c.description} if with_comments else {}
            fields.append(T.StructField(c.name, c.data_type, True, meta))
        return T.StructType(fields)

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.sql_type}" for c in self.columns)


def _spec(name, cols, **kw) -> TableSpec:
    return TableSpec(name, tuple(ColumnSpec(*c) for c in cols), **kw)


ORDER_LINES = _spec(
    "order_lines",
    [
        ("l_orderkey", "bigint", "Key of the order this line belongs to"),
        ("l_partkey", "bigint", "Key of the part sold on this line"),
        ("l_suppkey", "bigint", "Key of the supplier that ships this line"),
        ("l_linenumber", "int", "Position of the line within its order"),
        ("l_quantity", "decimal(15,2)", "Number of units ordered"),
        ("l_extendedprice", "decimal(15,2)", "Quantity times the part's unit price, before discount and tax"),
        ("l_discount", "decimal(15,2)", "Discount rate applied to the line, as a fraction"),
        ("l_tax", "decimal(15,2)", "Tax rate applied after discount, as a fraction"),
        ("l_returnflag", "string", "R returned, A accepted, N not yet received"),
        ("l_linestatus", "string", "F shipped (fulfilled), O still open"),
        ("l_shipdate", "date", "Day the line left the supplier"),
        ("l_commitdate", "date", "Day the supplier promised delivery"),
        ("l_receiptdate", "date", "Day the customer received the line"),
        ("l_shipinstruct", "string", "Handling instruction for the carrier"),
        ("l_shipmode", "string", "Transport used, such as AIR or TRUCK"),
        ("l_comment", "string", "Free text note on the line"),
    ],
    foreign_keys=(
        ("l_orderkey", "order_headers", "o_orderkey"),
        ("l_partkey", "catalog_parts", "p_partkey"),
        ("l_suppkey", "supply_firms", "s_suppkey"),
    ),
    description="One line of a customer order",
)

ORDER_HEADERS = _spec(
    "order_headers",
    [
        ("o_orderkey", "bigint", "Unique order number"),
        ("o_custkey", "bigint", "Key of the customer who placed the order"),
        ("o_orderstatus", "string", "F all lines shipped, O none shipped, P partly shipped"),
        ("o_totalprice", "decimal(15,2)", "Stated order total including discounts and tax"),
        ("o_orderdate", "date", "Day the order was placed"),
        ("o_orderpriority", "string", "Urgency class, such as 1-URGENT"),
        ("o_clerk", "string", "Clerk who handled the order"),
        ("o_shippriority", "int", "Shipping priority, higher ships first"),
        ("o_comment", "string", "Free text note on the order"),
    ],
    primary_key=("o_orderkey",),
    foreign_keys=(("o_custkey", "cust_accounts", "c_custkey"),),
    description="One customer order",
)

CUST_ACCOUNTS = _spec(
    "cust_accounts",
    [
        ("c_custkey", "bigint", "Unique customer number"),
        ("c_name", "string", "Customer's registered name"),
        ("c_address", "string", "Customer's postal address"),
        ("c_nationkey", "bigint", "Key of the customer's nation"),
        ("c_phone", "string", "Phone number; the first two digits are the country code"),
        ("c_acctbal", "decimal(15,2)", "Account balance, negative when the customer owes money"),
        ("c_mktsegment", "string", "Market segment the customer is sold to"),
        ("c_comment", "string", "Free text note on the customer"),
    ],
    primary_key=("c_custkey",),
    foreign_keys=(("c_nationkey", "nation", "n_nationkey"),),
    description="Customer master data",
)

SUPPLY_FIRMS = _spec(
    "supply_firms",
    [
        ("s_suppkey", "bigint", "Unique supplier number"),
        ("s_name", "string", "Supplier's registered name"),
        ("s_address", "string", "Supplier's postal address"),
        ("s_nationkey", "bigint", "Key of the supplier's nation"),
        ("s_phone", "string", "Supplier's phone number"),
        ("s_acctbal", "decimal(15,2)", "Supplier's account balance"),
        ("s_comment", "string", "Free text note, also used for recorded complaints"),
    ],
    primary_key=("s_suppkey",),
    foreign_keys=(("s_nationkey", "nation", "n_nationkey"),),
    description="Supplier master data",
)

CATALOG_PARTS = _spec(
    "catalog_parts",
    [
        ("p_partkey", "bigint", "Unique part number"),
        ("p_name", "string", "Descriptive name made of colour words"),
        ("p_mfgr", "string", "Manufacturer"),
        ("p_brand", "string", "Brand within the manufacturer"),
        ("p_type", "string", "Finish, treatment and material, such as PROMO PLATED TIN"),
        ("p_size", "int", "Size class from 1 to 50"),
        ("p_container", "string", "Packaging, such as MED BOX"),
        ("p_retailprice", "decimal(15,2)", "List price of one unit"),
        ("p_comment", "string", "Free text note on the part"),
    ],
    primary_key=("p_partkey",),
    description="Product catalogue",
)

PART_OFFERS = _spec(
    "part_offers",
    [
        ("ps_partkey", "bigint", "Key of the part offered"),
        ("ps_suppkey", "bigint", "Key of the supplier making the offer"),
        ("ps_availqty", "int", "Units the supplier has in stock"),
        ("ps_supplycost", "decimal(15,2)", "Supplier's cost of one unit"),
        ("ps_comment", "string", "Free text note on the offer"),
    ],
    foreign_keys=(
        ("ps_partkey", "catalog_parts", "p_partkey"),
        ("ps_suppkey", "supply_firms", "s_suppkey"),
    ),
    description="A supplier's standing offer for a part",
)

SEGMENT_TIERS = _spec(
    "segment_tiers",
    [
        ("c_mktsegment", "string", "Market segment name as spelled on customers"),
        ("segment_description", "string", "What kind of buyer the segment holds"),
        ("priority_tier", "string", "Service tier of the segment, High or Medium"),
    ],
    primary_key=("c_mktsegment",),
    description="Market segment lookup",
)

HOLIDAY_CALENDAR = _spec(
    "holiday_calendar",
    [
        ("full_date", "date", "Day of the holiday"),
        ("holiday_name", "string", "Name of the holiday"),
    ],
    description="Named holidays",
)

CUST_PROFILE_VERSIONS = _spec(
    "cust_profile_versions",
    [
        ("customer_id", "string", "Customer identifier, c followed by the customer number"),
        ("name", "string", "Contact name in this version"),
        ("email", "string", "Contact e-mail in this version"),
        ("created_at", "date", "Day the customer profile was first created"),
        ("updated_at", "date", "Day this version of the profile was recorded"),
    ],
    description="Versions of customer contact details",
)

CUST_ADDRESS_VERSIONS = _spec(
    "cust_address_versions",
    [
        ("customer_id", "string", "Customer identifier, c followed by the customer number"),
        ("address", "string", "Postal address in this version"),
        ("created_at", "date", "Day the customer's first address was recorded"),
        ("updated_at", "date", "Day this address version was recorded"),
    ],
    description="Versions of customer postal addresses",
)

ORDER_FEED_LINES = _spec(
    "order_feed_lines",
    [
        ("feed_file", "string", "Path of the landed order file"),
        ("line_no", "bigint", "1-based line number within the file"),
        ("raw_line", "string", "Text of the line exactly as landed"),
    ],
    primary_key=("feed_file", "line_no"),
    description="Raw lines of landed order CSV files",
)

NATION = _spec(
    "nation",
    [
        ("n_nationkey", "int", "Unique nation number"),
        ("n_name", "string", "Nation name"),
        ("n_regionkey", "int", "Key of the nation's region"),
    ],
    primary_key=("n_nationkey",),
    foreign_keys=(("n_regionkey", "region", "r_regionkey"),),
    description="Nations",
)

REGION = _spec(
    "region",
    [
        ("r_regionkey", "int", "Unique region number"),
        ("r_name", "string", "Region name"),
    ],
    primary_key=("r_regionkey",),
    description="World regions",
)

HOLIDAY_NOTICES = _spec(
    "holiday_notices",
    [
        ("published_on", "date", "Day the holiday was announced"),
        ("full_date", "date", "Day of the holiday"),
        ("holiday_name", "string", "Name of the holiday"),
    ],
    description="Holidays announced after the calendar was built",
)

PART_OFFER_VERSIONS = _spec(
    "part_offer_versions",
    [
        ("ps_partkey", "bigint", "Key of the part offered"),
        ("ps_suppkey", "bigint", "Key of the supplier that offers it"),
        ("ps_availqty", "int", "Units available in this version"),
        ("ps_supplycost", "decimal(15,2)", "Cost of one unit in this version"),
        ("updated_at", "date", "Day this version was recorded"),
    ],
    description="Versions of suppliers' offers",
)

ORDER_ARRIVALS = _spec(
    "order_arrivals",
    [
        ("o_orderkey", "bigint", "Key of the order that landed"),
        ("o_orderdate", "date", "Day the order was placed"),
        ("arrived_at", "timestamp_ntz", "When the order landed"),
    ],
    description="Landing times of orders",
)

LINE_ARRIVALS = _spec(
    "line_arrivals",
    [
        ("l_orderkey", "bigint", "Key of the order the line belongs to"),
        ("l_linenumber", "int", "Position of the line within its order"),
        ("l_shipdate", "date", "Day the line left the supplier"),
        ("arrived_at", "timestamp_ntz", "When the line landed"),
    ],
    description="Landing times of order lines",
)

# The 13 calendar attributes a fact row carries, in output order.
FACT_CALENDAR_COLUMNS = (
    "date_key", "year", "quarter", "quarter_name", "month", "month_name",
    "day_of_month", "day_name", "week_of_year", "iso_week", "is_weekend",
    "is_holiday", "holiday_name",
)

DIM_DATE = _spec(
    "dim_date",
    [
        ("date_key", "bigint", "Day as the number yyyymmdd"),
        ("full_date", "date", "The calendar day"),
        ("year", "int", "Calendar year"),
        ("quarter", "int", "Quarter of the year, 1 to 4"),
        ("quarter_name", "string", "Quarter label, Q1 to Q4"),
        ("month", "int", "Month of the year, 1 to 12"),
        ("month_name", "string", "English month name"),
        ("month_short", "string", "Three-letter English month abbreviation"),
        ("day_of_month", "int", "Day of the month"),
        ("day_of_year", "int", "Day of the year, 1 to 366"),
        ("day_of_week", "int", "Weekday number, Monday 1 to Sunday 7"),
        ("day_name", "string", "English weekday name"),
        ("day_short", "string", "Three-letter English weekday abbreviation"),
        ("week_of_year", "int", "Sunday-start week; days before the first Sunday are week 0"),
        ("iso_week", "int", "ISO 8601 week number"),
        ("iso_year", "int", "ISO 8601 week-numbering year"),
        ("is_weekend", "boolean", "Saturday or Sunday"),
        ("is_weekday", "boolean", "Monday to Friday"),
        ("is_holiday", "boolean", "The day is a named holiday"),
        ("holiday_name", "string", "Name of the holiday, null on ordinary days"),
        ("is_leap_year", "boolean", "The day's year has 366 days"),
        ("first_day_of_month", "date", "First day of the day's month"),
    ],
    primary_key=("full_date",),
    partition_by=("year",),
    description="Calendar dimension, one row per day",
)

# Raw warehouse tables of the order/line-item domain, in load order.
RAW_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        CUST_ACCOUNTS, SUPPLY_FIRMS, CATALOG_PARTS, PART_OFFERS, ORDER_HEADERS,
        ORDER_LINES, SEGMENT_TIERS, HOLIDAY_CALENDAR, CUST_PROFILE_VERSIONS,
        CUST_ADDRESS_VERSIONS, ORDER_FEED_LINES,
    )
}

ALL_TABLES: dict[str, TableSpec] = RAW_TABLES | {
    s.name: s
    for s in (NATION, REGION, DIM_DATE, HOLIDAY_NOTICES, PART_OFFER_VERSIONS, ORDER_ARRIVALS, LINE_ARRIVALS)
}


def spec_for(name: str) -> TableSpec:
    try:
        return ALL_TABLES[name]
    except KeyError:
        raise KeyError(f"no declared spec for table {name!r}") from None
