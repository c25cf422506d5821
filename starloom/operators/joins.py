"""Join helpers: size-checked broadcast and dimension enrichment.

A dimension is broadcast only when its size is proven small: either its row
count is known from how it was built (a calendar of a fixed day range), or
measuring at most ``max_rows + 1`` of its rows shows both rows and bytes under
their limits.  Anything larger joins through a normal shuffle, which adaptive
execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from ..session import quote_ident
from ..sources.specs import FACT_CALENDAR_COLUMNS

# Largest row count and size in bytes the library broadcasts without a shuffle.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 << 20


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes (measures at most max_rows + 1 rows).

    Fixed-width values count as 16 bytes, all others as the length of their text.
    """
    width = F.lit(0).cast("long")
    for field in df.schema.fields:
        c = F.col(quote_ident(field.name))
        fixed = isinstance(field.dataType, (NumericType, DatetimeType, BooleanType))
        width += F.lit(16) if fixed else F.coalesce(F.octet_length(c.cast("string")), F.lit(0)) + 16
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if its size is proven within the limits."""
    if known_rows is not None:
        small = known_rows <= max_rows
    else:
        small = is_bounded(df, max_rows)
    return F.broadcast(df) if small else df


# Fingerprints, of eight bytes each, that are sent to all tasks at most.
REPEATS_BROADCAST = 4_000_000


def without_repeats(df: DataFrame) -> DataFrame:
    """The distinct rows of a table that has few repeated ones; the session needs a checkpoint folder.

    Only rows whose fingerprint occurs again can be repeats.  They are compared as a whole; all others pass
    without a shuffle.
    """
    columns = [F.col(quote_ident(c)) for c in df.columns]
    rows = df.select(*columns, F.xxhash64(*columns).alias("__row"))
    again = rows.groupBy("__row").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__row").checkpoint()
    again = bounded_broadcast(again, REPEATS_BROADCAST)
    alone = rows.join(again, "__row", "left_anti").select(*columns)
    return alone.unionByName(rows.join(again, "__row", "left_semi").select(*columns).distinct())


def enrich_with_date(
    df: DataFrame,
    calendar: DataFrame,
    date_col: str,
    attributes: tuple[str, ...] = FACT_CALENDAR_COLUMNS,
    calendar_rows: int | None = None,
) -> DataFrame:
    """Left-join calendar attributes of ``date_col``; unmatched rows keep nulls.

    The calendar is one row per day, so it is broadcast (behind a size check)
    and the fact side is never shuffled.
    """
    cal = calendar.select(F.col("full_date").alias("__cal_date"), *attributes)
    cal = bounded_broadcast(cal, known_rows=calendar_rows)
    out = df.join(cal, df[date_col] == cal["__cal_date"], "left")
    return out.select(*df.columns, *attributes)


def enrich_with_segment(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Add segment description and tier by exact segment match; unmatched keep nulls."""
    seg = bounded_broadcast(segments.select("c_mktsegment", "segment_description", "priority_tier"))
    return customers.join(seg, "c_mktsegment", "left").select(
        *customers.columns, "segment_description", "priority_tier"
    )
