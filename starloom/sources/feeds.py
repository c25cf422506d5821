"""Landed order feeds: CSV lines parsed under the declared order schema.

A feed file is valid when its first line names the nine order columns in
declared order; every line of any other file is quarantined.  In a valid
file, blank lines are skipped and each data line is parsed with double-quote
quoting (a doubled quote inside a quoted field is one quote).  An empty
unquoted field is null, quoted text keeps its outer spaces and text such as
``007`` stays text.  A line is bad when its quoting is malformed, it does not
have nine fields, or a non-empty field does not parse as its declared type.

All parsing is built-in string and regular-expression functions on the
executors; nothing is collected.  Good rows and quarantined lines come back
as two DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from .specs import ORDER_HEADERS

ORDER_COLUMNS = ORDER_HEADERS.column_names
ORDER_HEADER_LINE = ",".join(ORDER_COLUMNS)

# One CSV field: a quoted string with doubled quotes inside, or unquoted text
# without commas or quotes.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*'
_LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
# Every field follows a comma once the line is prefixed with one, so no match is empty.
_FIELD_PATTERN = rf",({_FIELD})"

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

GOOD_COLUMNS = ["feed_file", "line_no", *ORDER_COLUMNS]
QUARANTINE_COLUMNS = ["feed_file", "line_no", "raw_line", "reason"]


def read_landed_lines(spark: SparkSession, landing_root: str) -> DataFrame:
    """Lines of every file under ``landing_root`` as ``(feed_file, line_no, raw_line)``.

    ``feed_file`` is the path relative to the landing root and ``line_no`` is
    1-based.  Each file is read whole, then split into numbered lines.
    """
    root = landing_root.rstrip("/") + "/"
    files = (
        spark.read.option("recursiveFileLookup", "true").text(landing_root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    return files_to_lines(files, root)


def files_to_lines(files: DataFrame, root: str) -> DataFrame:
    """Split whole-file rows ``(path, value)`` into numbered lines.

    A folder named ``feed_file=NAME``, as Spark writes it, names the feed; otherwise the path below ``root`` does.
    """
    below = F.substring(F.col("path"), F.locate(root, F.col("path")) + F.lit(len(root)), 1 << 30)
    named = F.regexp_extract("path", "/feed_file=([^/]+)/", 1)
    # Spark escapes the name once for the folder and once more in the reported path.
    rel = F.when(named != "", F.url_decode(F.url_decode(named))).otherwise(below)
    parts = F.split(F.col("value"), "\n", -1)
    # A final newline ends the last line rather than starting an empty one.
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(rel.alias("feed_file"), F.posexplode(trimmed).alias("pos", "raw_line")).select(
        "feed_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), F.regexp_replace("raw_line", "\r$", "").alias("raw_line")
    )


def _unquote(f: Column) -> Column:
    """Field text without its quotes (doubled quotes become one); empty unquoted text is null."""
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(f.startswith('"'), inner).when(f == "", F.lit(None)).otherwise(f)


def _typed(field: Column, sql_type: str) -> tuple[Column, Column]:
    """(typed value, parse failure flag) of one unquoted field."""
    present = field.isNotNull()
    if sql_type in ("bigint", "int"):
        v = F.when(field.rlike(_INTEGER), field.try_cast(sql_type))
    elif sql_type.startswith("decimal"):
        v = F.when(field.rlike(_DECIMAL), field.try_cast(sql_type))
    elif sql_type == "date":
        v = F.when(field.rlike(_DATE), field.try_cast("date"))
    else:
        return field, F.lit(False)
    return v, present & v.isNull()


def parse_order_lines(lines: DataFrame, header_table_max: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """Split ``(feed_file, line_no, raw_line)`` into typed good rows and quarantined lines."""
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("feed_file").alias("__hf"), (F.col("raw_line") == F.lit(ORDER_HEADER_LINE)).alias("__header_ok")
    )
    j = lines.join(bounded_broadcast(headers, header_table_max), F.col("feed_file") == F.col("__hf"), "left")
    header_ok = F.coalesce(F.col("__header_ok"), F.lit(False))
    blank = F.trim(F.col("raw_line")) == ""
    data = j.where(~header_ok | ((F.col("line_no") != 1) & ~blank))
    prefixed = F.concat(F.lit(","), F.col("raw_line"))
    fields = F.transform(F.regexp_extract_all(prefixed, F.lit(_FIELD_PATTERN), 1), _unquote)
    parsed = data.withColumn("__fields", fields).withColumn("__n", F.size("__fields"))
    typed_cols, fail_flags = [], []
    for i, c in enumerate(ORDER_HEADERS.columns):
        v, bad = _typed(F.col("__fields")[i], c.sql_type)
        typed_cols.append(v.alias(c.name))
        fail_flags.append((c.name, bad))
    type_reason = F.lit(None).cast("string")
    for name, bad in reversed(fail_flags):
        type_reason = F.when(bad, F.lit(f"bad value for {name}")).otherwise(type_reason)
    reason = (
        F.when(~header_ok, F.lit("file header differs from the order columns"))
        .when(~F.col("raw_line").rlike(_LINE_PATTERN), F.lit("malformed quoting"))
        .when(F.col("__n") != len(ORDER_COLUMNS), F.concat(F.lit("expected 9 fields, found "), F.col("__n").cast("string")))
        .otherwise(type_reason)
    )
    checked = parsed.select("feed_file", "line_no", "raw_line", reason.alias("reason"), *typed_cols)
    good = checked.where(F.col("reason").isNull()).select(*GOOD_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


def require_clean(bad: DataFrame) -> None:
    """Fail-fast mode: raise on the first quarantined line."""
    first = bad.orderBy("feed_file", "line_no").limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"{r.feed_file}:{r.line_no}: {r.reason}")


def latest_feed_rows(good: DataFrame) -> DataFrame:
    """Per order key, the row of the greatest (feed_file, line_no): later files win."""
    packed = F.struct("feed_file", "line_no", *ORDER_COLUMNS)
    best = good.groupBy("o_orderkey").agg(F.max(packed).alias("__r"))
    return best.select(*[F.col(f"__r.{c}").alias(c) for c in ORDER_COLUMNS])


def upsert_orders(target: DataFrame, good: DataFrame) -> DataFrame:
    """Orders after replacing every key present in the feed by the feed's latest row; a null key is a key too."""
    src = latest_feed_rows(good)
    kept = target.select(*ORDER_COLUMNS).join(src.select(F.col("o_orderkey").alias("__k")), F.col("o_orderkey").eqNullSafe(F.col("__k")), "left_anti")
    return kept.unionByName(src)
