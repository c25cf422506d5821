"""Comma-separated files: typed reads, inferred reads and the write options that round-trip.

Writing and reading use one set of options so values survive exactly:
double quotes escape by doubling, outer spaces are kept, an empty string is
written quoted (``""``) and a null as an empty unquoted field.  On reading,
the null marker is a control character that never occurs in text, which keeps
an empty unquoted field null and a quoted empty field an empty string.

Values may span lines, and a file that holds such values must be parsed by one task.
Reads therefore count the quotes of every line first, in parallel: only a line break
inside a value leaves a line with an odd number.  All other files can be read in splits
if they are plain text.

Files are written compressed, as text takes many times the room of the stored columns.
A compressed file is read by one task, so the rows of one file are limited.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .specs import TableSpec

# Marker Spark substitutes for an empty unquoted field while parsing; it is
# never a value in text, so such fields read as null and "" stays "".
READ_NULL_MARKER = "\u0001"

# For all exports as text.
TEXT_FILE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}

WRITE_OPTIONS = {
    **TEXT_FILE_OPTIONS,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": READ_NULL_MARKER,
    "dateFormat": "yyyy-MM-dd",
}


def files_with_breaks(spark: SparkSession, path: str) -> set[str]:
    """The files in which a quoted value spans lines."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = spark.read.text(path).where(quotes % 2 == 1).select(F.input_file_name()).distinct()
    return {r[0] for r in odd.collect()}


def _as_path(uri: str) -> str:
    """A listed file as a path to read, with the characters escaped that a path pattern would interpret."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(uri))


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType | TableSpec, mode: str = "FAILFAST") -> DataFrame:
    """Read CSV files with a header under declared types.

    The header must name the declared columns in declared order
    (``enforceSchema`` off); in ``FAILFAST`` mode a malformed value raises
    once the column is parsed.  Use ``validate_parse`` to force that before
    anything depends on the rows.
    """
    if isinstance(schema, TableSpec):
        schema = schema.schema()

    def read(paths: str | list[str], multi_line: bool) -> DataFrame:
        reader = spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", multi_line)
        return reader.option("enforceSchema", "false").option("mode", mode).csv(paths)

    broken = files_with_breaks(spark, path)
    if not broken:
        return read(path, False)
    whole = [f for f in spark.read.text(path).inputFiles() if f not in broken]
    rows = read([_as_path(f) for f in sorted(broken)], True)
    return rows.union(read([_as_path(f) for f in whole], False)) if whole else rows


def validate_parse(df: DataFrame) -> int:
    """Parse every column of every row (a bare count would skip parsing); returns the row count."""
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return int(row["__rows"])


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, guessing each column's type from all of its values.

    Types are guessed for all files together, so one value that spans lines makes every file a single task's work.
    """
    return (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", bool(files_with_breaks(spark, path)))
        .option("nullValue", "")
        .option("inferSchema", "true")
        .option("samplingRatio", "1.0")
        .option("preferDate", "true")
        .csv(path)
    )


def inferred_types(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its name and guessed SQL type."""
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, guessed_type string")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header using the round-trip options."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
