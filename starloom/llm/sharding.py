"""Assign records to weighted shards by rendezvous hashing of their keys.

Each record draws a number for every shard from its key and the shard's id, and
goes to the shard with the best draw.  The draws do not depend on the other
shards, so adding a shard moves only the records that it wins, and removing one
moves only its own.  A shard of twice the weight gets twice the records.

Slots number the rows of a shard without gaps.  Rows are numbered inside small
hash ranges in parallel, and the range counts, a bounded table, shift them.

Defined results: rows with equal keys share a shard; a null key is a key like
any other.  Columns of the input that have the name of a result are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SHARDS = 24
#: Hash ranges of one shard that are numbered apart.
SLOT_RANGES = 1024


def _draw(keys: Sequence[str], shard: int, weight: float) -> Column:
    """Weight over an exponential draw, and the shard; the largest wins."""
    hashed = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11)
    uniform = (hashed.cast("double") + 0.5) / float(1 << 53)
    return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))


def shard_of(keys: Sequence[str], weights: Mapping[int, float]) -> Column:
    """The shard that wins the record; ``weights`` maps shard ids to positive weights."""
    if not weights or any(not w > 0 or math.isinf(w) for w in weights.values()):
        raise ValueError("every shard needs a positive, finite weight")
    draws = [_draw(keys, k, w) for k, w in sorted(weights.items())]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(sharded: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in the order of key hash and ``order``.

    ``sharded`` has a column ``shard`` that depends on the keys alone.  It is read
    twice, the first time only for its keys.
    """
    ranged = sharded.withColumn("__range", F.pmod(F.xxhash64(*keys), F.lit(SLOT_RANGES)).cast("int"))
    counts = ranged.groupBy("shard", "__range").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy("shard").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # At most SLOT_RANGES rows for each shard, whatever the size of the input.
    offsets = F.broadcast(counts.select("shard", "__range", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")))
    within = F.row_number().over(Window.partitionBy("shard", "__range").orderBy(*keys, *order))
    return ranged.withColumn("__within", within).join(offsets, ["shard", "__range"]).withColumn(
        "slot", F.col("__offset") + F.col("__within") - 1
    ).drop("__range", "__rows", "__offset", "__within")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot and size of every document, and its shard if there were one more."""
    weights = {k: 1.0 for k in range(N_SHARDS)}
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(["doc_id"], weights).cast("int").alias("shard"),
        shard_of(["doc_id"], weights | {N_SHARDS: 1.0}).cast("int").alias("grown_shard"),
    )
    placed = with_slots(docs, ["doc_id"], ["text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
