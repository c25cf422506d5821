"""Mix sources to target weights: which words of which document come when.

Every source gets a share of the mix by its weight.  A source too small for its
share is repeated, at most ``max_epochs`` times, and what it leaves is shared
among the others.

The mix is a row of slots of equally many words.  Slot k belongs to the source
in whose share of the cumulative weights the k-th van der Corput point falls, so
every stretch of the mix, however short, holds the sources in nearly their final
proportions.  The documents of a source, shuffled by a hash and laid end to end,
are cut into blocks of one slot each, and the r-th slot of a source takes its
r-th block.  A source whose words run out starts again from its first document.
Its last block is cut where the target is reached, to the word.

All of it is DataFrame work.  Documents and slots are numbered inside small hash
ranges, and only the ranges' totals are summed up in order, so a source of any
size is spread over many tasks.

Defined results: null and empty texts have no words and are never taken.  A null
source is a source of its own, after all others.  Repeated rows are taken
independently of each other.  Without any words, every target is 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import scratch_path, work_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: A block has MAX_BLOCK_WORDS words, or fewer where the mix would have less than MIN_SLOTS slots.
MAX_BLOCK_WORDS, MIN_SLOTS = 1024, 100_000
#: Rows that one task orders together, on average.
RANGE_ROWS = 2_000
#: Points of the sequence that one task writes out at a time.
POINTS = 1 << 16


class Mix(NamedTuple):
    #: The kept columns, ``source_key`` and ``row`` (which together name a row), size, source_size and target.
    documents: DataFrame
    #: ``slot`` (the place in the mix), source_key, row, and the words [first_word, last_word) of the document.
    pieces: DataFrame


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """The source as text that is never null, to join and group by."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def with_running_totals(rows: DataFrame, order: Sequence[str], amounts: Mapping[str, Column], n_rows: int) -> DataFrame:
    """Add, for each entry of ``amounts``, its sum over the rows of the same source_key that come before.

    ``order[0]`` must be a long spread evenly over all its values, such as a hash.  Its upper bits split the rows
    into ranges of about RANGE_ROWS rows.
    """
    bits = max(n_rows // RANGE_ROWS, 1).bit_length()
    ranged = rows.withColumn("__range", F.shiftright(order[0], 64 - bits))
    keys = ["source_key", "__range"]
    sums = ranged.groupBy(*keys).agg(*(F.sum(v).alias(f"__{k}") for k, v in amounts.items()))
    earlier = Window.partitionBy("source_key").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, *(F.coalesce(F.sum(f"__{k}").over(earlier), F.lit(0)).alias(f"__{k}") for k in amounts))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.select("*", *(F.coalesce(F.sum(v).over(within), F.lit(0)).alias(k) for k, v in amounts.items()))
    joined = placed.join(offsets, keys)
    return joined.select(*rows.columns, *((F.col(k) + F.col(f"__{k}")).alias(k) for k in amounts))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, the words that the mix takes from each source, to one row (source, source_size) per source.

    Sources get ``weights`` in turn, in the order of their names.  Sources are filled from the one that reaches its
    limit first; the level at which the rest lies within its limits sets the target of all that are not full.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (order % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_epochs
    filled = Window.orderBy(limit / F.col("__weight"), "source")
    before = F.coalesce(F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("__weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / rest
    return (
        sizes.withColumn("__weight", weight)
        .withColumn("__level", level)
        .withColumn("__level", F.max(F.when(F.col("__level") <= limit / F.col("__weight"), F.col("__level"))).over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.col("__level") * F.col("__weight")))
        .drop("__weight", "__level")
    )


def source_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """(source_key, block, slot): where in the mix each block of a source comes.

    ``targets`` has source_key and ``wanted``, the whole words to take.  The first 2^bits van der Corput points are the
    numbers below 2^bits with their bits reversed.  With more points than blocks, every source's share of them holds
    at least its blocks; later slots than those stay unused.
    """
    blocks = targets.select("source_key", F.ceil(F.col("wanted") / block_words).alias("blocks")).where("blocks > 0")
    shares = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = (
        blocks.withColumn("upto", F.sum("blocks").over(shares))
        .withColumn("total", F.sum("blocks").over(Window.partitionBy()))
        .withColumn("bits", F.length(F.bin("total")))
        .selectExpr(
            "source_key", "blocks", "bits",
            "(cast(upto - blocks as decimal(19,0)) * cast(shiftleft(1L, bits) as decimal(19,0))) div total as begin",
            "(cast(upto as decimal(19,0)) * cast(shiftleft(1L, bits) as decimal(19,0))) div total as end",
        )
        .withColumn("part", F.explode(F.expr(f"sequence(begin div {POINTS}, (end - 1) div {POINTS})")))
        .repartition("source_key", "part")
        .withColumn("point", F.explode(F.expr(f"sequence(greatest(begin, part * {POINTS}), least(end, (part + 1) * {POINTS}) - 1)")))
        # The reversed bits at the upper end of a long keep the order of the slots.
        .withColumn("slot", F.conv(F.reverse(F.expr("lpad(bin(point), bits, '0')")), 2, 10).cast("long"))
        .withColumn("spread", F.expr("shiftleft(slot - shiftleft(1L, bits - 1), 64 - bits)"))
    )
    n_points = 2 * (targets.agg(F.sum("wanted")).first()[0] or 0) // block_words
    ranked = with_running_totals(points.select("source_key", "blocks", "slot", "spread"), ["spread"], {"block": F.lit(1)}, n_points)
    return ranked.where("block < blocks").select("source_key", "block", "slot")


def mix(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 42
) -> Mix:
    """Schedule the documents (text, source and the columns to ``keep``) into a mix as long as all of them together."""
    spark = docs.sparkSession
    clash = {c.lower() for c in keep} & {"source_key", "row", "size", "source_size", "target", "ahead", "wanted", "shuffled", "digest"}
    if clash:
        raise ValueError(f"columns to keep have names of results: {sorted(clash)}")
    if any(not w > 0 for w in weights) or not weights:
        raise ValueError("every weight must be positive")
    sized = scratch_path(spark, "sizes")
    digest = F.xxhash64("text")
    docs.select(
        *keep, F.col("source").alias("__source"), _source_key(F.col("source")).alias("source_key"), word_count(F.col("text")).alias("size"),
        digest.alias("digest"), F.xxhash64(F.lit(seed), *keep, digest).alias("shuffled"),
    ).write.parquet(sized)
    rows = spark.read.parquet(sized)
    n_rows, n_words = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    block_words = max(1, min(MAX_BLOCK_WORDS, n_words // MIN_SLOTS))

    work_root(spark)
    sizes = rows.groupBy("source_key", F.col("__source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).drop("source").withColumn("wanted", F.round("target").cast("long")).checkpoint()
    order = ["shuffled", "digest", "size"]
    placed = with_running_totals(rows, order, {"row": F.lit(1), "ahead": F.col("size")}, n_rows)
    documents = placed.join(bounded_broadcast(targets), "source_key")

    # The document's words stand at ``begin`` in the first, second, ... round through the source.
    begins = F.expr("transform(sequence(0L, (wanted - ahead - 1) div source_size), k -> k * source_size + ahead)")
    pieces = (
        documents.where("size > 0 and ahead < wanted")
        .select("source_key", "row", "size", "wanted", F.explode(begins).alias("begin"))
        .withColumn("end", F.least(F.col("begin") + F.col("size"), "wanted"))
        .withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
        .selectExpr(
            "source_key", "row", "block",
            f"greatest(begin, block * {block_words}) - begin as first_word",
            f"least(end, (block + 1) * {block_words}) - begin as last_word",
        )
        .join(source_schedule(targets, block_words), ["source_key", "block"])
        .select("slot", "source_key", "row", "first_word", "last_word")
    )
    return Mix(documents.select(*keep, "source_key", "row", "size", "source_size", "target"), pieces)


def words_taken(mixed: Mix) -> DataFrame:
    """The documents with ``taken``, the words that the mix takes from each, repeats counted."""
    taken = mixed.pieces.groupBy("source_key", "row").agg(F.sum(F.col("last_word") - F.col("first_word")).alias("taken"))
    return mixed.documents.join(taken, ["source_key", "row"], "left").fillna(0, ["taken"])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by their weights takes."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return words_taken(mixed).select("doc_id", "size", "source_size", "target", "taken")
