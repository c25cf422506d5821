"""Draw the documents of a large corpus that look most like a small target set.

Runs of one to three words are hashed into buckets.  A bucket that is more
frequent in the target than in the corpus has a positive gain, and a document
weighs the sum of the gains of its runs.  Random noise on the weights, fixed by
seed and doc_id, turns the highest scores into a draw without replacement in
which heavier documents are likelier, so the draw keeps some of the corpus'
variety.

One overlapped regex scan finds all runs of a text.  Their buckets are stored,
two bytes each, because the gains are known only when the whole corpus is
counted.  The ranks come from a range-partitioned order and the row counts of
its ranges, so no task orders more than one range.

Defined results: a null text and a text without words have no runs and weigh 0.
Documents below ``min_words`` are scored but never drawn.  A null doc_id takes
part under the empty id.  Repeated rows share a score and have ranks of their
own.  An empty corpus gives no rows, an empty target gives weights all the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from ..session import scratch_path
from .texts import map_texts

BUCKETS = 10_000
MIN_WORDS = 20
DRAW_PERCENT = 5
SEED = "42"

#: ASCII letters to lower case, every other ASCII character but digits to a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
#: A word and the two after it; overlapped matches start at every word.
_RUN = regex.compile(rb" ([^ ]+)( [^ ]+)( [^ ]+)(?= )")
#: Lets the last two words start a match; runs that reach into it are left out.
_CLOSE = b" . . "


def run_buckets(text: bytes | None) -> np.ndarray:
    """The buckets of all runs of one, two and three words: first those of one word, in order, then the longer ones."""
    words = (text or b"").translate(_WORD_BYTES).split()
    if not words:
        return np.zeros(0, np.uint16)
    one, two, three = zip(*[m.groups() for m in _RUN.finditer(b" " + b" ".join(words) + _CLOSE, overlapped=True)])
    # A checksum goes on from that of the shorter run.
    first = list(map(crc32, one))
    second = list(map(crc32, two[:-1], first))
    third = list(map(crc32, three[:-2], second))
    return (np.array(first + second + third, np.uint32) % BUCKETS).astype(np.uint16)


def with_buckets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, n_words and ``buckets`` (two bytes for each run) of every text."""

    def work(texts: list[bytes | None]) -> dict[str, object]:
        found = [run_buckets(t) for t in texts]
        # n words have 3n - 3 runs, or one and three where there are fewer than three words.
        words = [{0: 0, 1: 1}.get(len(b), len(b) // 3 + 1) for b in found]
        return {"n_words": np.array(words, np.int64), "buckets": [b.tobytes() for b in found]}

    return map_texts(docs, work, [StructField("n_words", LongType()), StructField("buckets", BinaryType())], keep=keep)


def bucket_counts(bucketed: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket; counted in the tasks and summed by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(np.frombuffer(text.as_buffer(), np.uint16), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "runs"])

    parts = bucketed.select("buckets").mapInArrow(run, "bucket long, runs long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[row.bucket] = row.runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    of_corpus, of_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * of_corpus / ((s + 1.0) * of_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def with_weights(bucketed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by n_features, the number of runs, and ``weight``, the sum of their gains."""
    keep = [c for c in bucketed.columns if c != "buckets"]
    schema = bucketed.select(*keep).schema.add("n_features", "long").add("weight", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b.as_buffer(), np.uint16) for b in batch.column("buckets")]
            new = [pa.array([len(b) for b in found], pa.int64()), pa.array([int(gains[b].sum()) for b in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new], names=schema.names)

    return bucketed.mapInArrow(run, schema)


def noise(doc_id: Column, seed: str = SEED) -> Column:
    """Thousandths of a Gumbel draw that depends on seed and doc_id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank``: 1 for the highest score, to ``percent`` of the eligible rows; null for all others.

    Ties go to the smaller doc_id.  The order is stored with its ranges, so later steps see the same ranges.
    """
    spark = scored.sparkSession
    order = [F.desc("__eligible"), F.desc("score"), F.asc("doc_id")]
    path = scratch_path(spark, "order")
    scored.withColumn("__eligible", eligible).repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    ordered = spark.read.parquet(path)
    ranges = {r["__range"]: r for r in ordered.groupBy("__range").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("__eligible").cast("long")).alias("eligible")).collect()}
    before, offsets = 0, []
    for k in sorted(ranges):
        offsets.append((k, before))
        before += ranges[k].rows
    drawn = percent * sum(r.eligible for r in ranges.values()) // 100
    # One row for each range, as many as there are shuffle partitions.
    starts = F.broadcast(spark.createDataFrame(offsets, "__range int, __before long"))
    place = F.col("__before") + F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    ranked = ordered.join(starts, "__range").withColumn("rank", place)
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("__range", "__before", "__eligible")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = DRAW_PERCENT, min_words: int = MIN_WORDS, seed: str = SEED
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document; join on doc_id to fetch the drawn texts.

    ``docs`` has columns doc_id and text, ``target`` a column text.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "runs")
    with_buckets(docs, ["doc_id"]).write.parquet(path)
    bucketed = spark.read.parquet(path)
    gains = bucket_gains(bucket_counts(bucketed), bucket_counts(with_buckets(target, [])))
    scored = with_weights(bucketed, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    return draw(scored, F.col("n_words") >= min_words, percent)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark's texts."""
    drawn = resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
