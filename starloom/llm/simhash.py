"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
within the radius are linked, and linked documents form groups, transitively.

Comparison is exact.  Fingerprints that differ in at most ``radius`` bits agree
on at least two of ``radius + 2`` bit ranges, so only fingerprints that share two
ranges meet.  Each such group is compared in square tiles with numpy exclusive-or
and bit counts.  Its rows are ordered by the number of set bits, and tile pairs
whose counts differ by more than the radius are skipped.  A large group is split
into parts that meet pairwise in different tasks.  Equal fingerprints are one
row throughout, so a text copied a million times costs no more than one.

Defined results: null and empty texts and texts without words have fingerprint
zero and are linked like any other.  Each row is grouped by its own text, also where
rows share a doc_id.  A document without doc_id never names a group.
``drop_near_duplicates`` keeps exactly one row of each group, one with a doc_id if
there is any.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ..operators.components import linked_components
from ..session import scratch_path
from .texts import LOWER, map_texts

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE = 512
#: Fingerprints with two common bit ranges that meet in one task; more are split into parts of this size.
PART_ROWS = 8192


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the hashes of the text's word shingles, repeats included."""
    words = (text or b"").translate(LOWER.tobytes()).split()
    if not words:
        return 0
    line = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[: n - 1] + 1])
    ends = ends[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 65536):
        bits = np.unpackbits(hashes[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    """The documents with their fingerprint as a signed long."""

    def work(texts: list[bytes | None]) -> dict[str, object]:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return {"fingerprint": found.view(np.int64)}

    return map_texts(docs, work, [StructField("fingerprint", LongType())], keep)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of each pair; a class is named by its smallest index."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (further := labels[labels]).tobytes() != labels.tobytes():
            labels = further
    return labels


def tile_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint that is linked to others here: itself and one member that stands for its class."""
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    rows, counts = prints[order], counts[order].astype(np.int64)
    labels = np.arange(len(rows))
    for i in range(0, len(rows), TILE):
        left = rows[i : i + TILE]
        for j in range(i, len(rows), TILE):
            if counts[j] - counts[min(i + TILE, len(rows)) - 1] > radius:
                break
            near = np.bitwise_count(left[:, None] ^ rows[None, j : j + TILE]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            fresh = (a < b) & (labels[a] != labels[b])
            labels = _merge(labels, a[fresh], b[fresh])
    linked = np.flatnonzero(labels != np.arange(len(rows)))
    return rows[linked], rows[labels[linked]]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has a long column ``fingerprint`` without repeats.  Inside one
    comparison the edges are a spanning forest, not all pairs.
    """
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges[:-1], edges[1:])]
    ranges = [
        F.struct(F.lit(k).alias("range"), F.col("fingerprint").bitwiseAND(F.lit(np.uint64(a | b).astype(np.int64).item())).alias("bits"))
        for k, (a, b) in enumerate(combinations(masks, 2))
    ]
    met = prints.select("fingerprint", F.explode(F.array(*ranges)).alias("at")).select("fingerprint", "at.*")
    parts = met.groupBy("range", "bits").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts")).where("parts > 1")
    split = met.join(parts, ["range", "bits"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = split.withColumn("part", part).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).select(
        F.xxhash64("range", "bits", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "fingerprint"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cell: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            bounds = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]])
            pairs = [tile_links(found[i:j].view(np.uint64), radius) for i, j in zip(bounds[:-1], bounds[1:]) if j - i > 1]
            ends = [np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.uint64)]).view(np.int64) for k in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])

        cell = found = np.zeros(0, np.int64)
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            found = np.concatenate([found, batch.column(1).to_numpy()])
            if len(cell):  # the last cell may go on in the next batch
                done = int(np.searchsorted(cell, cell[-1]))
                yield links(cell[:done], found[:done])
                cell, found = cell[done:], found[done:]
        yield links(cell, found)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``keep``, fingerprint (long), component_id and group for every document.

    component_id is the smallest doc_id reachable over links.  ``group`` is the same for all members of a group,
    also where none has a doc_id.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, shingle_words, keep=list(keep)).write.parquet(path)
    found = spark.read.parquet(path)
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = linked_components(near_links(first.select("fingerprint"), radius), "a", "b").withColumnRenamed("node", "fingerprint")
    named = labels.join(first, "fingerprint").groupBy("label").agg(F.min("first_id").alias("group_id"))
    linked = labels.join(named, "label").select("fingerprint", "group_id", "label")
    whole = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"), F.coalesce("label", "fingerprint").alias("group")
    )
    return found.join(whole, "fingerprint").select(*keep, "fingerprint", "component_id", "group")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hex digits and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group, with its columns unchanged."""
    # Two hashes name a row by doc_id and text; hashes pass over nulls, so the mark tells where one stands.
    mark = F.col("doc_id").isNull()
    named = docs.withColumn("__a", F.xxhash64(mark, "doc_id", "text")).withColumn("__b", F.xxhash64("text", "doc_id", mark))
    groups = near_duplicate_groups(named.select("doc_id", "text", "__a", "__b"), keep=("doc_id", "__a", "__b"))
    best = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__a", "__b")).alias("best"))
    chosen = best.select("best.__a", "best.__b").hint("shuffle_hash")
    return named.join(chosen, ["__a", "__b"], "left_semi").dropDuplicates(["__a", "__b"]).select(*docs.columns)
