"""Remove passages that already stand in an earlier document, byte by byte.

A byte goes when it lies in a string of ``MIN_BYTES`` bytes that also starts in a
document with a smaller doc_id.  Strings are judged on the input, so the result
does not depend on the order of removal.

Suffix arrays are built shard by shard, and only over text that can match.  Each
string of the minimum length has an anchor, its 20-byte piece with the smallest
hash, so equal strings have equal anchors.  Consecutive strings with one anchor
make a snippet.  Snippets whose anchor stands in one document only are done.  The
others are sent to the shard that their anchor names, where all equal strings meet.  In a
shard, equal snippets are merged first.  The rest is sorted by Larsson-Sadakane
refinement, Kasai's common prefixes mark the stretches of the suffix array that
share a string, and the smallest doc_id of a stretch decides.

A passage may stand in very many documents.  What a block of about a megabyte of
documents can settle by itself is settled there, and only its first copy is sent
on, so a shard gets one copy of a passage from each block.

An anchor may also stand in ever different surroundings, as the start of a web
address does.  A shard too large to be held is judged piece by piece.  Strings that
no earlier document of their piece has are then compared across pieces, each sent
by its own bytes.

Defined results: null and short texts lose nothing.  Documents without a doc_id
are left alone and remove nothing.  Rows that repeat a doc_id are compared with
earlier documents, each by its own text, but not with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .texts import SpanHashes, blocks, flatten, text_bytes

MIN_BYTES = 50
ANCHOR_BYTES = 20
#: Bits of an anchor's hash that tell anchors apart, and that name the shard of a snippet.
ANCHOR_BITS, SHARD_BITS = 48, 20
#: Bytes of snippets that are judged together; larger shards are judged in pieces.
HELD_BYTES = 8 << 20


def snippets(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last start of every run of strings that share an anchor."""
    n, width = len(flat) - MIN_BYTES, MIN_BYTES - ANCHOR_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n + width - 1)
    grams = SpanHashes(flat).of(at, at + ANCHOR_BYTES)
    least, span = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchor = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, bool)
    for a, b in zip(starts[:-1].tolist(), (starts[1:] - 1 - MIN_BYTES).tolist()):
        if b >= a:
            inside[a : b + 1] = True
    inside = inside[:n]
    text = np.concatenate([[False], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])])
    first = np.concatenate([[0], np.flatnonzero(text)])
    last = np.append(first[1:] - 1, n - 1)
    own = inside[first]
    return grams[anchor[first[own]]] >> np.uint64(64 - ANCHOR_BITS), first[own], last[own]


def suffix_array(flat: np.ndarray) -> np.ndarray:
    """The start of every suffix, in the order of the suffixes.

    Larsson-Sadakane refinement: after ranks for h bytes, only groups of equal rank
    are sorted again, by the ranks h bytes further on, which doubles h.
    """
    n = len(flat)
    padded = np.concatenate([flat, np.zeros(8, np.uint8)])
    word = np.zeros(n, np.uint64)
    for k in range(8):
        word = word << np.uint64(8) | padded[k : k + n]
    order = np.argsort(word)
    new = np.concatenate([[True], word[order][1:] != word[order][:-1]])
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    h = 8
    while len(tied := np.flatnonzero(~(new & np.append(new[1:], True)))):
        position = order[tied]
        group, further = rank[position], rank[np.minimum(position + h, n)]
        again = np.argsort(group * (n + 1) + further)
        position, group, further = position[again], group[again], further[again]
        order[tied] = position
        split = np.concatenate([[True], (group[1:] != group[:-1]) | (further[1:] != further[:-1])])
        new[tied] = split
        rank[position] = np.maximum.accumulate(np.where(split, tied, 0))
        h *= 2
    return order


def common_prefixes(flat: np.ndarray, starts: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Common prefix of each suffix and the one before it in ``order``, up to ``depth`` bytes.

    Kasai's rule, for all texts side by side: the prefix of the next position of a
    text is at most one byte shorter, so comparison goes on where it stopped.
    """
    before = np.empty(len(flat), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    padded = np.concatenate([flat, np.zeros(depth + 1, np.uint8)])
    found = np.zeros(len(flat), np.uint8)
    at, end = starts[:-1].copy(), starts[1:]
    held = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        held[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (held < depth))
        while len(going):
            same = padded[at[going] + held[going]] == padded[other[going] + held[going]]
            going = going[same]
            held[going] += 1
            going = going[held[going] < depth]
        found[at] = held
        held, at = np.maximum(held - 1, 0), at + 1
        on = at < end
        held, at, end = held[on], at[on], end[on]
    return found[order]


def first_owners(texts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every start of a string of MIN_BYTES in the texts: the smallest owner of an equal string; and the texts' bounds."""
    flat, starts = flatten(texts)
    order = suffix_array(flat)
    shared = common_prefixes(flat, starts, order, MIN_BYTES) >= MIN_BYTES
    owner = np.repeat(owners, np.diff(starts))
    # Strings that run into the next text have no owner.
    left = np.repeat(starts[1:] - 1, np.diff(starts)) - np.arange(len(flat))
    owner = np.where(left >= MIN_BYTES, owner, np.iinfo(np.int64).max)
    groups = np.flatnonzero(~shared)
    smallest = np.minimum.reduceat(owner[order], groups)
    out = np.empty(len(flat), np.int64)
    out[order] = np.repeat(smallest, np.diff(np.append(groups, len(flat))))
    return out, starts


def _groups(anchor: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each anchor of a sorted array starts, and which rows have an anchor of more than one document."""
    if not len(anchor):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    groups = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    many = np.minimum.reduceat(doc, groups) < np.maximum.reduceat(doc, groups)
    return groups, np.repeat(many, np.diff(np.append(groups, len(anchor))))


def _anchored(docs: DataFrame) -> DataFrame:
    """(anchor, doc_id, place) for each snippet; place holds where it starts, its number of strings and its state.

    State 0: the anchor stands in one document of the block.  State 1: in several, and this is the first.  State 2:
    a later one, which need not meet the others to know that its anchor is repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                flat, starts = flatten(text_bytes(part.column(1)))
                anchor, first, last = snippets(flat, starts)
                text = np.searchsorted(starts, first, "right") - 1
                ids = part.column(0).to_numpy(zero_copy_only=False)[text]
                place = ((first - starts[text]) * 64 + last - first + 1) * 4
                order = np.argsort(anchor, kind="stable")
                groups, repeated = _groups(anchor[order], ids[order])
                state = np.where(repeated, 2, 0)
                state[groups] //= 2
                place[order] += state
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(ids, pa.int64()), pa.array(place)],
                    names=["anchor", "doc_id", "place"],
                )

    return docs.mapInArrow(run, "anchor long, doc_id long, place long")


def _repeated(anchored: DataFrame) -> DataFrame:
    """The rows whose anchor stands in more than one document, with place as start * 64 + number of strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy() for c in b.columns] for b in batches]
        if held:
            anchor, doc, place = (np.concatenate([h[k] for h in held]) for k in range(3))
            order = np.argsort(anchor)
            anchor, doc, place = anchor[order], doc[order], place[order]
            groups, keep = _groups(anchor, doc)
            known = np.bitwise_or.reduceat(place & 3, groups) > 0
            keep |= np.repeat(known, np.diff(np.append(groups, len(anchor))))
            columns = [c[keep] for c in (anchor, doc, place // 4)]
            for k in range(0, len(columns[0]), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c[k : k + (1 << 16)]) for c in columns], names=["anchor", "doc_id", "place"])

    spread = F.when(F.col("place") % 4 == 2, F.xxhash64("anchor", "doc_id", "place")).otherwise(F.col("anchor"))
    return anchored.repartition(spread).mapInArrow(run, anchored.schema)


def _cut_snippets(rows: DataFrame) -> DataFrame:
    """(shard, doc_id, digest, place, snippet) for each marked place; no snippet if an earlier document of the block has it.

    A doc_id with several texts has the marks of all of them.  Marks beyond a text's end are left out; others only
    add comparisons.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                marked = part.filter(part.column(2).is_valid())
                if not marked.num_rows:
                    continue
                texts = text_bytes(marked.column(1))
                flat, starts = flatten(texts)
                anchor, first_at, _ = snippets(flat, starts)
                keys, ids, digests, places, cut = [], [], [], [], []
                for begin, doc, text, marks, digest in zip(starts.tolist(), marked.column(0).to_pylist(), texts, marked.column(2), marked.column(3).to_pylist()):
                    place = marks.values.to_numpy()
                    place = place[place // 64 + place % 64 + MIN_BYTES - 1 <= len(text)]
                    at, n = place // 64, (place % 64).tolist()
                    cut += [text[a : a + c + MIN_BYTES - 1] for a, c in zip(at.tolist(), n)]
                    # The place may lie inside a stretch if it is another text's.
                    shard = anchor[np.searchsorted(first_at, begin + at, "right") - 1] >> np.uint64(ANCHOR_BITS - SHARD_BITS)
                    keys.append(shard.astype(np.int32))
                    ids.append(np.full(len(at), doc))
                    digests.append(np.full(len(at), digest))
                    places.append(place)
                keys, ids, digests, places = map(np.concatenate, (keys, ids, digests, places))
                first: dict[bytes, int] = {}
                for k in np.argsort(-ids, kind="stable").tolist():
                    first[cut[k]] = ids[k]
                cut = [c if first[c] == i else None for c, i in zip(cut, ids.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (keys, ids, digests, places)), pa.array(cut, pa.binary())],
                    names=["shard", "doc_id", "digest", "place", "snippet"],
                )

    return rows.mapInArrow(run, "shard int, doc_id long, digest long, place long, snippet binary")


def _compare(doc: np.ndarray, digest: np.ndarray, at: np.ndarray, text: list[bytes], in_pieces: bool) -> Iterator[pa.RecordBatch]:
    """The stretches that an earlier document holds; in pieces also every other string, with its bytes."""
    place: dict[bytes, int] = {}
    which = np.fromiter((place.setdefault(t, len(place)) for t in text), np.int64, len(text))
    least = np.full(len(place), np.iinfo(np.int64).max)
    np.minimum.at(least, which, doc)
    owner, starts = first_owners(list(place), least)
    begin, length = starts[which], np.diff(starts)[which] - MIN_BYTES
    row = np.repeat(np.arange(len(text)), length)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    gone = owner[begin[row] + offset] < doc[row]
    if in_pieces:
        strings = np.lib.stride_tricks.sliding_window_view(flatten(list(place))[0], MIN_BYTES)
        left = np.flatnonzero(~gone)
        for k in range(0, len(left), 1 << 16):
            own, shift = row[left[k : k + (1 << 16)]], offset[left[k : k + (1 << 16)]]
            data = pa.py_buffer(strings[begin[own] + shift].tobytes())
            yield _found(doc[own], digest[own], at[own] + shift, at[own] + shift + MIN_BYTES, pa.Array.from_buffers(pa.binary(MIN_BYTES), len(own), [None, data]).cast(pa.binary()))
    row, start = row[gone], at[row[gone]] + offset[gone]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)]) if len(row) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:] - 1, len(row) - 1) if len(first) else first
    yield _found(doc[row[first]], digest[row[first]], start[first], start[last] + MIN_BYTES)


def _found(doc: np.ndarray, digest: np.ndarray, start: np.ndarray, end: np.ndarray, string: pa.Array | None = None) -> pa.RecordBatch:
    string = pa.nulls(len(doc), pa.binary()) if string is None else string
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in (doc, digest, start, end)), string], names=["doc_id", "digest", "from", "to", "string"])


def judge_shards(batches: Iterator[pa.RecordBatch], held_bytes: int = HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """(doc_id, digest, from, to, string) from snippets sorted by shard: stretches to remove, and strings still to compare.

    Whole shards are judged together, some megabytes of snippets at a time.  Only a shard above
    ``held_bytes`` is judged in pieces and leaves strings to compare.
    """

    def judge(table: pa.Table, in_pieces: bool) -> Iterator[pa.RecordBatch]:
        doc, digest, place = (table.column(k).to_numpy() for k in (1, 2, 3))
        text = table.column(4).to_pylist()
        settled = np.fromiter((t is None for t in text), bool, len(text))
        start = place // 64
        yield _found(doc[settled], digest[settled], start[settled], start[settled] + place[settled] % 64 - 1 + MIN_BYTES)
        if not settled.all():
            yield from _compare(doc[~settled], digest[~settled], start[~settled], [t for t in text if t is not None], in_pieces)

    def part(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rest = int(np.searchsorted(table.column(0).to_numpy(), divided, "right")) if divided is not None else 0
        if rest:
            yield from judge(table.slice(0, rest), True)
        if rest < table.num_rows:
            yield from judge(table.slice(rest), False)

    held: list[pa.RecordBatch] = []
    divided = None
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > held_bytes:
            table = pa.Table.from_batches(held).combine_chunks()
            shard = table.column(0).to_numpy()
            done = int(np.searchsorted(shard, shard[-1]))
            if not done:
                divided, done = shard[-1], len(shard)
            yield from part(table.slice(0, done))
            held = table.slice(done).to_batches()
    if held:
        yield from part(pa.Table.from_batches(held))


def _spans(cut: DataFrame, held_bytes: int) -> DataFrame:
    """(doc_id, digest, from, to): stretches of bytes that an earlier document holds, found shard by shard."""
    spark = cut.sparkSession
    spread = F.when(F.col("snippet").isNull(), F.xxhash64("doc_id", "place")).otherwise(F.col("shard"))
    path = scratch_path(spark, "spans")
    cut.repartition(spread).sortWithinPartitions("shard").mapInArrow(
        lambda batches: judge_shards(batches, held_bytes), "doc_id long, digest long, `from` long, `to` long, string binary"
    ).write.parquet(path)
    found = spark.read.parquet(path)
    left = found.where("string is not null")
    first = left.groupBy("string").agg(F.min("doc_id").alias("first"))
    later = left.join(first, "string").where("doc_id > first")
    return found.where("string is null").drop("string").unionByName(later.select("doc_id", "digest", "from", "to"))


def repeated_spans(docs: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """(doc_id, found): the sorted, possibly overlapping byte stretches to remove, each with the digest of its text."""
    spark = docs.sparkSession
    path = scratch_path(spark, "marks")
    _write_marks(docs, path)
    return _spans(_cut_snippets(_beside_texts(docs, spark.read.parquet(path))), held_bytes).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("from", "to", "digest"))).alias("found")
    )


def _write_marks(docs: DataFrame, path: str) -> None:
    """Store the places of repeated anchors, so the far larger shuffle of all anchors can be released."""
    found = _repeated(_anchored(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")))
    found.groupBy("doc_id").agg(F.collect_list("place").alias("found")).write.parquet(path)


def _beside_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every document with what was found in it, or null.

    Both joins of this module have the same left side, so Spark shuffles the texts once.
    """
    found = found.withColumnRenamed("doc_id", "__id").hint("shuffle_hash")
    return docs.select("doc_id", "text").join(found, F.col("doc_id") == F.col("__id"), "left").select("doc_id", "text", "found", F.xxhash64("text").alias("digest"))


def remove_repeated(docs: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """doc_id, ``kept`` (the bytes that stay), n_bytes, n_removed and n_spans of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = _beside_texts(docs, repeated_spans(docs, held_bytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                out = []
                for text, cuts, digest in zip(text_bytes(part.column(1)), part.column(2).to_pylist(), part.column(3).to_pylist()):
                    text, kept, at, n = text or b"", [], 0, 0
                    for cut in cuts or []:
                        if cut["digest"] != digest:
                            continue
                        if cut["from"] > at or not n:
                            kept.append(text[at : cut["from"]])
                            n += 1
                        at = max(at, cut["to"])
                    kept.append(text[at:])
                    out.append((whole := b"".join(kept), len(text), len(text) - len(whole), n))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return rows.mapInArrow(run, f"doc_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what it keeps."""
    kept = remove_repeated(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
