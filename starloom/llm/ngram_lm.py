"""Score texts with an n-gram language model kept in compact tries, one for each shard of contexts.

The model predicts each byte of a text from the five before it, with words
lower-cased and set apart by one space and the end of the text as a last symbol.
So unknown words need no special case: they are spelt out.  Spark counts all
six-byte strings of the training texts, and every one of them stays in the model,
however rare.  Shorter contexts fill in by interpolated absolute discounting.

The last three bytes of a context name its shard.  So a shard holds all counts of
its contexts of three bytes and more; counts of strings of up to three bytes, a
table bounded by the alphabet, travel to every shard.  A Spark task builds the trie
of a shard, maps it into memory and answers for the strings that the texts need.
Texts ask by the chunk, each different string once, so a frequent context costs a
shard no more questions than it has different strings.

A level of the trie stores each node's symbol, log probability and weight as a
context.  Children of one parent lie together; where they start is a monotone
sequence in Elias-Fano form, one bit a node and one a parent.  A query goes from
context to context: it selects a parent's children and searches the symbol's
successor among them.

Beside the model's score there is a plain baseline from word counts, to show what
the model adds.  Counts of frequent words, a bounded table, travel with the
texts' tasks; rarer words are joined to the full counts.

Defined results: a null or empty text is only its end.  Repeated rows are scored
alike, and all count in training.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
import mmap
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .texts import LOWER, SpanHashes, blocks, per_text, runs, text_bytes

ORDER = 6
DISCOUNT = 0.75
#: Strings of up to so many bytes are counted in one table for all shards.
SHORT = 3
#: There are at least so many shards, and one more for each so many different strings.
LEAST_SHARDS, SHARD_STRINGS = 256, 100_000
#: Words below this share of all training counts are left out of the table of frequent words.
MIN_WORD_SHARE = 5e-7
WORD, STRING = 0, 1
#: Counted keys that a task holds before it passes them on.
HELD_KEYS = 3_000_000
#: Bytes of text that ask for their strings together.
CHUNK_BYTES = 32 << 20
_CACHE_BITS = 21


def _lines(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Normalised texts in one array, each after ORDER - 1 line breaks and closed by one; and where each starts."""
    head, lower = b"\n" * (ORDER - 1), LOWER.tobytes()
    lines = [head + b" ".join((t or b"").translate(lower).split()) + b"\n" for t in texts]
    return np.frombuffer(b"".join(lines), np.uint8), np.cumsum([0, *map(len, lines)])


def _strings(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER bytes up to each byte of each text as one number, and where each text's numbers start."""
    code = np.zeros(len(flat), np.uint64)
    for k in range(ORDER):
        code[k:] |= flat[: len(flat) - k].astype(np.uint64) << np.uint64(8 * k)
    scored = np.ones(len(flat), bool)
    for k in range(ORDER - 1):
        scored[starts[:-1] + k] = False
    return code[scored], starts - (ORDER - 1) * np.arange(len(starts))


def _words(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begin, end = runs((flat == 32) | (flat == 10))
    return SpanHashes(flat).of(begin, end), np.searchsorted(begin, starts)


def _totals(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    total = np.diff(np.append(at, len(keys))) if counts is None else np.add.reduceat(counts, at) if len(at) else counts
    return keys[at], total


def count_corpus(docs: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word and each string of ORDER bytes occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {WORD: [], STRING: []}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            return _totals(*(np.concatenate([h[k] for h in held[kind]]) for k in (0, 1)))

        def passed(kind: int) -> Iterator[pa.RecordBatch]:
            keys, counts = merged(kind)
            held[kind] = []
            for k in range(0, len(keys), 1 << 18):
                own = keys[k : k + (1 << 18)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), kind, np.int32)), pa.array(own), pa.array(counts[k : k + (1 << 18)])], names=["kind", "key", "n"]
                )

        for batch in batches:
            for part in blocks(batch, "text", 4 << 20):
                flat, starts = _lines(text_bytes(part.column(0)))
                for kind, keys in ((WORD, _words(flat, starts)[0]), (STRING, _strings(flat, starts)[0])):
                    held[kind].append(_totals(keys))
                    if sum(len(h[0]) for h in held[kind]) > HELD_KEYS:
                        held[kind] = [merged(kind)]
                        if len(held[kind][0][0]) > HELD_KEYS // 2:
                            yield from passed(kind)
        for kind in held:
            if held[kind]:
                yield from passed(kind)

    return docs.select("text").mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _shard(key, shards: int):
    """The shard of a string, from the SHORT bytes before its last; for arrays and columns alike."""
    if isinstance(key, Column):
        context = F.shiftright(key, 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
        return (F.shiftright(context * F.lit(0x9E3779B1), 16) % shards).cast("int")
    context = key.astype(np.int64) >> 8 & (1 << 8 * SHORT) - 1
    return ((context * 0x9E3779B1 >> 16) % shards).astype(np.int32)


def string_levels(short: tuple[np.ndarray, np.ndarray], codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Strings of 1 to ORDER bytes with their counts, from all strings of SHORT bytes and a shard's strings of ORDER bytes."""
    sources = [short if k <= SHORT else (codes, counts) for k in range(1, ORDER + 1)]
    return [_totals(c & np.uint64((1 << 8 * k) - 1), n) for k, (c, n) in enumerate(sources, 1)]


def build_trie(levels: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
    """Arrays of the trie from the strings of 1 to ORDER bytes, each level as sorted codes and counts."""
    codes, counts = [c for c, _ in levels], [n.astype(np.float64) for _, n in levels]
    every = np.arange(256, dtype=np.uint64)
    first = np.zeros(256)
    first[codes[0].astype(np.int64)] = counts[0]
    codes[0], counts[0] = every, first
    for k in range(ORDER - 1, 1, -1):  # contexts counted in other shards, or made of line breaks before a text
        missing = np.setdiff1d(codes[k] >> np.uint64(8), codes[k - 1])
        codes[k - 1] = np.concatenate([codes[k - 1], missing])
        order = np.argsort(codes[k - 1])
        codes[k - 1], counts[k - 1] = codes[k - 1][order], np.concatenate([counts[k - 1], np.zeros(len(missing))])[order]
    p = (first + 1) / (first.sum() + 256)
    arrays: dict[str, np.ndarray] = {}
    chances, weights = [p], []
    for k in range(1, ORDER):
        parent = np.searchsorted(codes[k - 1], codes[k] >> np.uint64(8))
        size = len(codes[k - 1])
        own = np.maximum(counts[k] - DISCOUNT, 0)
        total = np.maximum(np.bincount(parent, counts[k], size), 1e-9)
        back = np.clip(1 - np.bincount(parent, own, size) / total, 1e-6, 1)
        shorter = np.searchsorted(codes[k - 1], codes[k] & np.uint64((1 << 8 * k) - 1))
        shorter = np.minimum(shorter, size - 1)
        p = own / total[parent] + back[parent] * chances[-1][shorter]
        chances.append(p)
        weights.append(back)
        # Elias-Fano pointers: a one for each parent, then a zero for each of its children.
        bits = np.zeros(size + 1 + len(parent), np.uint8)
        bits[np.arange(size + 1) + np.searchsorted(parent, np.arange(size + 1))] = 1
        words = np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view(np.uint64)
        arrays[f"bits{k}"] = words
        arrays[f"ones{k}"] = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]).astype(np.uint32)
        arrays[f"symbol{k}"] = (codes[k] & np.uint64(255)).astype(np.uint8)
    for k in range(ORDER):
        arrays[f"chance{k}"] = np.log10(chances[k]).astype(np.float32)
        if k < ORDER - 1:
            arrays[f"back{k}"] = np.log10(weights[k]).astype(np.float32)
    return arrays


class MappedModel:
    """The arrays of a trie as one byte string, mapped into memory by the worker that uses it."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.where, parts, at = {}, [], 0
        for name, a in arrays.items():
            self.where[name] = (at, a.dtype.str, len(a))
            parts.append(a.tobytes() + bytes(-a.nbytes % 8))
            at += len(parts[-1])
        self.data = b"".join(parts) or bytes(8)

    def open(self) -> MappedModel:
        """Map the arrays; the file has no name any more, so nothing is left behind."""
        if self.data is not None:
            with tempfile.TemporaryFile() as f:
                f.write(self.data)
                f.flush()
                self.mapped = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
            self.data = None
            self.a = {k: np.frombuffer(self.mapped, t, n, at) for k, (at, t, n) in self.where.items()}
        return self

    def _start(self, k: int, parent: np.ndarray) -> np.ndarray:
        """First child of each parent in level k: the place of its one, less the ones before it."""
        ones = self.a[f"ones{k}"]
        word = np.searchsorted(ones, parent, "right") - 1
        left, rest = (parent - ones[word]).astype(np.int64), self.a[f"bits{k}"][word]
        at = np.zeros(len(parent), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = here <= left
            left -= np.where(skip, here, 0)
            at += np.where(skip, width, 0)
            rest = np.where(skip, rest >> np.uint64(width), rest)
        return word * 64 + at - parent

    def _child(self, k: int, parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The child with this symbol, or -1: the successor of the symbol among the parent's children."""
        found = np.full(len(parent), -1)
        inside = np.flatnonzero(parent >= 0)
        symbols = self.a[f"symbol{k}"]
        if not len(inside) or not len(symbols):
            return found
        low, end = self._start(k, parent[inside]), self._start(k, parent[inside] + 1)
        high, want = end.copy(), symbol[inside]
        for _ in range(9):
            middle = (low + high) // 2
            less = (low < high) & (symbols[np.minimum(middle, len(symbols) - 1)] < want)
            low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
        hit = (low < end) & (symbols[np.minimum(low, len(symbols) - 1)] == want)
        found[inside[hit]] = low[hit]
        return found

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each string after the others."""
        out, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
        for n in range(ORDER, 0, -1):
            at = np.flatnonzero(open_)
            node = (codes[at] >> np.uint64(8 * (n - 1)) & np.uint64(255)).astype(np.int64)
            context = node
            for k in range(1, n):
                context = node
                node = self._child(k, node, (codes[at] >> np.uint64(8 * (n - 1 - k)) & np.uint64(255)).astype(np.uint8))
            hit = node >= 0
            out[at[hit]] += self.a[f"chance{n - 1}"][node[hit]]
            open_[at[hit]] = False
            if n > 1:
                known = ~hit & (context >= 0)
                out[at[known]] += self.a[f"back{n - 2}"][context[known]]
        return out


class KnownScores:
    """Scores of different strings, found again through a table of the latest ones."""

    def __init__(self, codes: np.ndarray, scores: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.scores = codes[order], scores[order]
        self.seen = np.full(1 << _CACHE_BITS, 2**64 - 1, np.uint64)
        self.score = np.zeros(1 << _CACHE_BITS, np.float32)

    def of(self, codes: np.ndarray) -> np.ndarray:
        slot = (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        out = self.score[slot]
        missed = np.flatnonzero(self.seen[slot] != codes)
        if len(missed):
            out[missed] = self.scores[np.searchsorted(self.codes, codes[missed])]
            self.seen[slot[missed]] = codes[missed]
            self.score[slot[missed]] = out[missed]
        return out


def _answers(counts: DataFrame, asked: DataFrame, shards: int) -> DataFrame:
    """(chunk, strings, scores): log10 probabilities of the last byte of each string that a chunk asks for."""
    strings = counts.where(F.col("kind") == STRING)
    rows = strings.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * SHORT) - 1)).alias("key")).agg(F.sum("n").alias("n")).toPandas()
    short = counts.sparkSession.sparkContext.broadcast((rows["key"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by shard, and in a shard the counts come before the questions.
        current, held, model = None, [], None
        for batch in batches:
            shard = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if shard[a] != current:
                    current, held, model = shard[a], [], None
                part = batch.slice(a, b - a)
                n_counts = part.column(1).null_count
                if n_counts:
                    held.append([part.column(k).slice(0, n_counts).to_numpy(zero_copy_only=False).astype(np.int64) for k in (2, 3)])
                if n_counts == part.num_rows:
                    continue
                if model is None:
                    codes, n = (np.concatenate([np.zeros(0, np.int64), *(h[k] for h in held)]) for k in (0, 1))
                    model, held = MappedModel(build_trie(string_levels(short.value, codes.view(np.uint64), n))).open(), []
                part = part.slice(n_counts)
                wanted = [np.frombuffer(x, np.uint64) for x in part.column(4).to_pylist()]
                every, which = np.unique(np.concatenate(wanted), return_inverse=True)
                found = np.split(model.look_up(every).astype(np.float32)[which], np.cumsum([len(w) for w in wanted])[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), part.column(4), pa.array([f.tobytes() for f in found], pa.binary())], names=["chunk", "strings", "scores"]
                )

    known = strings.select(_shard(F.col("key"), shards).alias("shard"), F.lit(None).cast("long").alias("chunk"), "key", "n", F.lit(None).cast("binary").alias("strings"))
    nothing = F.lit(None).cast("long")
    both = known.unionByName(asked.select("shard", "chunk", nothing.alias("key"), nothing.alias("n"), "strings"))
    return both.repartition("shard").sortWithinPartitions("shard", "chunk").mapInArrow(run, "chunk long, strings binary, scores binary")


def _model_scores(lines: DataFrame, answers: DataFrame) -> DataFrame:
    """(chunk, row, score) of every line, from the answers that its chunk got."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by chunk, and in a chunk the answers come before the lines.
        current, held, known = None, [], None
        for batch in batches:
            chunk = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(chunk[1:] != chunk[:-1]) + 1).tolist(), len(chunk)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if chunk[a] != current:
                    current, held, known = chunk[a], [], None
                part = batch.slice(a, b - a)
                n_answers = part.column(1).null_count
                for k in range(2, 4) if n_answers else ():
                    held.append(b"".join(part.column(k).slice(0, n_answers).to_pylist()))
                if n_answers == part.num_rows:
                    continue
                if known is None:
                    known = KnownScores(np.frombuffer(b"".join(held[0::2]), np.uint64), np.frombuffer(b"".join(held[1::2]), np.float32))
                    held = []
                for block in blocks(part.slice(n_answers), "data"):
                    own = block.column(2).to_pylist()
                    codes, starts = _strings(np.frombuffer(b"".join(own), np.uint8), np.cumsum([0, *map(len, own)]))
                    yield pa.RecordBatch.from_arrays(
                        [block.column(0), block.column(1), pa.array(per_text(known.of(codes), starts))], names=["chunk", "row", "score"]
                    )

    answers = answers.select("chunk", F.lit(None).cast("long").alias("row"), F.col("strings").alias("data"), "scores")
    lines = lines.select("chunk", "row", F.col("line").alias("data"), F.lit(None).cast("binary").alias("scores"))
    return answers.unionByName(lines).repartition("chunk").sortWithinPartitions("chunk", "row").mapInArrow(run, "chunk long, row long, score double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every text of ``docs``.

    Both scores are log10 probabilities.  ``base_score`` takes the text's words and
    its end from add-one word counts of the ``training`` texts; ``score`` is the model's.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "counts")
    count_corpus(training).write.parquet(path)
    counts = spark.read.parquet(path)
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.where(F.col("n") >= total * MIN_WORD_SHARE).toPandas()
    keys = frequent["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], np.log10(frequent["n"].to_numpy(np.float64)[order] + 1)))
    shards = LEAST_SHARDS + counts.where(F.col("kind") == STRING).count() // SHARD_STRINGS
    ends = training.count()
    tokens, types = total + ends, distinct + (ends > 0)
    end_log, unit = math.log10(ends + 1), math.log10(tokens + types + 1)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"chunk long, row long, doc_id {id_type}, n_tokens long, n_known long, logs double, rare array<long>, line binary, shard int, strings binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        chunk, row, size, wanted = TaskContext.get().partitionId() << 32, 0, 0, []
        types = [pa.int64(), pa.int64(), None, pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.binary()]
        names = ["chunk", "row", "doc_id", "n_tokens", "n_known", "logs", "rare", "line", "shard", "strings"]

        def questions() -> pa.RecordBatch:
            codes = np.unique(np.concatenate(wanted))
            shard = _shard(codes, shards)
            by_shard = np.argsort(shard, kind="stable")
            codes, shard = codes[by_shard], shard[by_shard]
            first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
            parts = [codes[a:b].tobytes() for a, b in zip(first.tolist(), [*first[1:].tolist(), len(codes)])]
            columns = [pa.array(np.full(len(first), chunk)), *(pa.nulls(len(first), t) for t in types[1:8]), pa.array(shard[first]), pa.array(parts, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            types[2] = batch.column(0).type
            for part in blocks(batch, "text"):
                n = part.num_rows
                flat, starts = _lines(text_bytes(part.column(1)))
                found, at = _words(flat, starts)
                where = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
                hit = known[where] == found if len(known) else np.zeros(len(found), bool)
                rare = np.concatenate([[0], np.cumsum(~hit)])[at]
                line = flat.tobytes()
                columns = [
                    pa.array(np.full(n, chunk)), pa.array(np.arange(row, row + n)), part.column(0), pa.array(np.diff(at) + 1),
                    pa.array(per_text(hit, at) + (ends > 0)),
                    pa.array(per_text(np.where(hit, logs[where], 0.0) if len(known) else np.zeros(len(found)), at) + end_log),
                    pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(found[~hit].view(np.int64))),
                    pa.array([line[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())], pa.binary()),
                    pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                wanted.append(np.unique(_strings(flat, starts)[0]))
                row, size = row + n, size + len(flat)
                if size >= CHUNK_BYTES:
                    yield questions()
                    chunk, size, wanted = chunk + 1, 0, []
        if wanted:
            yield questions()

    path = scratch_path(spark, "texts")
    docs.select("doc_id", "text").mapInArrow(run, schema).write.parquet(path)
    stored = spark.read.parquet(path)
    texts = stored.where("shard is null")
    answers = _answers(counts, stored.where("shard is not null"), shards)
    rare = texts.select("chunk", "row", F.explode("rare").alias("key"))
    met = rare.join(words, "key").groupBy("chunk", "row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    scored = texts.select("chunk", "row", "doc_id", "n_tokens", "n_known", "logs").join(_model_scores(texts, answers), ["chunk", "row"])
    return scored.join(met, ["chunk", "row"], "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(unit)).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
