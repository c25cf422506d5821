"""Byte-level BPE encoding and decoding of whole texts with a public vocabulary.

A text is split into pre-tokens by the vocabulary's pattern, and each distinct
pre-token is resolved in two tiers.  A minimal perfect hash finds those that are
one entry of the vocabulary; it takes four bytes a key beside the entries.  The
others are merged from single bytes: the bytes form a linked list, a heap hands
out the pair of lowest rank, and only the two neighbours of a merge are looked up
again.  That takes n log n steps even for a pre-token of a million bytes.

Token ids are packed as little-endian unsigned 32-bit integers, the layout of
binary training shards.

Defined results: a null or empty text has no tokens, and decodes to nothing.
Strings of special tokens in a text are ordinary text.  A column of the input
that has the name of a result column is replaced.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from .texts import SpanHashes, flatten, map_texts, mix

#: Split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Resolved pre-tokens that a worker keeps; all are dropped when there are more.
MEMORY = 800_000


def _hashes(keys: list[bytes]) -> np.ndarray:
    flat, starts = flatten(keys)
    return SpanHashes(flat).of(starts[:-1], starts[1:] - 1)


class MinimalPerfectHash:
    """Maps n keys to the slots 0 to n - 1, one each; any other key also gets some slot.

    Keys fall into small buckets.  The buckets, largest first, each get the first
    displacement that sends all their keys to free slots.  Buckets of one key are
    last and take the slots left over.
    """

    def __init__(self, keys: list[bytes]):
        h = _hashes(keys)
        if len(np.unique(h)) < len(h):
            raise ValueError("keys repeat or their hashes collide")
        self.n, self.buckets = len(keys), max(1, len(keys) // 4)
        self.displacement = np.zeros(self.buckets, np.int32)
        bucket = (h % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        sizes = np.diff(starts)
        free = np.ones(self.n, bool)
        for b in np.argsort(-sizes, kind="stable").tolist():
            if sizes[b] < 2:
                break
            own, first = h[order[starts[b] : starts[b + 1]]], 1
            while True:
                tried = np.arange(first, first + 256)
                slots = self._slots(own[None, :], tried[:, None])
                ordered = np.sort(slots, axis=1)
                fits = free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    k = int(np.argmax(fits))
                    free[slots[k]] = False
                    self.displacement[b] = tried[k]
                    break
                first += 256
        single = np.flatnonzero(sizes == 1)
        self.displacement[single] = -1 - np.flatnonzero(free)[: len(single)]

    def _slots(self, h: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        return (mix(h ^ (displacement.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(self.n)).astype(np.int64)

    def __call__(self, keys: list[bytes]) -> np.ndarray:
        h = _hashes(keys)
        d = self.displacement[(h % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(d < 0, -1 - d, self._slots(h, np.abs(d)))


class Tokenizer:
    """Encoder and decoder for a table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.pattern = pattern
        self.entries = list(ranks)
        self.slot_of = MinimalPerfectHash(self.entries)
        slots = self.slot_of(self.entries)
        self.entry_at = [b""] * len(slots)
        self.id_at = [0] * len(slots)
        for slot, entry in zip(slots.tolist(), self.entries):
            self.entry_at[slot], self.id_at[slot] = entry, ranks[entry]
        self.bytes_of = {i: e for e, i in ranks.items()}
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.pairs = {}
        for entry, i in ranks.items():
            for k in range(1, len(entry)):
                left, right = ranks.get(entry[:k]), ranks.get(entry[k:])
                if left is not None and right is not None:
                    self.pairs[left << 20 | right] = i
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token, always joining the leftmost pair of lowest rank."""
        rank_of, n = self.pairs.get, len(piece)
        ids = list(map(self.single.__getitem__, piece))
        ranks = [rank_of(a << 20 | b, -1) for a, b in zip(ids, ids[1:])]  # of the pair that starts at each byte
        ranks.append(-1)
        heap = [r << 32 | i for i, r in enumerate(ranks) if r >= 0]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            top = heappop(heap)
            i, rank = top & 0xFFFFFFFF, top >> 32
            if ranks[i] != rank:
                continue  # one of the two has been merged meanwhile
            j = after[i]
            after[i] = k = after[j]
            ids[i], ids[j] = rank, -1
            ranks[i] = ranks[j] = -1
            if k < n:
                before[k] = i
                if (r := rank_of(rank << 20 | ids[k], -1)) >= 0:
                    ranks[i] = r
                    heappush(heap, r << 32 | i)
            if (h := before[i]) >= 0:
                ranks[h] = r = rank_of(ids[h] << 20 | rank, -1)
                if r >= 0:
                    heappush(heap, r << 32 | h)
        return [i for i in ids if i >= 0]

    def _resolve(self, missing: list[str]) -> None:
        pieces = [m.encode() for m in missing]
        for text, piece, slot in zip(missing, pieces, self.slot_of(pieces).tolist()):
            ids = [self.id_at[slot]] if self.entry_at[slot] == piece else self.merge(piece)
            self.known[text] = pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The packed ids of each text."""
        split = regex.compile(self.pattern).findall
        pieces = [split(t.decode()) if t else [] for t in texts]
        missing = set().union(*pieces).difference(self.known)
        if len(missing) + len(self.known) > MEMORY:
            self.known = {}
            missing = set().union(*pieces)
        if missing:
            self._resolve(list(missing))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def load_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks from a file with one base64 string and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(s): int(r) for s, r in (line.split() for line in lines if line.strip())}


def encode_texts(docs: DataFrame, tokenizer, keep: list[str] | None = None) -> DataFrame:
    """The documents with ``ids``, their packed token ids; ``tokenizer`` is a broadcast Tokenizer."""
    return map_texts(docs, lambda texts: {"ids": tokenizer.value.encode(texts)}, [StructField("ids", BinaryType())], keep)


def decode_texts(encoded: DataFrame, tokenizer, keep: list[str] | None = None) -> DataFrame:
    """The rows with ``decoded``, the bytes that their ids stand for."""

    def work(packed: list[bytes | None]) -> dict[str, object]:
        return {"decoded": [tokenizer.value.decode(p) for p in packed]}

    return map_texts(encoded, work, [StructField("decoded", BinaryType())], keep, text="ids")


def broadcast_tokenizer(spark: SparkSession, folder: str | None = None):
    """The tokenizer of the vocabulary in ``folder`` (default: TOKENIZER_DIR), sent to all executors once."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return spark.sparkContext.broadcast(Tokenizer(load_ranks(os.path.join(folder, VOCABULARY))))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    tokenizer = broadcast_tokenizer(spark)
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, keep=["doc_id"])
    return decode_texts(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's id, source and packed token ids, ready for training shards."""
    encoded = encode_texts(docs, broadcast_tokenizer(spark), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
