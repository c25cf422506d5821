"""Quality rules: which documents are good enough to train on.

A logistic regression over hashed words and character 4-grams learns the
reviewers' labels, its scores are turned into probabilities on labelled rows
held back from the fit, and Spark then scores every document in Arrow batches
against a fixed threshold.  A few plain counts reject what no model needs to
see: documents under fifty words, and documents mostly made of repeats.

Defined results: a null or empty text has no words and is rejected.  A column
of the input that has the name of a result column is replaced.  Repeated rows
are judged alike.  Without labels of both kinds the counts alone decide.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StructField

from .texts import SPACE, SpanHashes, flatten, map_texts, per_text, runs

BUCKETS = 2048
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
#: Labelled documents of each kind that the fit may use.
MAX_LABELLED = 3000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _Block:
    """The words of a block of texts and the counts that the rules use."""

    def __init__(self, texts: list[bytes | None]):
        self.flat, self.starts = flatten(texts)
        self.begin, self.end = runs(SPACE[self.flat])
        self.bounds = np.searchsorted(self.begin, self.starts)
        self.hashes = SpanHashes(self.flat)
        self.words = self.hashes.of(self.begin, self.end)
        self.n_words = np.diff(self.bounds)

    def counts(self) -> dict[str, np.ndarray]:
        symbols = np.add.reduceat(_SYMBOL[self.flat], self.starts[:-1], dtype=np.int64)
        letters = ((self.flat & 0xC0) != 0x80) & ~SPACE[self.flat]
        return {
            "n_words": self.n_words,
            "word_chars": np.add.reduceat(letters, self.starts[:-1], dtype=np.int64),
            "n_symbols": symbols,
            "n_dup_lines": self._repeated_lines(),
            "n_repeat_words": self._repeated_words(),
        }

    def _repeated_lines(self) -> np.ndarray:
        to = np.flatnonzero(self.flat == 10)
        at = np.concatenate([[0], to[:-1] + 1])
        filled = np.searchsorted(self.begin, to) > np.searchsorted(self.begin, at)
        at, to = at[filled], to[filled]
        text = np.searchsorted(self.starts, at, "right") - 1
        order = np.lexsort((self.hashes.of(at, to), text))
        line, text = self.hashes.of(at, to)[order], text[order]
        again = np.zeros(len(line), bool)
        again[1:] = (line[1:] == line[:-1]) & (text[1:] == text[:-1])
        return np.bincount(text[again], minlength=len(self.n_words))

    def _repeated_words(self) -> np.ndarray:
        w, n = self.words, len(self.words)
        if n < 3:
            return np.zeros(len(self.n_words), np.int64)
        text = np.repeat(np.arange(len(self.n_words), dtype=np.uint64), self.n_words)
        window = w[:-2] * np.uint64(3) + w[1:-1] * np.uint64(0x9E3779B97F4A7C15) + w[2:] * np.uint64(0xC2B2AE3D27D4EB4F)
        window = (window ^ (window >> np.uint64(31))) + text[:-2] * np.uint64(0xD6E8FEB86659FD93)
        whole = np.flatnonzero(text[2:] == text[:-2])
        keys = window[whole]
        ordered = np.sort(keys)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        marked = np.zeros(n, bool)
        if len(twice):
            at = whole[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
            for k in range(3):
                marked[at + k] = True
        return per_text(marked, self.bounds)

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash buckets of the words, and of the 4-byte character grams, one at each byte."""
        f = np.concatenate([self.flat, np.full(3, 10, np.uint8)]).astype(np.uint32)
        gram = f[:-3] | f[1:-2] << np.uint32(8) | f[2:-1] << np.uint32(16) | f[3:] << np.uint32(24)
        return (self.words >> np.uint64(53)).astype(np.int64), gram * np.uint32(0x9E3779B1) >> np.uint32(21)


def _features(texts: list[bytes | None]) -> dict[str, object]:
    """Shares of the word and character buckets, most of them zero, so packed to a fraction of their size."""
    block = _Block(texts)
    words, grams = block.buckets()
    rows = []
    for k in range(len(texts)):
        w = np.bincount(words[block.bounds[k] : block.bounds[k + 1]], minlength=BUCKETS)
        g = np.bincount(grams[block.starts[k] : block.starts[k + 1]], minlength=BUCKETS)
        shares = np.concatenate([w / max(1, w.sum()), g / max(1, g.sum())]).astype(np.float16)
        rows.append(zlib.compress(shares.tobytes(), 1))
    return {"features": rows}


@dataclass(frozen=True)
class QualityModel:
    """Weights of word and character buckets, and the calibration from score to probability."""

    words: np.ndarray
    grams: np.ndarray
    bias: float
    slope: float
    offset: float


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on the penalised log loss."""
    step = 4.0 / (np.einsum("ij,ij->i", x, x).max() + 1 + 4 * penalty)
    w = v = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ v[:-1] + v[-1], -30, 30))) - y
        gradient = np.append(x.T @ error / len(y) + penalty * v[:-1] / len(y), error.mean())
        ahead = v - step * gradient.astype(np.float32)
        w, v = ahead, ahead + k / (k + 3) * (ahead - w)
    return w[:-1], float(w[-1])


def _shares(features: pa.ChunkedArray, rows: np.ndarray) -> np.ndarray:
    """The features of the given rows as a matrix."""
    shares = np.empty((len(rows), 2 * BUCKETS), np.float32)
    for share, k in zip(shares, rows.tolist()):
        share[:] = np.frombuffer(zlib.decompress(features[k].as_buffer()), np.float16)
    return shares


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """Learn from at most ``max_labelled`` labelled documents of each kind, taken by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad); other values are left out.
    Every fifth row calibrates instead of fitting.  None when a kind is missing.
    """
    known = labels.select("doc_id", "quality").where(F.col("doc_id").isNotNull())
    parts = [
        known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for q in (0, 1)
    ]
    # At most 2 * max_labelled ids, so this side is always small enough to broadcast.
    chosen = F.broadcast(parts[0].unionByName(parts[1]).withColumnRenamed("quality", "__quality"))
    rows = map_texts(
        docs.select("doc_id", "text").join(chosen, "doc_id"),
        _features, [StructField("features", BinaryType())], keep=["doc_id", "__quality"],
    ).toArrow()
    ids, features = rows["doc_id"].to_pylist(), rows["features"]
    often = Counter(ids)

    def place(k: int) -> tuple[object, bytes]:
        # Only rows that share an id need their features to tell their order.
        return ids[k], zlib.decompress(features[k].as_buffer()) if often[ids[k]] > 1 else b""

    order = np.array(sorted(range(len(ids)), key=place), np.int64)
    y = rows["__quality"].to_numpy()[order].astype(np.float32)
    if len(set(y)) < 2:
        return None
    held = np.arange(len(y)) % 5 == 0
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held[:] = True
        fit = held
    else:
        fit = ~held
    fitting = _shares(features, order[fit])
    # Rare buckets have small shares; equal scales let the fit use them.
    scale = 1 / (np.sqrt(fitting.mean(0)) + 1e-3)
    fitting *= scale
    w, bias = _logistic(fitting, y[fit], penalty=1.0)
    del fitting  # before the rows that calibrate take their place
    w = w * scale
    slope, offset = _logistic((_shares(features, order[held]) @ w + bias)[:, None], y[held], penalty=0.01)
    return QualityModel(w[:BUCKETS].astype(np.float64), w[BUCKETS:].astype(np.float32), bias, float(slope[0]), offset)


def judge_quality(
    docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Every document with its counts, the probability that it is good, and the verdict ``kept``."""

    def work(texts: list[bytes | None]) -> dict[str, object]:
        block = _Block(texts)
        out = block.counts()
        n = np.maximum(block.n_words, 1)
        failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
        probability = np.ones(len(texts))
        if model is not None:
            words, grams = block.buckets()
            score = per_text(model.words[words], block.bounds) / n + model.bias
            score += np.add.reduceat(model.grams[grams], block.starts[:-1], dtype=np.float64) / np.diff(block.starts)
            probability = 1 / (1 + np.exp(-np.clip(model.slope * score + model.offset, -50, 50)))
        return out | {"base_failed": failed, "probability": probability, "kept": ~failed & (probability >= min_probability)}

    fields = [StructField(c, LongType()) for c in _COUNTS]
    fields += [StructField("base_failed", BooleanType()), StructField("probability", DoubleType()), StructField("kept", BooleanType())]
    return map_texts(docs, work, fields, keep)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with the model learnt from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, model, keep=["doc_id"])


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep, with their columns unchanged."""
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = judge_quality(docs.select(F.struct("*").alias("__row"), F.col("text")), model, keep=["__row"])
    return judged.where("kept").select("__row.*")
