"""Predict the language of whole texts with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over a text's bytes; the largest
response of each filter in a fixed-length window feeds a softmax over the
languages.  The network is trained in numpy on a bounded sample, one window from
each sampled document.  Spark then applies it to every window of every document
in Arrow batches, and a document's language is the one with the highest mean
probability over its windows.

For prediction each filter is unfolded into one table for each of its byte
positions, so a response is a few table rows added up.

Defined results: null texts and texts without a letter are ``und`` with score 0.
Rows without a language are predicted, never learnt from.  If there is nothing to
learn from, all texts are ``und``.  Input columns with the name of a result are
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from .texts import map_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS, EMBEDDING = 16, 8
#: Documents in the training sample, shared evenly by at most so many languages.
SAMPLE_ROWS, MAX_LANGUAGES = 12_000, 256
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_PAD = max(WIDTHS) - 1


@dataclass
class ByteNetwork:
    """Trained weights; ``tables[i][j]`` has the responses of width i's filters to each byte at position j."""

    languages: list[str]
    tables: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    dense_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window of WINDOW + _PAD bytes."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for k in range(0, len(windows), 64):
            x = windows[k : k + 64]
            pooled = []
            for table, bias in zip(self.tables, self.biases):
                response = table[0].take(x[:, :WINDOW], axis=0)
                for j in range(1, len(table)):
                    response += table[j].take(x[:, j : j + WINDOW], axis=0)
                pooled.append(np.maximum(response.max(axis=1) + bias, 0))
            z = np.concatenate(pooled, axis=1) @ self.dense + self.dense_bias
            z = np.exp(z - z.max(axis=1, keepdims=True))
            out[k : k + 64] = z / z.sum(axis=1, keepdims=True)
        return out


def windows_of(text: bytes) -> np.ndarray:
    """The text's bytes in rows of WINDOW, each with the few bytes that follow; line breaks fill the last."""
    n = max(1, -(-len(text) // WINDOW))
    padded = np.full(n * WINDOW + _PAD, 10, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + _PAD)[::WINDOW]


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit the network by Adam on the log loss, in numpy."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    x = np.stack([windows_of(t.encode()[:WINDOW])[0] for t in texts])
    # Short texts occur as well, so half of the windows keep only their beginning.
    cut = np.where(random.random(len(x)) < 0.5, random.integers(12, WINDOW, len(x)), WINDOW + _PAD)
    x[np.arange(WINDOW + _PAD)[None, :] >= cut[:, None]] = 10
    p = {"e": random.normal(0, 0.5, (256, EMBEDDING))}
    for w in WIDTHS:
        p[f"w{w}"] = random.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS))
        p[f"b{w}"] = np.zeros(FILTERS)
    p["d"] = random.normal(0, 0.2, (len(WIDTHS) * FILTERS, len(languages)))
    p["c"] = np.zeros(len(languages))
    p = {k: v.astype(np.float32) for k, v in p.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at : at + batch]
            xb, n = x[rows], len(rows)
            embedded = p["e"][xb]
            pooled, best = [], []
            for w in WIDTHS:
                patches = np.concatenate([embedded[:, j : j + WINDOW] for j in range(w)], axis=2)
                response = patches.reshape(-1, w * EMBEDDING) @ p[f"w{w}"]
                response = response.reshape(n, WINDOW, FILTERS)
                best.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0] + p[f"b{w}"])
            pooled = np.concatenate(pooled, axis=1)
            hidden = np.maximum(pooled, 0)
            z = hidden @ p["d"] + p["c"]
            z = np.exp(z - z.max(axis=1, keepdims=True))
            z /= z.sum(axis=1, keepdims=True)
            z[np.arange(n), y[rows]] -= 1
            z /= n
            g = {"d": hidden.T @ z, "c": z.sum(axis=0), "e": np.zeros_like(p["e"])}
            back = (z @ p["d"].T) * (pooled > 0)
            for i, w in enumerate(WIDTHS):
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                # Only the byte group with the largest response passes the gradient on.
                groups = xb[np.arange(n)[:, None, None], best[i][:, :, None] + np.arange(w)]
                patches = p["e"][groups].reshape(n, FILTERS, w * EMBEDDING)
                g[f"w{w}"] = np.einsum("nf,nfk->kf", own, patches)
                g[f"b{w}"] = own.sum(axis=0)
                np.add.at(g["e"], groups.ravel(), (own[:, :, None] * p[f"w{w}"].T).reshape(-1, EMBEDDING))
            step += 1
            for k, v in g.items():
                mean[k] += 0.1 * (v - mean[k])
                square[k] += 0.001 * (v * v - square[k])
                p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    tables = [np.stack([p["e"] @ p[f"w{w}"][j * EMBEDDING : (j + 1) * EMBEDDING] for j in range(w)]) for w in WIDTHS]
    return ByteNetwork(languages, tables, [p[f"b{w}"] for w in WIDTHS], p["d"], p["c"])


def fit_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork | None:
    """Train on about ``sample_rows`` documents with text and lang, spread evenly over the languages.

    Copies of a text are drawn together and count once.
    """
    known = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, sample_rows / len(counts) / r["count"]))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    begin = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    rows = known.where(drawn < share[F.col("lang")] * 1_000_003).select(
        F.substring(F.col("text"), begin, F.lit(WINDOW)).alias("text"), "lang"
    ).distinct().toPandas().sort_values(["lang", "text"])
    return train(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def predict_language(docs: DataFrame, model: ByteNetwork | None, keep: list[str] | None = None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, from every window of the whole text."""

    def work(texts: list[bytes | None]) -> dict[str, object]:
        named, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        lettered = [k for k, t in enumerate(texts) if model and t and _LETTER.search(t.decode())]
        if lettered:
            windows = [windows_of(texts[k]) for k in lettered]
            starts = np.cumsum([0, *map(len, windows)])
            found = model.probabilities(np.concatenate(windows))
            means = np.add.reduceat(found, starts[:-1], axis=0, dtype=np.float64) / np.diff(starts)[:, None]
            for k, row in zip(lettered, means):
                named[k], scores[k] = model.languages[int(row.argmax())], min(1.0, float(row.max()))
        return {"lang_pred": named, "score": scores}

    return map_texts(docs, work, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
