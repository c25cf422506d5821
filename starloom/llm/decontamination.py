"""Find and drop training documents that contain items of a benchmark.

The test items make a BM25 inverted index, small enough to send to every task.
Each document is cut into overlapping passages, long enough that any item lies
whole inside one, and every passage queries the index.  Scores are shares of
the score an item gives itself, so one threshold fits long and short items.
The search is block-max WAND: it retrieves every item at or above the threshold
and skips those whose upper bounds stay below it.  Retrieved items count as
leaked once both their question and their answer are found again, by shared
word shingles, in the passage.

An item may have the columns question and answer, or one text, whose last
sentence is then taken as the answer.  A large benchmark is indexed and searched
in blocks, one after the other, with word weights from all of its items.  Words are
compared without case, punctuation or white space; in scripts that put no spaces
between words, each character counts as one.

Defined results: null and empty documents and items match nothing.  Items that
repeat are all reported.  A passage found several times in a document is
reported once, with its best score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from .texts import SpanHashes, flatten, map_texts, runs

K1, B = 1.2, 0.75
#: Share of an item's own BM25 score from which a passage retrieves it.
MIN_SCORE = 0.7
SHINGLE_WORDS = 5
#: Shares of the question's and the answer's words that the passage must hold.
MIN_QUESTION, MIN_ANSWER = 0.8, 0.6
#: Items of one index, and the ranges of items into which its lists are cut.
INDEX_ITEMS, RANGES = 20_000, 32

_BREAK = np.ones(256, bool)
_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Spaces and punctuation outside ASCII, and the characters of Thai, Lao, Khmer, Japanese and Chinese.
_MARK = re.compile("[\u00a0-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u2000-\u206f\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]")
_SINGLE = re.compile("([\u0e00-\u0eff\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff])")
_LEAKS = ArrayType(StructType([
    StructField("item_id", LongType()), StructField("score", DoubleType()),
    StructField("question_overlap", DoubleType()), StructField("answer_overlap", DoubleType()),
]))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased and without punctuation, and where each text's words start."""

    def plain(text: str) -> str:
        return text if text.isascii() else _SINGLE.sub(r" \1 ", _MARK.sub(" ", text))

    flat, starts = flatten([t and plain(t.decode().lower()).encode() for t in texts])
    begin, end = runs(_BREAK[flat])
    return SpanHashes(flat).of(begin, end), np.searchsorted(begin, starts)


def split_item(text: str | None) -> tuple[str, str]:
    """Question and answer of an item given as one text: the last sentence is the answer."""
    parts = re.split(r"(?<=[.!?])\s+(?=\S)", (text or "").strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (parts[0], "")


def _covered(side: list[int], passage: list[int]) -> float:
    """Share of the side's words that lie in a word shingle also found in the passage."""
    if not side:
        return 1.0
    k = min(SHINGLE_WORDS, len(side))
    there = {tuple(passage[i : i + k]) for i in range(len(passage) - k + 1)}
    marked = set()
    for i in range(len(side) - k + 1):
        if tuple(side[i : i + k]) in there:
            marked.update(range(i, i + k))
    return len(marked) / len(side)


Item = tuple[int | None, str, str]


def _sides(items: list[Item]) -> tuple[list[list[int]], list[list[int]]]:
    """The word hashes of all questions and of all answers."""
    sides = []
    for k in (1, 2):
        words, at = word_hashes([item[k].encode() for item in items])
        sides.append([words[a:b].tolist() for a, b in zip(at[:-1], at[1:])])
    return sides[0], sides[1]


class WordWeights:
    """In how many items each word stands, and how long items are, over the whole benchmark."""

    def __init__(self) -> None:
        self.items = self.words = 0
        self.spread: Counter[int] = Counter()

    def add(self, items: list[Item]) -> WordWeights:
        for question, answer in zip(*_sides(items)):
            self.items += 1
            self.words += len(question) + len(answer)
            self.spread.update({*question, *answer})
        return self


class TestItemIndex:
    """Postings with their BM25 impacts, each list in blocks of one range of items with their largest impact."""

    __test__ = False

    def __init__(self, items: list[Item], weights: WordWeights | None = None):
        weights = weights or WordWeights().add(items)
        self.ids = [i for i, _, _ in items]
        self.questions, self.answers = _sides(items)
        counts = [Counter(q + a) for q, a in zip(self.questions, self.answers)]
        lengths = [sum(c.values()) for c in counts]
        self.longest = max(lengths, default=0)
        mean, spread = weights.words / max(1, weights.items) or 1, weights.spread
        lists = defaultdict(list)
        for i, (c, n) in enumerate(zip(counts, lengths)):
            impact = {
                w: math.log(1 + (weights.items - spread[w] + 0.5) / (spread[w] + 0.5)) * f * (K1 + 1) / (f + K1 * (1 - B + B * n / mean))
                for w, f in c.items()
            }
            own = sum(impact.values())
            for w, x in impact.items():
                lists[w].append((i, x / own))
        self.words = np.array(sorted(lists), np.uint64)
        self.width = max(1, math.ceil(len(items) / RANGES))
        self.lists = []
        self.most = np.zeros((len(lists) + 1, RANGES), np.float32)
        for t, w in enumerate(self.words.tolist()):
            blocks = defaultdict(list)
            for i, x in lists[w]:
                blocks[i // self.width].append((i, x))
            self.lists.append(dict(blocks))
            for r, postings in blocks.items():
                self.most[t, r] = max(x for _, x in postings)
        self.top = self.most.max(axis=1).astype(np.float64)

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Index of each word's list, or the number of lists for words in no item."""
        at = np.searchsorted(self.words, words)
        return np.where(self.words[np.minimum(at, len(self.words) - 1)] == words, at, len(self.words))

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Every item whose score for these distinct terms reaches the threshold, by block-max WAND."""
        threshold -= 1e-5  # the bounds are rounded
        found = []
        for r in np.flatnonzero(self.most[terms].sum(axis=0) >= threshold).tolist():
            cursors = [[self.lists[t][r], 0, float(self.most[t, r])] for t in terms.tolist() if r in self.lists[t]]
            while cursors:
                cursors.sort(key=lambda c: c[0][c[1]][0])
                bound, pivot = 0.0, None
                for c in cursors:
                    bound += c[2]
                    if bound >= threshold:
                        pivot = c[0][c[1]][0]
                        break
                if pivot is None:
                    break
                score = 0.0
                for c in cursors:
                    while c[1] < len(c[0]) and c[0][c[1]][0] < pivot:
                        c[1] += 1
                    if c[1] < len(c[0]) and c[0][c[1]][0] == pivot:
                        score += c[0][c[1]][1]
                        c[1] += 1
                if score >= threshold:
                    found.append((pivot, score))
                cursors = [c for c in cursors if c[1] < len(c[0])]
        return found

    def leaks(self, texts: list[bytes | None]) -> list[list[dict]]:
        """For each text the items found in it, after the check of question and answer."""
        words, at = word_hashes(texts)
        found: list[dict[int, dict]] = [{} for _ in texts]
        if not len(self.words) or not len(words):
            return [[] for _ in texts]
        terms = self.terms(words)
        bounds = np.concatenate([[0.0], np.cumsum(self.top[terms])])
        # Passages of twice the longest item, one item length apart, hold every item whole.
        counts = np.maximum(1, np.ceil(np.diff(at) / self.longest).astype(np.int64) - 1)
        text = np.repeat(np.arange(len(texts)), counts)
        step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = at[text] + step * self.longest
        end = np.minimum(start + 2 * self.longest, at[text + 1])
        for p in np.flatnonzero(bounds[end] - bounds[start] >= MIN_SCORE - 1e-6):
            here = np.sort(terms[start[p] : end[p]])
            here = here[:-1][here[1:] != here[:-1]] if here[-1] == len(self.words) else np.unique(here)
            passage = None
            for i, score in self.search(here, MIN_SCORE):
                passage = passage or words[start[p] : end[p]].tolist()
                question, answer = _covered(self.questions[i], passage), _covered(self.answers[i], passage)
                known = found[text[p]].get(i)
                if question >= MIN_QUESTION and answer >= MIN_ANSWER and (not known or known["score"] < score):
                    found[text[p]][i] = {
                        "item_id": self.ids[i], "score": min(1.0, score), "question_overlap": question, "answer_overlap": answer
                    }
        return [[f[i] for i in sorted(f)] for f in found]


def with_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, index_items: int = INDEX_ITEMS) -> DataFrame:
    """The documents with ``leaks``, the benchmark items found in each: id, score and both overlaps."""
    spark = docs.sparkSession
    pair = {"question", "answer"} <= {c.lower() for c in benchmark.columns}
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), *(["question", "answer"] if pair else ["text"]))
    n = max(1, math.ceil(items.count() / index_items))

    @lru_cache(maxsize=1)
    def block(k: int) -> list[Item]:
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(n)) == k).collect()
        return [(r[0], *((r[1] or "", r[2] or "") if pair else split_item(r[1]))) for r in rows]

    weights = WordWeights()
    for k in range(n):
        weights.add(block(k))
    out = docs
    for k in range(n):
        index = spark.sparkContext.broadcast(TestItemIndex(block(k), weights))
        name = f"__leaks_{k}"
        last = k == n - 1
        carried = None if keep is None else [*keep, *(f"__leaks_{j}" for j in range(k)), *([] if last else ["text"])]
        out = map_texts(out, lambda texts, index=index, name=name: {name: index.value.leaks(texts)}, [StructField(name, _LEAKS)], carried)
    names = [f"__leaks_{k}" for k in range(n)]
    return out.select(*[c for c in out.columns if c not in names and c.lower() != "leaks"], F.concat(*names).alias("leaks"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item found in it."""
    found = with_leaks(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"]
    )
    return found.select("doc_id", F.inline("leaks"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without any benchmark item, with their columns unchanged."""
    rows = docs.select(F.struct("*").alias("__row"), F.col("text"))
    found = with_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["__row"])
    return found.where(F.size("leaks") == 0).select("__row.*")
