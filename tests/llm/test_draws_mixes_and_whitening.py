"""Target-like draws, source mixes and whitened embeddings, against plain versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import importance, mixing, whitening

# Made-up texts: null, empty, separators only, repeated, mixed case, non-ASCII, very long.
TEXTS = [None, "", " -- \n", "One", "one, TWO", "A b  C-d", "a b c d " * 9, "a b c d " * 9, "Ünï çödé Ünï 42 " * 8, "stone river " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["b", "a", None][i % 3], "kept", 0) for i, t in enumerate(TEXTS)]
    rows += [rows[6], (None, "x y " * 20, "b", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, rank string, `Size` int")


def plain_runs(text: str | None) -> Counter:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return Counter(zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


def test_run_buckets_match_a_plain_count():
    for text in TEXTS:
        assert Counter(importance.run_buckets(text and text.encode()).tolist()) == plain_runs(text)


def test_the_draw_follows_weights_noise_and_ties(spark, docs):
    target = spark.createDataFrame([("a b c",), (None,), ("river",)], "text string")
    rows = importance.resample(docs, target, percent=50).collect()
    given = [(r.doc_id, r.text) for r in docs.collect()]
    corpus = sum((plain_runs(t) for _, t in given), Counter())
    wanted = plain_runs("a b c") + plain_runs("river")
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    expected = []
    for doc_id, text in given:
        runs = plain_runs(text)
        weight = sum(gain[b] * n for b, n in runs.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, sum(runs.values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in rows) == Counter(expected)
    eligible = sorted((r for r in rows if r.n_words >= 20), key=lambda r: -r.score)
    drawn = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(eligible) // 2 + 1))
    assert [r.score for r in drawn] == [r.score for r in eligible[: len(drawn)]]


def test_draws_from_and_towards_nothing(spark, docs):
    nothing = docs.where("false")
    assert importance.resample(nothing, docs).count() == 0
    assert importance.resample(docs, nothing).count() == docs.count()


def plain_targets(sizes: dict, weights: tuple, epochs: int) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        rest, shares = sum(sizes.values()) - sum(full.values()), sum(weight[s] for s in names if s not in full)
        over = [s for s in names if s not in full and rest * weight[s] / shares > epochs * sizes[s]]
        if not over:
            return full | {s: rest * weight[s] / shares for s in names if s not in full}
        full |= {s: epochs * sizes[s] for s in over}


def test_sources_reach_their_targets_and_no_text_repeats_too_often(docs):
    rows = mixing.words_taken(mixing.mix(docs)).collect()
    assert len(rows) == docs.count()
    sizes: dict = defaultdict(int)
    for r in docs.collect():
        sizes["=" + r.source if r.source else ""] += len((r.text or "").split())
    names = {k: k[1:] or None for k in sizes}
    targets = plain_targets({names[k]: n for k, n in sizes.items()}, (1, 2, 3), 3)
    taken: dict = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"] and r.source_size == sizes[r.source_key]
        assert r.target == pytest.approx(targets[names[r.source_key]])
        taken[r.source_key] += r.taken
    assert all(abs(taken[k] - targets[names[k]]) <= 1 for k in sizes)


def test_every_stretch_of_a_mix_holds_the_sources_in_proportion(spark):
    many = spark.range(600).selectExpr("id as doc_id", "repeat('word ', 400) as text", "if(id % 4 = 0, 'a', 'b') as source")
    pieces = mixing.mix(many).pieces.orderBy("slot", "first_word").collect()
    assert all(p.first_word < p.last_word for p in pieces)
    # 'b' has twice the weight of 'a', and both are large enough.
    for part in range(10):
        stretch = pieces[len(pieces) * part // 10 : len(pieces) * (part + 1) // 10]
        words = Counter()
        for p in stretch:
            words[p.source_key] += p.last_word - p.first_word
        assert words["=b"] / sum(words.values()) == pytest.approx(2 / 3, abs=0.02)


def test_mixes_without_words_and_with_clashing_columns(docs):
    assert mixing.words_taken(mixing.mix(docs.where("false"))).count() == 0
    silent = mixing.words_taken(mixing.mix(docs.where("doc_id < 2"))).collect()
    assert [(r.taken, r.target) for r in silent] == [(0, 0.0)] * 2
    with pytest.raises(ValueError):
        mixing.mix(docs, keep=["doc_id", "Size"])


def test_polynomials_and_roots_are_exact():
    for matrix in (np.diag([5, 5, 2, 0]), np.array([[2, 1, 0], [1, 2, 1], [0, 1, 2]])):
        modulo = [whitening.characteristic_polynomial_modulo(matrix.astype(object), p) for p in whitening.primes(2)]
        p = whitening.primes(1)[0]
        exact = [c - p if c > p // 2 else c for c in modulo[0]]
        assert np.allclose(exact[::-1], np.poly(matrix))
        roots = [r / 2**whitening.ROOT_BITS for r in whitening.largest_roots(exact, 9)]
        assert np.allclose(roots, [v for v in np.linalg.eigvalsh(matrix)[::-1] if v > 1e-9])


def test_products_are_exact_for_very_large_entries():
    rows = np.array([[2**62, -(2**62), 3], [-7, 2**40 + 1, -(2**63)]])
    exact = rows.astype(object)
    assert (whitening.products(rows) == exact.T @ exact).all()


def test_whitened_vectors_match_numpy_on_odd_rows(spark):
    random = np.random.default_rng(3)
    good = (random.normal(size=(60, 5)) @ random.normal(size=(5, 5))).tolist()
    good += good[:4]
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "mine") for i, v in enumerate(good + bad)], "vec_id long, embedding array<double>, Deviation string")
    white, fitted, error = whitening.whiten(table, count=3)
    rows = sorted(white.collect())
    assert [r.vec_id for r in rows] == list(range(len(good))) and error < 1e-9
    grid = np.floor(64 * np.array(good)).astype(np.int64)
    once = np.unique(grid, axis=0)
    assert fitted.n == len(once) == 60
    centred = once - once.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(once))
    expected = (grid - once.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = np.array([r.whitened for r in rows])
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected)
    assert np.allclose(fitted.explained, values[::-1][:3] / values.sum())
    sums = once.sum(axis=0).tolist()
    assert [r.deviation for r in rows] == [sum((60 * y - s) ** 2 for y, s in zip(v, sums)) for v in grid.tolist()]


def test_equal_directions_get_orthogonal_components_and_equal_vectors_none(spark):
    cross = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]]
    white, fitted, error = whitening.whiten(spark.createDataFrame([(v,) for v in cross], "embedding array<double>"))
    assert len(fitted.eigenvalues) == 2 and np.allclose(fitted.components @ fitted.components.T, np.eye(2)) and error < 1e-12
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<double>")
    assert [r.whitened for r in whitening.whiten(same)[0].collect()] == [[], [], []]
    assert whitening.whiten(same.where("false"))[0].count() == 0
