"""Whiten embeddings exactly: uncorrelated components of unit variance, from integer arithmetic.

Vectors are put on an integer grid.  Spark sums the products of their entries
over all distinct vectors, which gives the covariance times n squared, the
scatter matrix, as exact integers.  Its eigenvalues are the roots of its
characteristic polynomial.  Tasks compute that polynomial modulo many primes,
each by reduction to Hessenberg form, and the Chinese remainder theorem joins
the parts.  All roots of a symmetric matrix are real, so the sign changes of the
shifted polynomial count the roots above any point exactly, however close or
often repeated they are.  Bisection finds each root to hundreds of bits.
Inverse iteration in integer arithmetic then finds the components.

Only the scatter matrix, whose size depends on the dimensions and not on the
number of vectors, comes to the driver.  Cost grows with about the fourth power
of the dimensions.

Defined results: vectors that are null or hold null, NaN or infinite entries are
left out, and so are vectors whose length is not the most frequent one (the
larger one of two).  Repeated vectors count once in the covariance, and every row
is whitened.  There are at most as many components as directions in which the
vectors differ, so equal vectors have none.  Equal eigenvalues get orthogonal
components of their common space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ..session import scratch_path

GRID = 64
COMPONENTS = 16
#: Binary digits after the point of roots, and of the numbers in inverse iteration.
ROOT_BITS, SOLVE_BITS = 256, 384
#: Entries are multiplied in digits of this many bits, and this many vectors at a time, so doubles stay exact.
DIGIT_BITS, BLOCK_ROWS = 20, 4096


@dataclass
class Whitening:
    """A fitted whitening; grid vectors y, sums of them and eigenvalues are exact up to the final doubles."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def grid_vectors(vectors: DataFrame, column: str, grid: int = GRID) -> DataFrame:
    """The rows with a valid vector, and ``__grid``, its entries times ``grid`` rounded down."""
    entry = lambda c: c.cast("double")
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(entry(c)) & (F.abs(entry(c)) < float("inf")))
    valid = vectors.where(F.col(column).isNotNull() & finite & (F.size(column) > 0))
    length = valid.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    same = valid.where(F.size(column) == (length.n if length else 0))
    return same.withColumn("__grid", F.transform(column, lambda c: F.floor(entry(c) * grid)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(rows: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of integer vectors, as Python integers."""
    digits = []
    while not len(digits) or rows.any():
        low = ((rows + (1 << DIGIT_BITS - 1)) & ((1 << DIGIT_BITS) - 1)) - (1 << DIGIT_BITS - 1)
        digits.append(low.astype(np.float64))
        rows = (rows >> DIGIT_BITS) + (low < 0)
    total = 0
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total = total + ((a.T @ b).astype(np.int64).astype(object) << DIGIT_BITS * (i + j))
    return total


def scatter_sums(distinct: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sum, and sum of outer products of the vectors in ``__grid``, summed by Spark in parts of 32 bits."""
    upper = np.triu_indices(dims + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = _matrix(batch.column(0))
            for at in range(0, len(rows), BLOCK_ROWS):
                part = rows[at : at + BLOCK_ROWS]
                total = total + products(np.column_stack([np.ones(len(part), np.int64), part]))
        if np.ndim(total):
            cells, part = total[upper], 0
            while cells.any():
                # The sign goes with the last part.
                last = all(-(1 << 31) <= c < 1 << 31 for c in cells)
                own = cells if last else cells & 0xFFFFFFFF
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own))), pa.array(np.full(len(own), part)), pa.array(own.tolist(), pa.int64())], names=["cell", "part", "value"])
                cells, part = (cells - own) >> 32, part + 1

    sums = distinct.select("__grid").mapInArrow(run, "cell long, part long, value long").groupBy("cell", "part").agg(F.sum("value").alias("value"))
    cells = [0] * len(upper[0])
    for row in sums.collect():
        cells[row.cell] += row.value << 32 * row.part
    full = np.zeros((dims + 1, dims + 1), object)
    full[upper] = cells
    full.T[upper] = cells
    return full[0, 0], full[0, 1:].tolist(), full[1:, 1:]


def primes(count: int) -> list[int]:
    """The largest primes below 2^31, so products fit 64 bits."""
    low = (1 << 31) - 1 - 64 * (count + 64)
    sieve = np.ones((1 << 31) - low, bool)
    small = np.ones(46342, bool)
    for p in range(2, 46342):
        if small[p]:
            small[p * p :: p] = False
            sieve[-low % p :: p] = False
    return (low + np.flatnonzero(sieve)[::-1][:count]).tolist()


def characteristic_polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """The coefficients of det(x - matrix) modulo a prime below 2^31, from the constant one up."""
    h, n = np.array(matrix % p, np.int64), len(matrix)
    for k in range(1, n - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        pivot = k + pivots[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    found = np.zeros((n + 1, n + 1), np.int64)
    found[0, 0] = 1
    for k in range(n):
        found[k + 1, 1:] = found[k, :-1]
        scale = 1
        for i in range(k, -1, -1):
            found[k + 1] = (found[k + 1] - found[i] * (scale * int(h[i, k]) % p)) % p
            scale = scale * int(h[i, i - 1]) % p if i else 0
            if not scale:
                break
    return found[n].tolist()


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """The exact coefficients of det(x - scatter), from the constant one up; one task row for each prime."""
    n = len(scatter)
    # No eigenvalue is negative, so the mean one bounds the coefficients.
    bound = (1 + int(np.trace(scatter)) // n + 1) ** n
    chosen = primes(bound.bit_length() // 30 + 2)
    tasks = spark.createDataFrame([(p,) for p in chosen], "prime long").repartition(min(len(chosen), spark.sparkContext.defaultParallelism))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moduli = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([characteristic_polynomial_modulo(scatter, p) for p in moduli])], names=["prime", "rest"])

    rests, modulus = [0] * (n + 1), 1
    for row in tasks.mapInArrow(run, "prime long, rest array<long>").collect():
        inverse = pow(modulus, -1, row.prime)
        rests = [r + modulus * ((own - r) * inverse % row.prime) for r, own in zip(rests, row.rest)]
        modulus *= row.prime
    return [r - modulus if r > modulus // 2 else r for r in rests]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only exceed the point: Descartes' sign changes after a shift."""
    shifted, n = polynomial[:], len(polynomial)
    for i in range(n - 1):
        for k in range(n - 2, i - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest positive roots times 2^bits, rounded down, in falling order; repeated roots are repeated."""
    n = len(polynomial) - 1
    scaled = [c << bits * (n - k) for k, c in enumerate(polynomial)]
    # The roots' sum, the coefficient after the first, bounds each of them.
    top = (1 - polynomial[-2]) << bits
    found: list[int] = []
    open_ = [(0, top, _roots_above(scaled, 0), 0)]
    while open_ and len(found) < count:
        low, high, above_low, above_high = open_.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found += [low] * (above_low - above_high)
        elif above_low - above_high == 1:
            found.append(_bisect(scaled, low, high))
        else:
            # Roots differ in size by orders of magnitude, so the size is halved first.
            middle = 1 << (low.bit_length() + high.bit_length() - 1) // 2 if high.bit_length() - low.bit_length() > 1 else (low + high) // 2
            above = _roots_above(scaled, middle)
            open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def _bisect(polynomial: list[int], low: int, high: int) -> int:
    """The only root in (low, high], rounded down."""

    def value(x: int) -> int:
        total = 0
        for c in reversed(polynomial):
            total = total * x + c
        return total

    at_high = value(high)
    if not at_high:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        at_middle = value(middle)
        if not at_middle:
            return middle
        if (at_middle > 0) == (at_high > 0):
            high = middle
        else:
            low = middle
    return low


def null_vectors(matrix: np.ndarray, root: int, count: int) -> list[list[int]]:
    """``count`` orthogonal vectors, of length 2^SOLVE_BITS, that the matrix stretches by root / 2^ROOT_BITS."""
    n, one = len(matrix), 1 << SOLVE_BITS
    a = matrix.astype(object) << SOLVE_BITS
    a[np.diag_indices(n)] -= root << (SOLVE_BITS - ROOT_BITS)
    swaps, factors = [], []
    for k in range(n):
        pivot = max(range(k, n), key=lambda i: abs(a[i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1 :, k] << SOLVE_BITS) // a[k, k]
        a[k + 1 :, k:] -= factor[:, None] * a[k, k:] >> SOLVE_BITS
        swaps.append(pivot)
        factors.append(factor)

    def unit(v: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
        for f in found:
            v = v - (f * (int((f * v).sum()) >> SOLVE_BITS) >> SOLVE_BITS)
        return (v << SOLVE_BITS) // max(math.isqrt(int((v * v).sum())), 1)

    random, found = np.random.default_rng(1), []
    for _ in range(count):
        v = unit(random.integers(-(1 << 30), 1 << 30, n).astype(object) << SOLVE_BITS - 30, found)
        for _ in range(3):
            for k in range(n):
                v[[k, swaps[k]]] = v[[swaps[k], k]]
                v[k + 1 :] -= factors[k] * v[k] >> SOLVE_BITS
            for k in range(n - 1, -1, -1):
                v[k] = ((v[k] - (int((a[k, k + 1 :] * v[k + 1 :]).sum()) >> SOLVE_BITS)) << SOLVE_BITS) // a[k, k]
            # Scaled down first: the solution is as long as the root is exact.
            size = max(int(abs(x)).bit_length() for x in v)
            v = unit((v << SOLVE_BITS) >> size if size else v, found)
        found.append(v)
    return [[x / one for x in v] for v in found]


def principal_components(spark: SparkSession, scatter: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The largest positive eigenvalues of the scatter matrix and unit eigenvectors; one task row for each group of close roots."""
    roots = largest_roots(characteristic_polynomial(spark, scatter), count)
    groups: list[list[int]] = []
    for root in roots:
        if groups and (groups[-1][-1] - root) << 100 <= root:
            groups[-1].append(root)
        else:
            groups.append([root])
    if not groups:
        return [], np.zeros((0, len(scatter)))
    rows = [(k, str(g[0]), len(g)) for k, g in enumerate(groups)]
    tasks = spark.createDataFrame(rows, "place int, root string, size int").repartition(len(rows), "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = [null_vectors(scatter, int(r), n) for r, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(solved, pa.list_(pa.list_(pa.float64())))], names=["place", "vectors"])

    solved = sorted(tasks.mapInArrow(run, "place int, vectors array<array<double>>").collect())
    return [r / (1 << ROOT_BITS) for r in roots], np.array([v for row in solved for v in row.vectors])


def fit(distinct: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Fit on the vectors in ``__grid``, each given once; None without vectors."""
    first = distinct.select("__grid").first()
    if first is None:
        return None
    n, sums, squares = scatter_sums(distinct, len(first[0]))
    scatter = n * squares - np.outer(np.array(sums, object), np.array(sums, object))
    values, components = principal_components(distinct.sparkSession, scatter, count)
    trace = int(np.trace(scatter))
    return Whitening(n, sums, components, np.array(values) / n / n, np.array([v / trace for v in values]))


def _centred(rows: np.ndarray, fitted: Whitening) -> np.ndarray:
    """n times the difference from the mean, exact."""
    reach = fitted.n * (int(np.abs(rows).max(initial=0)) + 1) + max(map(abs, fitted.sums))
    wide = np.int64 if reach * reach * rows.shape[1] < 1 << 63 else object
    return fitted.n * rows.astype(wide) - np.array(fitted.sums, wide)


def _whiten(centred: np.ndarray, fitted: Whitening) -> np.ndarray:
    return (centred / fitted.n).astype(np.float64) @ fitted.components.T / np.sqrt(fitted.eigenvalues)


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity, measured on them."""
    n = len(fitted.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n + 1, n))
        for batch in batches:
            white = _whiten(_centred(_matrix(batch.column(0)), fitted), fitted)
            total[:n] += white.T @ white
            total[n] += white.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    sums = distinct.select("__grid").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.array([value for _, value in sorted(sums)]).reshape(n + 1, n) / fitted.n
    return float(np.abs(total[:n] - np.outer(total[n], total[n]) - np.eye(n)).max(initial=0))


def whiten(vectors: DataFrame, column: str = "embedding", count: int = COMPONENTS) -> tuple[DataFrame, Whitening | None, float]:
    """The valid rows with ``whitened`` (one value for each component) and ``deviation``; the fit; and its identity error.

    ``deviation`` is the squared distance from the mean on the grid, times n squared: exact, or null if too large for
    a long.  Columns of the input that have these names are replaced.
    """
    spark = vectors.sparkSession
    new = StructType().add("whitened", ArrayType(DoubleType())).add("deviation", "long")
    valid = grid_vectors(vectors, column)
    path = scratch_path(spark, "vectors")
    valid.select("__grid").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    fitted = fit(distinct, count)
    keep = [f for f in vectors.schema if f.name.lower() not in new.names]
    schema = StructType([*keep, *new])
    if fitted is None:
        return spark.createDataFrame([], schema), None, 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _centred(_matrix(batch.column(batch.num_columns - 1)), fitted)
            white = _whiten(centred, fitted)
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            distance = [d if d < 1 << 63 else None for d in (centred * centred).sum(axis=1).tolist()]
            columns = [batch.column(k) for k in range(len(keep))]
            columns += [pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    white = valid.select(*(f.name for f in keep), "__grid").mapInArrow(run, schema)
    return white, fitted, identity_error(distinct, fitted)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every component of every valid embedding, with the share of the variance that the component explains."""
    white, fitted, error = whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
    n, explained = (fitted.n, fitted.explained.tolist()) if fitted else (0, [])
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
