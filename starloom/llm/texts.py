"""Whole texts as flat numpy arrays, worked on a few megabytes at a time inside Spark tasks.

Spark hands a task Arrow batches of rows.  ``map_texts`` cuts each batch into
blocks of about a megabyte of text, so memory does not follow the batch size,
and calls a function on the block's texts.  A single longer text makes a block
of its own.  The array helpers find words and hash them without a Python loop
over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def column_name(columns: Sequence[str], name: str) -> str:
    """The column as the frame spells it; Spark compares names without regard to case."""
    return next(c for c in columns if c.lower() == name.lower())


def blocks(batch: pa.RecordBatch, text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``limit`` text bytes, or of one row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()


def map_texts(
    docs: DataFrame,
    work: Callable[[list[bytes | None]], Mapping[str, object]],
    fields: Sequence[StructField],
    keep: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add the columns that ``work`` computes from each block of texts.

    ``work`` takes the UTF-8 texts (None where null) and returns one array per
    field.  ``keep`` names the columns to carry over (all when None).  A carried
    column whose name a new field takes is replaced by that field.
    """
    text = column_name(docs.columns, text)
    new = {f.name.lower() for f in fields}
    keep = [column_name(docs.columns, c) for c in (docs.columns if keep is None else keep)]
    keep = [c for c in keep if c.lower() not in new]
    schema = StructType([docs.schema[c] for c in keep] + list(fields))
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        for batch in batches:
            for part in blocks(batch, text):
                made = work(text_bytes(part.column(part.schema.get_field_index(text))))
                arrays = [part.column(part.schema.get_field_index(c)) for c in keep]
                arrays += [pa.array(made[n], out.field(n).type) for n in names]
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *names])

    return docs.select(*{c: None for c in [*keep, text]}).mapInArrow(run, schema)


def flatten(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each closed by a newline, and where each starts (one more entry: the end)."""
    texts = [t or b"" for t in texts]
    flat = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8) if texts else np.zeros(0, np.uint8)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return flat, starts


def runs(separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches between separators; the last byte must be one."""
    if not len(separator):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.flatnonzero(separator[1:] != separator[:-1]) + 1
    if not separator[0]:
        edges = np.concatenate([[0], edges])
    return edges[0::2], edges[1::2]


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _MULTIPLIER if kind == "up" else pow(_MULTIPLIER, -1, 2**64)
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of any byte spans of one array, from prefix sums: equal spans have equal hashes."""

    def __init__(self, flat: np.ndarray):
        self.sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[flat] * _power("up", len(flat))[: len(flat)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * _power("down", len(self.sums))[starts])


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``, which may be equal."""
    if values.dtype.kind == "f":  # differences of running sums would depend on the texts before
        return np.bincount(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), values, len(bounds) - 1)
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
