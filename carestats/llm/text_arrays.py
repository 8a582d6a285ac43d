"""Texts of an Arrow column as flat numpy arrays, and hashes of their words.

Working on the bytes of many texts at once keeps per-text Python work small. Blocks bound
the memory of a task: a text longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2_000_000
#: Odd 64-bit factors: the base of the rolling hash and the multipliers of the final mixing.
BASE, MIX_1, MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))

_byte = np.arange(256)
_upper = (_byte >= 65) & (_byte <= 90)
#: Each byte with A-Z in lower case.
LOWER = np.where(_upper, _byte + 32, _byte).astype(np.uint8)
#: Bytes of words: ASCII letters and digits, and every byte of a character beyond ASCII.
IN_WORD = (_byte >= 128) | _upper | ((_byte >= 97) & (_byte <= 122)) | ((_byte >= 48) & (_byte <= 57))


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts have about ``size`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def add_columns(docs: DataFrame, types: dict[str, str], compute: Callable[[pa.Array], list], column: str = "text") -> DataFrame:
    """``docs`` with the columns that ``compute`` makes of ``column``; any with these names are replaced."""
    kept, names = docs.drop(*types), list(types)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in types.items())).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, compute(batch[column]))], [*batch.schema.names, *names])

    return kept.mapInArrow(run, schema)


def runs_of(batches: Iterator[pa.RecordBatch], place: list[str]) -> Iterator[pa.Table]:
    """Sorted batches as one table for each run of equal values in the columns ``place``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[c].to_numpy() for c in place])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            here = tuple(values[:, a])
            if held and here != last:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(a, b - a))
            last = here
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end as the last entry.

    A null text counts as an empty one.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = (np.full(size, x, np.uint64) for x in (BASE, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, equal wherever the bytes are equal.

    Prefix sums of a polynomial modulo 2^64 give the hash of any span in constant time.
    """
    size = max(BLOCK_BYTES, 1 << int(len(flat)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.multiply(flat, up[: len(flat)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mixed((sums[ends] - sums[starts]) * down[np.minimum(starts, size - 1)])


def words(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words precede each text (total last)."""
    inside = np.zeros(len(flat) + 2, bool)
    inside[1:-1] = IN_WORD[flat]
    new_text = np.zeros(len(flat) + 1, bool)
    new_text[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and how many words precede each text (total last)."""
    flat, bounds = flat_bytes(texts)
    starts, ends, first = words(flat, bounds)
    return span_hashes(LOWER[flat], starts, ends), first
