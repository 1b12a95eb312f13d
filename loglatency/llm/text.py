"""Words, substring hashes and batches over Arrow text columns, in numpy.

Texts are read as UTF-8 bytes.  Substring hashes are 64-bit: a polynomial over
randomly drawn symbol values, mixed at the end, so that equal substrings have
equal hashes wherever they stand and different ones collide only by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once; a longer document is taken alone.
SLICE_BYTES = 1 << 19

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

BYTE_VALUES = np.random.default_rng(20240611).integers(1, 1 << 63, size=256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SubstringHasher:
    """Hashes of any substrings of one sequence of 64-bit symbol values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(BASE, len(values)), out=self.sums[1:])
        self.shift = _power_table(INVERSE, len(values) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all windows of ``length`` symbols."""
        if len(self.sums) <= length:
            return np.empty(0, dtype=np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.shift[:-length])


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts a batch into slices of bounded text size.

    Yields the slice's rows, their texts' bytes one after another, and the
    offsets of each text in them.  A null text counts as empty.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield batch.slice(row, end - row), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, between: np.ndarray = SPACE):
    """The words of the texts in ``data``: what stands between the bytes that
    ``between`` marks, by default ``[^\\x20\\x09-\\x0D]+``.

    Returns each word's hash, its start and end in ``data``, and the offsets of
    each text's words.  With ``fold_case``, A-Z count as a-z.
    """
    inside = ~between[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    ends_at = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[filled] = inside[filled]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[ends_at] = inside[ends_at]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hasher = SubstringHasher((FOLDED_VALUES if fold_case else BYTE_VALUES)[data])
    return hasher(start, end), start, end, np.searchsorted(start, offsets)


def as_signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed integers that Spark holds."""
    return pa.array(x.view(np.int64))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 20000) -> Iterator[pa.Table]:
    """Tables that never split a group, from batches sorted (or clustered) by ``key``."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        if rows >= least_rows:
            same = pc.equal(keys, held[-1].column(key)[-1])
            cut = pc.index(same, pa.scalar(False)).as_py()
            if cut >= 0:
                held.append(batch.slice(0, cut))
                yield pa.Table.from_batches(held)
                held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
