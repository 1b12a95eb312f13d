"""A filter of bounded size that tells which hashes may belong to a set.

The set is found in parts, each by a task of its own that marks its hashes in a
small bitmap.  All bitmaps together have ``FILTER_BITS`` bits at most, so they can
be sent to every task.  The filter never misses a hash of the set.  It lets others
through now and then, and more of them once the set outgrows its size, so whatever
uses it must get the same result with or without them.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglatency.llm.text import BASE, mix

PART_BYTES = 1 << 26  # text for each part, about
FILTER_BITS = 1 << 29  # 64 MB
BITS_EACH = 16  # for each hash of the set, while the filter is below that size
FILTER_SCHEMA = "part int, bits binary"


def part_count(texts: DataFrame) -> int:
    """The number of parts for the hashes of ``texts`` (text)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))


def split_hashes(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's part, and the 32 bits that tell it from others there."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), hashes.astype(np.uint32)


def _places(keys: np.ndarray, bits) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each key in its part's bitmap of ``bits`` bits, a power of two."""
    mixed, last = mix(keys.astype(np.uint64) + np.uint64(BASE)), np.asarray(bits - 1, dtype=np.uint64)
    return (mixed & last).astype(np.int64), ((mixed >> np.uint64(32)) & last).astype(np.int64)


def mark(keys: np.ndarray, parts: int) -> bytes:
    """The bitmap of one of ``parts`` parts."""
    bits = 8
    while bits < BITS_EACH * len(keys) and 2 * bits * parts <= FILTER_BITS:
        bits *= 2
    marked = np.zeros(bits, dtype=bool)
    for place in _places(keys, bits):
        marked[place] = True
    return np.packbits(marked, bitorder="little").tobytes()


class HashFilter:
    """The bitmaps of all parts, as sent to the tasks."""

    def __init__(self, marked: Broadcast, parts: int):
        self.marked, self.parts, self._loaded = marked, parts, None

    @classmethod
    def collect(cls, bitmaps: DataFrame, parts: int) -> HashFilter:
        """Gathers the bitmaps (part, bits)."""
        found = {r.part: r.bits for r in bitmaps.collect()}
        return cls(bitmaps.sparkSession.sparkContext.broadcast(found), parts)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Which of ``hashes`` may belong to the set."""
        if self._loaded is None:
            marked = [self.marked.value.get(part, b"\0") for part in range(self.parts)]
            sizes = 8 * np.array([len(m) for m in marked])
            self._loaded = sizes, np.cumsum(sizes) - sizes, np.frombuffer(b"".join(marked), dtype=np.uint8)
        sizes, starts, bits = self._loaded
        part, key = split_hashes(hashes, self.parts)
        on = np.ones(len(hashes), dtype=bool)
        for place in _places(key, sizes[part]):
            place += starts[part]
            on &= (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return on
