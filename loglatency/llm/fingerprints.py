"""Text fingerprints that tell how far apart two texts are in edits.

Order MinHash: every run of ``RUN`` characters is numbered by its occurrence, so
that repeats count.  Each of many hash functions selects the ``PICKED`` runs with
the smallest hashes; these are put back into the order in which they stand in the
text and hashed together.  Two texts agree in such a number if they share the
same runs in the same order, so moved text lowers the likeness as well as
replaced text does.

Equal texts have equal fingerprints.  A text shorter than a run is one run by
itself; null counts as empty, and empty texts are like each other only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from loglatency.llm.text import BASE, mix

RUN = 9
PICKED = 2
NUMBERS = 128
STEP = 4096  # runs hashed at once, few enough to stay in the processor's cache
DIGITS = 4  # hexadecimal digits of each number

MULTIPLIERS = np.random.default_rng(20250117).integers(0, 1 << 31, size=(NUMBERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
TAKEN = np.uint32(0xFFFFFFFF)


def numbered_runs(text: str) -> np.ndarray:
    """A hash of every run of characters together with its occurrence number."""
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    size = min(RUN, len(characters))
    runs = np.zeros(len(characters) - size + 1 if size else 0, dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + characters[k:len(runs) + k]
    # Sorted by hash, then place: the last bits of each hash give way to its place.
    last = np.uint64((1 << len(runs).bit_length()) - 1)
    ordered = np.sort((mix(runs) & ~last) | np.arange(len(runs), dtype=np.uint64))
    place, ordered = (ordered & last).astype(np.int64), ordered & ~last
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(runs)])
    occurrence = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    numbered = np.empty_like(runs)
    numbered[place] = runs[place] + occurrence.astype(np.uint64)
    return mix(numbered)


def smallest_places(runs: np.ndarray) -> np.ndarray:
    """For each hash function, the places of the runs with the smallest hashes."""
    short, row, found = (runs >> np.uint64(32)).astype(np.uint32), np.arange(NUMBERS), []
    for start in range(0, len(short), STEP):
        hashes = MULTIPLIERS * short[None, start:start + STEP]
        for _ in range(min(PICKED, hashes.shape[1])):
            place = hashes.argmin(axis=1)
            found.append(place + start)
            hashes[row, place] = TAKEN
    places = np.stack(found, axis=1)
    if places.shape[1] > PICKED:
        best = np.argsort(MULTIPLIERS * short[places], axis=1, kind="stable")[:, :PICKED]
        places = np.take_along_axis(places, best, axis=1)
    return places


def fingerprint(text: str) -> str:
    """``NUMBERS`` numbers of ``DIGITS`` hexadecimal digits each."""
    if not text:
        return "0" * DIGITS * NUMBERS
    runs = numbered_runs(text)
    together = np.zeros(NUMBERS, dtype=np.uint64)
    for place in np.sort(smallest_places(runs), axis=1).T:
        together = mix(together * np.uint64(BASE) + runs[place])
    return (together >> np.uint64(64 - 4 * DIGITS)).astype(">u8").view(np.uint8).reshape(NUMBERS, 8)[:, -DIGITS // 2:].tobytes().hex()


def likeness(one: str, other: str) -> float:
    """The share of numbers in which two fingerprints agree, from 0 to 1."""
    agree = np.frombuffer(bytes.fromhex(one), dtype=np.uint16) == np.frombuffer(bytes.fromhex(other), dtype=np.uint16)
    return float(agree.mean())


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds the fingerprint of each text column of ``columns``, under the name
    given for it.  Other columns stay as they are."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = zip(*(part.column(c).to_pylist() for c in columns))
                found = zip(*[[fingerprint(text or "") for text in row] for row in texts])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(column, pa.string()) for column in found)], [*part.schema.names, *columns.values()])

    return rows.mapInArrow(add, StructType([*rows.schema, *(StructField(name, StringType()) for name in columns.values())]))
