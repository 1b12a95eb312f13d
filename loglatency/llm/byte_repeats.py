"""Removing byte strings that an earlier document already has.

Every byte covered by a ``min_bytes``-byte string that also starts in a
document with a smaller id is removed; strings are judged on the input, not on
what is left, and never cross documents.  Candidate regions come from
``repeats``; equal strings among them are found on sorted suffixes, whose
intervals are extended to the left breadth-first, byte by byte, as on a
Burrows-Wheeler transform.  The search stops at ``min_bytes``: rows not told
apart by then share that many bytes.

A null text counts as empty.  A row without an id keeps all its bytes and
covers no other.  Repeated rows are each judged like one row of that id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.llm.repeats import Windows, covered_spans, find_repeats
from loglatency.llm.text import BYTE_VALUES, text_slices

MIN_BYTES = 50
KEPT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def classes(*columns: np.ndarray) -> np.ndarray:
    """Numbers the distinct rows of ``columns``."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), dtype=bool)
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(new)
    return number


def shared_strings(anchors: np.ndarray, ids: np.ndarray, beside: np.ndarray, has: np.ndarray) -> np.ndarray:
    """Which strings around the anchors a smaller document has too.

    Only the suffixes that start at an anchor are sorted.  Extending them to
    the left by one byte at a time, the byte that the Burrows-Wheeler transform
    holds for the row splits each interval of equal strings; the right end is
    given up at the same pace, so that after each step the intervals are those
    of all strings of the full length that start k bytes before an anchor.
    """
    reach = has.shape[1] - 1
    before, after = beside[:, :reach], beside[:, reach:]
    order = np.lexsort([*after.T[::-1], anchors])
    anchors, ids, before, after, has = anchors[order], ids[order], before[order], after[order], has[order]
    apart = np.ones(len(order), dtype=np.int64)  # common bytes after the anchor with the row before, or -1
    differs = after[1:] != after[:-1]
    apart[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), reach)
    apart[1:][anchors[1:] != anchors[:-1]] = -1
    apart[:1] = -1
    left = np.cumsum(apart < 0)
    shared = np.zeros(has.shape, dtype=bool)
    for k in range(reach + 1):
        if k:
            left = classes(before[:, reach - k], left)
        interval = classes(np.cumsum(apart < reach - k), left)
        smallest = np.full(len(order), np.iinfo(np.int64).max)
        np.minimum.at(smallest, interval[has[:, k]], ids[has[:, k]])
        shared[order, k] = smallest[interval] < ids
    return shared


def byte_symbols(data: np.ndarray, offsets: np.ndarray):
    return BYTE_VALUES[data], offsets, data


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per document (doc_id, text): its size, the removed spans and the bytes kept."""
    cut = Windows(length=min_bytes, anchor=min_bytes // 3)

    def keep(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                text, spans, kept = data.tobytes(), [], []
                for ranges, start, end in zip(rows.column("ranges"), offsets[:-1].tolist(), offsets[1:].tolist()):
                    if not ranges.is_valid:
                        spans.append([])
                        kept.append(text[start:end])
                        continue
                    first, last = covered_spans(ranges.values.to_numpy(), min_bytes)
                    spans.append([{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist())])
                    kept.append(b"".join([text[start + a:start + b] for a, b in
                                          zip([0, *last.tolist()], [*first.tolist(), end - start])]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(spans, SPANS), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "removed", "kept"])

    return find_repeats(documents, byte_symbols, cut, shared_strings).mapInArrow(keep, KEPT_SCHEMA)


def repeated_bytes_query(spark: SparkSession, root: str) -> DataFrame:
    """Size, removed bytes, removed spans and hash of the rest, per document."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
