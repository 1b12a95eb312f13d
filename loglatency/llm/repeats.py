"""Finding windows of a text that also start in an earlier document.

A window is ``length`` consecutive symbols (bytes or words) of one document.
Shipping every window would cost many times the text, so windows are handled
in runs:

1. Each window picks an anchor inside itself by its content alone, so equal
   windows pick the same anchor.  Neighbouring windows with the same anchor
   form a run.  One row per run is shuffled, by the hash of the anchor's symbols.
2. A run that a document with a smaller id has too is covered as a whole.
   What is left is the first copy of each run.  Where one anchor has several
   different runs, these may still share single windows.
3. Only for those, the run's symbols are fetched and compared exactly, by the
   method the caller gives.  An anchor with more than ``CROWD`` runs, such as one
   in a line that many documents share, is too much for one task: its windows
   are hashed one by one and the first document of each is found by aggregation.
4. The covered windows go back to their documents.

Rows without an id take no part in the search and have nothing removed.  Different
texts of one id don't cover each other; equal rows are each judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglatency.llm.text import SubstringHasher, as_signed, text_slices, whole_groups
from loglatency.session import new_work_dir

# Symbols of one slice: (values for hashing, offsets of each document, stored form).
Symbols = tuple[np.ndarray, np.ndarray, np.ndarray]

# A range of window starts in one document is kept in one number:
# first << 12 | (anchor - first) << 6 | (last - first).
RANGE_BITS, ANCHOR_BITS, LOW = 12, 6, 63
# Equal runs are found by their hashes alone, so these are kept in full.
RUN_SCHEMA = "anchor long, run long, range long"
EXCERPT_SCHEMA = "anchor long, range long, excerpt binary"
RANGE_SCHEMA = "range long"
WINDOW_SCHEMA = "range long, window long"

# Runs of one anchor that are compared in one task.
CROWD = 50_000


@dataclass(frozen=True)
class Windows:
    """How windows are cut: their length, and that of the anchor, the stretch
    of a window with the smallest hash.  They may differ by 63 at most."""

    length: int
    anchor: int

    @property
    def spread(self) -> int:
        return self.length - self.anchor + 1


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    size, step = len(x) - width + 1, 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:size], x[width - step:width - step + size])


def find_runs(values: np.ndarray, offsets: np.ndarray, cut: Windows):
    """Runs of windows with one anchor: document number, range, anchor hash and run hash."""
    n = len(values)
    if n < cut.length:
        nothing = np.empty(0, dtype=np.int64)
        return nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64)
    hasher, bits = SubstringHasher(values), np.uint64(n.bit_length())
    hashes = hasher.windows(cut.anchor)
    placed = (hashes >> bits) << bits
    placed |= np.arange(len(placed), dtype=np.uint64)
    anchor = sliding_min(placed, cut.spread)
    anchor &= (np.uint64(1) << bits) - np.uint64(1)
    new = np.ones(len(anchor) + 1, dtype=bool)
    np.not_equal(anchor[1:], anchor[:-1], out=new[1:-1])
    # Windows that reach into the next document are runs of their own, dropped here.
    edges = np.concatenate([offsets[1:], offsets[1:] - cut.length + 1])
    new[edges[(edges >= 0) & (edges < len(new))]] = True
    edge = np.flatnonzero(new)
    first, last = edge[:-1], edge[1:] - 1
    doc = np.searchsorted(offsets, first, side="right") - 1
    whole = last + cut.length <= offsets[doc + 1]
    doc, first, last = doc[whole], first[whole], last[whole]
    anchor = anchor[first].astype(np.int64)
    ranges = ((first - offsets[doc]) << RANGE_BITS) | ((anchor - first) << ANCHOR_BITS) | (last - first)
    return doc, ranges, hashes[anchor], hasher(first, last + cut.length)


def covered_spans(ranges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the symbols under the windows of ``ranges``, merged."""
    ranges = np.sort(ranges)
    start = ranges >> RANGE_BITS
    end = np.maximum.accumulate(start + (ranges & LOW) + length)
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1])) if len(start) else np.empty(0, dtype=np.int64)
    return start[new], end[np.append(new[1:], len(start)) - 1] if len(start) else new


def surroundings(stored: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, cut: Windows) -> np.ndarray:
    """The symbols beside each anchor, as far as its windows reach; 0 beyond.

    One row per anchor: ``spread - 1`` symbols before it, then as many after it.
    """
    side = np.arange(cut.spread - 1)
    place = np.concatenate([side - len(side), side + cut.anchor])[None, :] + anchor[:, None]
    inside = (place >= first[:, None]) & (place < last[:, None] + cut.length)
    return np.where(inside, stored[np.where(inside, place, 0)], 0).astype(stored.dtype)


def find_repeats(documents: DataFrame, symbols: Callable[..., Symbols], cut: Windows, compare: Callable) -> DataFrame:
    """The texts of ``documents`` (doc_id, text) with ``ranges``: the ranges of
    their windows that also start in a document with a smaller id.

    ``symbols`` turns a slice of text into symbols.  ``compare(anchors, ids,
    beside, has)`` gets anchors with their documents' ids, the symbols beside
    them and, for each k, whether there is a window starting k symbols before
    the anchor; it returns which of these windows a smaller document has too.
    """
    text, keys = _keyed_texts(documents.where("doc_id IS NOT NULL"))
    key_schema = "".join(f"{k} long, " for k in keys)

    def owners(rows: pa.RecordBatch, doc: np.ndarray) -> list[pa.Array]:
        return [rows.column(k).take(pa.array(doc)) for k in keys]

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                values, bounds, _ = symbols(data, offsets)
                doc, ranges, anchor, run = find_runs(values, bounds, cut)
                yield pa.RecordBatch.from_arrays(
                    [*owners(rows, doc), as_signed(anchor), as_signed(run), pa.array(ranges)],
                    [*keys, "anchor", "run", "range"])

    def cut_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                _, bounds, stored = symbols(data, offsets)
                asked = rows.column("asked")
                doc, asked = pc.list_parent_indices(asked).to_numpy(), asked.flatten()
                ranges = asked.field("range").to_numpy()
                first = bounds[doc] + (ranges >> RANGE_BITS)
                beside = surroundings(stored, first + ((ranges >> ANCHOR_BITS) & LOW), first, first + (ranges & LOW), cut)
                width = beside.shape[1] * beside.itemsize
                packed = pa.Array.from_buffers(pa.binary(width), len(beside), [None, pa.py_buffer(beside.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [*owners(rows, doc), asked.field("anchor"), pa.array(ranges), packed.cast(pa.binary())],
                    [*keys, "anchor", "range", "excerpt"])

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                values, bounds, _ = symbols(data, offsets)
                hashes, crowded = SubstringHasher(values).windows(cut.length), rows.column("crowded")
                ranges, doc = crowded.flatten().to_numpy(), pc.list_parent_indices(crowded).to_numpy()
                count = (ranges & LOW) + 1
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                doc, start = np.repeat(doc, count), np.repeat(ranges >> RANGE_BITS, count) + step
                yield pa.RecordBatch.from_arrays(
                    [*owners(rows, doc), pa.array(start << RANGE_BITS), as_signed(hashes[bounds[doc] + start])],
                    [*keys, "range", "window"])

    def compare_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = symbols(np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))[2].dtype
        for group in whole_groups(batches, "anchor"):
            ids, ranges, anchors = (group.column(c).to_numpy() for c in ("doc_id", "range", "anchor"))
            beside = np.frombuffer(b"".join(group.column("excerpt").to_pylist()), dtype=kind).reshape(len(ids), -1)
            ahead = (ranges >> ANCHOR_BITS) & LOW
            back = np.arange(cut.spread)[None, :]
            has = (back <= ahead[:, None]) & (back >= (ahead - (ranges & LOW))[:, None])
            row, k = np.nonzero(compare(anchors, ids, beside, has) & has)
            start = (ranges[row] >> RANGE_BITS) + ahead[row] - k
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(group.column(k).to_numpy()[row]) for k in keys), pa.array(start << RANGE_BITS)], [*keys, "range"])

    runs = text.mapInArrow(cut_runs, key_schema + RUN_SCHEMA).repartition("anchor")
    same_anchor = Window.partitionBy("anchor")
    same_run = Window.partitionBy("anchor", "run").orderBy("doc_id")
    path = new_work_dir(documents.sparkSession, "repeated-runs")
    runs.select(
        *keys, "anchor", "range",
        (F.first("doc_id").over(same_run) < F.col("doc_id")).alias("whole"),
        (F.min("run").over(same_anchor) < F.max("run").over(same_anchor)).alias("several"),
        (F.count("*").over(same_anchor) > CROWD).alias("crowd"),
    ).where("whole OR several").select(
        *keys, F.when(~F.col("whole"), F.col("anchor")).alias("anchor"), "range", "whole", "crowd").write.parquet(path)
    found = documents.sparkSession.read.parquet(path)
    # What is joined with the texts grows with them, so it is never sent to every task.
    asked = found.where("NOT whole AND NOT crowd").groupBy(*keys).agg(F.collect_list(F.struct("anchor", "range")).alias("asked"))
    single = (
        text.join(asked.hint("merge"), keys).mapInArrow(cut_excerpts, key_schema + EXCERPT_SCHEMA)
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare_excerpts, key_schema + RANGE_SCHEMA)
    )
    ranges = found.where("whole").select(*keys, "range").unionAll(single)
    crowded = found.where("NOT whole AND crowd")
    if not crowded.isEmpty():
        # Part of the same plan as the joins above and below, so the texts are shuffled once for all of them.
        windows = text.join(crowded.groupBy(*keys).agg(F.collect_list("range").alias("crowded")).hint("merge"), keys).mapInArrow(
            hash_windows, key_schema + WINDOW_SCHEMA)
        first = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
        ranges = ranges.unionAll(windows.join(first, "window").where("first < doc_id").select(*keys, "range"))
    marked = text.join(ranges.groupBy(*keys).agg(F.collect_list("range").alias("ranges")).hint("merge"), keys, "left").select(
        "doc_id", "text", "ranges")
    without_id = documents.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast("array<long>").alias("ranges"))
    return marked.unionAll(without_id)


def _keyed_texts(documents: DataFrame) -> tuple[DataFrame, list[str]]:
    """The texts and the columns that tell them apart: their id, and their hash
    too if any id has several texts."""
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = documents.select("doc_id", "text")
    several = texts.groupBy("doc_id").agg(F.min(version).alias("least"), F.max(version).alias("most")).where("least != most")
    return (texts, ["doc_id"]) if several.isEmpty() else (texts.withColumn("version", version), ["doc_id", "version"])
