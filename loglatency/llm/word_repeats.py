"""Removing passages of words that already stand earlier in the corpus.

A window is ``min_words`` consecutive words of one document.  Every word under
a window whose words also start earlier (in a document with a smaller id, or
earlier in the same document) is removed; windows are judged on the input, not
on what is left.

Documents are parsed in the relative Lempel-Ziv way: each stretch of text that
may be repeated is cut greedily into factors copied from the reference blocks
of earlier documents.  A factor of ``min_words`` or more is a repeat.  A greedy
factor can hide another that starts just before its end, so parsing goes on
with the windows that reach over each factor's boundary.  ``repeats`` brings
the stretches and their reference blocks together.

A null text has no words.  A row without an id covers no other document and
only loses what it repeats itself.  Repeated rows are each judged like one row
of that id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.llm.repeats import RANGE_BITS, Windows, covered_spans, find_repeats
from loglatency.llm.text import SubstringHasher, text_slices, words

MIN_WORDS = 20
KEPT_SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


class ReferenceIndex:
    """Blocks of words, indexed by every ``seed`` consecutive words.

    One place is kept for each seed: a copy found there may not be the longest,
    but the windows it leaves out are looked up next.
    """

    def __init__(self, seed: int):
        self.seed = seed
        self.places: dict[tuple, tuple[tuple, int]] = {}

    def add(self, block: tuple) -> None:
        for start in range(len(block) - self.seed + 1):
            self.places.setdefault(block[start:start + self.seed], (block, start))

    def factor(self, text: tuple, start: int) -> int:
        """Length of a copy of ``text`` from ``start``, extended as far as it goes; 0 below the seed."""
        block, at = self.places.get(text[start:start + self.seed], (None, 0))
        if block is None:
            return 0
        length = self.seed
        while start + length < len(text) and at + length < len(block) and text[start + length] == block[at + length]:
            length += 1
        return length


def copied_windows(text: tuple, reference: ReferenceIndex) -> list[int]:
    """Starts of the windows of ``text`` that the reference has too."""
    found, start = [], 0
    while start + reference.seed <= len(text):
        windows = max(reference.factor(text, start) - reference.seed + 1, 0)
        found.extend(range(start, start + windows))
        start += windows or 1  # the next window reaches over the factor's end
    return found


def shared_passages(anchors: np.ndarray, ids: np.ndarray, beside: np.ndarray, has: np.ndarray) -> np.ndarray:
    """Which windows around the anchors a smaller document has too.

    The stretch around an anchor is parsed against those of smaller documents
    with the same anchor; the anchor itself stands in it as one symbol.
    """
    reach = has.shape[1] - 1
    shared = np.zeros(has.shape, dtype=bool)
    first, last = has[:, ::-1].argmax(axis=1), reach - has.argmax(axis=1)
    order = np.lexsort((ids, anchors))
    reference, waiting, before = ReferenceIndex(reach + 1), [], order[0]
    for at in order.tolist():
        if anchors[at] != anchors[before]:
            reference, waiting = ReferenceIndex(reach + 1), []
        elif ids[at] != ids[before]:
            for block in waiting:
                reference.add(block)
            waiting = []
        row = beside[at].tolist()
        text = tuple([*row[first[at]:reach], None, *row[reach:reach + last[at]]])
        for start in copied_windows(text, reference):
            shared[at, reach - first[at] - start] = True
        waiting.append(text)
        before = at
    return shared


def repeated_in_document(values: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Starts of windows that already stand earlier in the same document."""
    windows = SubstringHasher(values).windows(length)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(doc[:len(windows)] == doc[length - 1:]) if len(windows) else np.empty(0, dtype=np.int64)
    order = np.lexsort((start, windows[start], doc[start]))
    sorted_doc, sorted_hash = doc[start][order], windows[start][order]
    again = np.zeros(len(start), dtype=bool)
    again[1:] = (sorted_doc[1:] == sorted_doc[:-1]) & (sorted_hash[1:] == sorted_hash[:-1])
    return start[order][again]


def word_symbols(data: np.ndarray, offsets: np.ndarray):
    hashes, _, _, bounds = words(data, offsets)
    return hashes, bounds, hashes


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document (doc_id, text): its number of words, how many were
    removed, and the words kept, joined by one space."""
    cut = Windows(length=min_words, anchor=min_words * 2 // 5)

    def keep(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                values, start, end, bounds = words(data, offsets)
                lists = rows.column("ranges")
                ranges = lists.flatten().to_numpy() + (bounds[pc.list_parent_indices(lists).to_numpy()] << RANGE_BITS)
                ranges = np.append(ranges, repeated_in_document(values, bounds, min_words) << RANGE_BITS)
                removed = np.zeros(len(values) + 1, dtype=np.int8)
                for a, b in zip(*covered_spans(ranges, min_words)):
                    removed[a:b] = 1
                text, left = data.tobytes(), removed[:-1] == 0
                kept = []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    on = left[a:b]
                    kept.append(b" ".join([text[i:j] for i, j in zip(start[a:b][on].tolist(), end[a:b][on].tolist())]))
                count, gone = np.diff(bounds), np.append(0, np.cumsum(removed))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(count), pa.array(gone[bounds[1:]] - gone[bounds[:-1]]),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return find_repeats(documents, word_symbols, cut, shared_passages).mapInArrow(keep, KEPT_SCHEMA)


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and hash of the rest, per document."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
