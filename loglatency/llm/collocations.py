"""Finding words that belong together: phrases far more frequent than their parts.

Counting every run of up to four words would shuffle many times the text, and
nearly all of them are rare.  So the frequent ones are found first:

1. Every n-gram is dealt to a part by its hash.  Each part merges the counts of
   all text slices into one Misra-Gries summary: when it outgrows its capacity,
   all counters are lowered alike and those at zero go.  The capacity exceeds
   the part's number of n-grams divided by the threshold, so no counter is
   lowered by as much as the threshold and every frequent n-gram survives.
2. The survivors are marked in a filter of bounded size.  A second pass over the
   texts counts exactly the n-grams that the filter lets through; the few rare
   ones among them fall out by their counts.
3. Phrases are scored against their parts, which are at least as frequent and
   therefore counted too.

Words are runs without spaces and tabs inside a piece of text, and pieces end at
``. , ; : ! ?`` and line breaks.  A-Z count as a-z.  Everything is counted per
language; texts without one are taken together as ``und``.  Null and empty texts
have no words.  Rows without an id count like others, repeated rows each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglatency.llm.hash_filter import FILTER_SCHEMA, HashFilter, mark, part_count, split_hashes
from loglatency.llm.text import BASE, mix, text_slices, words
from loglatency.session import new_work_dir

LONGEST = 4
THRESHOLD = 30
TOP = 2000
COVERED_PERCENT = 80

PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
BETWEEN_WORDS = PIECE_END.copy()
BETWEEN_WORDS[[0x09, 0x20]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32

PACKET_SCHEMA = "part int, packet boolean, mass long, hashes binary, counts binary"
COUNT_SCHEMA = "lang string, phrase string, n long"


def ngrams(data: np.ndarray, offsets: np.ndarray, language: np.ndarray):
    """All n-grams of the texts, by length: hashes, and first and last word.

    ``language`` has a number for each text that sets its n-grams apart.
    """
    hashes, start, end, bounds = words(data, offsets, fold_case=True, between=BETWEEN_WORDS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    piece = np.cumsum(PIECE_END[data])[start] + text  # both only rise
    rolling, found = language[text], []
    for size in range(1, LONGEST + 1):
        count = max(len(hashes) - size + 1, 0)
        rolling = rolling[:count] * np.uint64(BASE) + hashes[size - 1:]
        first = np.flatnonzero(piece[:count] == piece[size - 1:])
        found.append((mix(rolling[first]), first, first + size - 1))
    return [np.concatenate(column) for column in zip(*found)], start, end, bounds


def language_numbers(langs: pa.Array) -> np.ndarray:
    """A number for each text's language, the same in every task."""
    coded = langs.dictionary_encode()
    digests = [blake2b(name.encode(), digest_size=8).digest() for name in coded.dictionary.to_pylist()]
    return np.frombuffer(b"".join(digests), dtype=np.uint64)[coded.indices.to_numpy()]


class Summary:
    """A Misra-Gries summary that merges whole slices at a time."""

    def __init__(self, mass: int, threshold: int):
        self.capacity, self.threshold = mass // threshold + 1, threshold
        self.keys, self.counts = np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)
        self.lowered, self.waiting, self.size = 0, [], 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(self.capacity, 1 << 20):
            self.settle()

    def settle(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        if len(self.keys) > self.capacity:
            lower = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            on = self.counts > lower
            self.keys, self.counts = self.keys[on], self.counts[on] - lower
            self.lowered += int(lower)

    def survivors(self) -> np.ndarray:
        """Every key that may have reached the threshold, and all that have."""
        self.settle()
        return self.keys[self.counts + self.lowered >= self.threshold]


def frequent_ngrams(texts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``lang, phrase, n`` of every run of one to four words of ``texts`` (text,
    lang) that occurs at least ``threshold`` times; with a null phrase, the
    number of all words."""
    spark = texts.sparkSession
    texts = texts.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    parts = part_count(texts)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                hashes = np.sort(ngrams(data, offsets, language_numbers(rows.column("lang")))[0][0])
                first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
                counts = np.diff(np.append(first, len(hashes))).astype(np.int32)
                part, key = split_hashes(hashes[first], parts)
                order = np.argsort(part, kind="stable")
                part, key, counts = part[order], key[order], counts[order]
                cut = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
                if not len(cut):
                    continue
                found, mass, none = part[cut], np.add.reduceat(counts.astype(np.int64), cut), [None] * len(cut)
                for packet in (False, True):
                    packed = [[x.tobytes() for x in np.split(column, cut[1:])] if packet else none for column in (key, counts)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.int32()), pa.array([packet] * len(cut)), pa.array(mass),
                         *(pa.array(x, pa.binary()) for x in packed)], ["part", "packet", "mass", "hashes", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None

        def finished():
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([mark(summary.survivors(), parts)])],
                                              ["part", "bits"])

        for batch in batches:
            columns = [batch.column(c) for c in ("part", "packet", "mass", "hashes", "counts")]
            for at in range(batch.num_rows):
                number, packet, more = (c[at].as_py() for c in columns[:3])
                if number != part:
                    if summary:
                        yield finished()
                    part, mass, summary = number, 0, None
                if not packet:  # the masses come first, so the capacity is known before any count
                    mass += more
                    continue
                summary = summary or Summary(mass, threshold)
                summary.merge(np.frombuffer(columns[3][at].as_buffer(), dtype=np.uint32),
                              np.frombuffer(columns[4][at].as_buffer(), dtype=np.int32))
        if summary:
            yield finished()

    packets = texts.mapInArrow(summarize, PACKET_SCHEMA).repartition(parts, "part").sortWithinPartitions("part", "packet")
    frequent = HashFilter.collect(packets.mapInArrow(merge, FILTER_SCHEMA), parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                yield from count_slice(rows.column("lang"), data, offsets)

    def count_slice(langs, data, offsets):
        (hashes, first, last), start, end, bounds = ngrams(data, offsets, language_numbers(langs))
        on = frequent.may_hold(hashes)
        hashes, at, n = np.unique(hashes[on], return_index=True, return_counts=True)
        first, last = first[on][at], last[on][at]
        # Words joined by one space: each word with the byte after it, which is no part of a word.
        kept = ~BETWEEN_WORDS[data]
        text = np.where(kept, LOWER_CASE[data], 0x20).astype(np.uint8)
        kept[end[end < len(data)]] = True
        place = np.append(0, np.cumsum(kept))
        begin, size = place[start[first]], place[end[last]] - place[start[first]]
        phrase_offsets = np.append(0, np.cumsum(size)).astype(np.int32)
        phrases = text[kept][np.arange(phrase_offsets[-1]) + np.repeat(begin - phrase_offsets[:-1], size)]
        document = np.searchsorted(bounds, first, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(document)),
             pa.StringArray.from_buffers(len(size), pa.py_buffer(phrase_offsets), pa.py_buffer(phrases)), pa.array(n)],
            ["lang", "phrase", "n"])
        yield pa.RecordBatch.from_arrays(
            [langs, pa.nulls(len(langs), pa.string()), pa.array(np.diff(bounds))], ["lang", "phrase", "n"])

    return texts.mapInArrow(count, COUNT_SCHEMA).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= threshold) | F.col("phrase").isNull())


def collocations(texts: DataFrame, threshold: int = THRESHOLD, top: int = TOP) -> DataFrame:
    """The best phrases of each language of ``texts`` (text, lang).

    A phrase of two to four words that occurs a >= ``threshold`` times is cut in
    two wherever it can be; with parts that occur l and r times, the cut scores
    2000000 * a / (l + r), rounded down, and the lowest score counts.  A phrase
    is left out if a longer one that holds it has 80% of its occurrences.
    Returns ``lang, rank, phrase, a, l, r, n, score``, with n the number of all
    words of the language.
    """
    spark, path = texts.sparkSession, new_work_dir(texts.sparkSession, "frequent-phrases")
    frequent_ngrams(texts, threshold).withColumn("words", F.split("phrase", " ")).write.parquet(path)
    counted = spark.read.parquet(path)
    parts = counted.select("lang", "phrase", "n")
    phrases = counted.where("size(words) > 1").withColumnRenamed("n", "a")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("CAST(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) AS DECIMAL(38,0)) div "
                   "CAST(CAST(l AS DECIMAL(19,0)) + r AS DECIMAL(38,0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("size(words) > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> "
        "transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"CAST(100 AS DECIMAL(3,0)) * CAST(longer AS DECIMAL(19,0)) >= "
                     f"CAST({COVERED_PERCENT} AS DECIMAL(3,0)) * CAST(a AS DECIMAL(19,0))")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = (
        scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    )
    totals = parts.where("phrase IS NULL").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_query(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
