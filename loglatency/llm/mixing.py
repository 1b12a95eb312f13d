"""Mixing documents of several domains to target shares of tokens.

1. A classifier learns domains from a labelled table and gives every document
   a probability for each domain (soft membership).  It reads the words that
   tell the domains apart best, and a few shares of characters and repeats.
2. Every document gets a rate, how often it is to be used.  The rates are
   fitted by projected gradient descent on the squared distance between each
   domain's expected tokens and its target, plus a small pull towards a rate of
   one.  A step needs only the domains' totals, so the rates themselves are
   never gathered: each task repeats the few steps for its own documents.

The classifier is fitted on a bounded sample (``TRAINING_ROWS`` per domain, none
over ``TRAINING_BYTES`` long); totals and rates cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from loglatency.llm.text import text_slices, words
from loglatency.session import new_work_dir

TRAINING_ROWS = 2000
TRAINING_BYTES = 20_000
TOLD_WORDS = 400
STEPS = 40
PULL = 1e-3
TARGETS = {"clean": 0.97, "low": 0.03, "toxic": 0.0}
MEMBER_FIELDS = [StructField("n_tokens", LongType()), StructField("membership", ArrayType(DoubleType()))]


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and each text's offset."""
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.append(0, np.cumsum([len(t) for t in texts]))


class DomainModel:
    """Softmax regression on telling words and character shares."""

    def __init__(self, domains: list[str]):
        self.domains = domains
        self.told = np.empty(0, dtype=np.uint64)
        self.weights = np.zeros((4, len(domains)))

    def features(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of words, and features, of each text."""
        hashes, _, _, bounds = words(data, offsets, fold_case=True)
        count, size = np.diff(bounds), np.maximum(np.diff(offsets), 1)
        doc = np.repeat(np.arange(len(count)), count)
        found = np.zeros((len(count), 4 + len(self.told)))
        found[:, 0] = 1
        if len(self.told):
            maybe = np.zeros(1 << 16, dtype=bool)
            maybe[(self.told >> np.uint64(48)).astype(np.int64)] = True
            hit = np.flatnonzero(maybe[(hashes >> np.uint64(48)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.told, hashes[hit]), len(self.told) - 1)
            exact = self.told[at] == hashes[hit]
            found[doc[hit[exact]], 4 + at[exact]] = 1
        for column, low, high in ((1, ord("A"), ord("Z")), (2, 0x21, 0x2F)):
            inside = np.append(0, np.cumsum((data >= low) & (data <= high)))
            found[:, column] = 10 * (inside[offsets[1:]] - inside[offsets[:-1]]) / size
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1]))
        found[:, 3] = 10 * np.bincount(doc[again], minlength=len(count)) / np.maximum(count, 1)
        return count, found

    def membership(self, features: np.ndarray) -> np.ndarray:
        odds = features @ self.weights
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def fit(self, texts: list[bytes], domain: np.ndarray, share: np.ndarray) -> None:
        parts = [(start, *join_texts(texts[start:start + 100])) for start in range(0, len(texts), 100)]
        present = []  # each text's distinct words, with its domain
        for start, data, offsets in parts:
            hashes, _, _, bounds = words(data, offsets, fold_case=True)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                own = np.unique(hashes[a:b])
                present.append((own, np.full(len(own), domain[start + i])))
        word, number = np.unique(np.concatenate([p[0] for p in present]), return_inverse=True)
        seen = np.zeros((len(word), len(self.domains)))
        np.add.at(seen, (number, np.concatenate([p[1] for p in present])), 1)
        size = np.bincount(domain, minlength=len(self.domains))
        expected = seen.sum(axis=1, keepdims=True) * size / size.sum()
        told = ((seen - expected) ** 2 / (expected + 1)).sum(axis=1)  # one more, so that rare words don't count for much
        self.told = np.sort(word[np.argsort(-told, kind="stable")[:TOLD_WORDS]])
        features = np.concatenate([self.features(data, offsets)[1] for _, data, offsets in parts])
        self.weights = np.zeros((features.shape[1], len(self.domains)))
        target = np.eye(len(self.domains))[domain]
        square = np.full_like(self.weights, 1e-8)
        for _ in range(300):
            slope = features.T @ (self.membership(features) - target) / len(texts) + 1e-4 * self.weights
            square += slope * slope
            self.weights -= 0.3 * slope / np.sqrt(square)
        self.weights[0] += np.log(share) - np.log(np.maximum(size, 1) / len(texts))


def fit_domains(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DomainModel:
    """Learns the domains of those ``documents`` that ``labelled`` (doc_id, domain) has."""
    known = labelled.select("doc_id", "domain").where(F.col("domain").isin(domains)).join(
        documents.select("doc_id"), "doc_id", "left_semi")
    counts = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    drawn = None
    for name in domains:
        part = known.where(F.col("domain") == name).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
        drawn = part if drawn is None else drawn.unionAll(part)
    text = documents.select("doc_id", "text").where(F.octet_length("text").between(1, TRAINING_BYTES))
    sample = text.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "domain").toArrow().sort_by("doc_id")
    model = DomainModel(domains)
    share = np.array([counts.get(name, 0) + 1.0 for name in domains])
    if sample.num_rows:
        number = np.array([domains.index(d) for d in sample.column("domain").to_pylist()])
        model.fit([t.encode() for t in sample.column("text").to_pylist()], number, share / share.sum())
    return model


def rates(membership: np.ndarray, slopes: list[np.ndarray], highest: float) -> tuple[np.ndarray, np.ndarray]:
    """Each document's rate after the steps taken so far, and where the next
    slope is to be measured (accelerated projected gradient descent)."""
    rate = ahead = np.ones(len(membership))
    for step, slope in enumerate(slopes):
        moved = np.clip(ahead - (membership @ slope + PULL * (ahead - 1)) / (1 + PULL), 0, highest)
        ahead = moved + step / (step + 3) * (moved - rate)
        rate = moved
    return rate, ahead


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], carried: tuple[str, ...] = ("doc_id",),
        highest_rate: float = np.inf) -> DataFrame:
    """Per document (doc_id, text): its ``carried`` columns, ``n_tokens``
    (words), ``membership`` (a probability for each domain of ``targets``, in
    its order) and ``rate``.

    Targets are shares of tokens.  They are scaled so that the domain with the
    largest target is used once over.  A domain without documents is missed by
    its whole target.  Rates are at least 0, and at most ``highest_rate``: a
    domain that would need more than that misses its target.

    A null or wordless text has no tokens and doesn't weigh, but has a rate.
    Repeated rows and rows without an id each count as a document.  With no
    labelled text, all documents belong to all domains alike.
    """
    spark, names = documents.sparkSession, list(targets)
    model = fit_domains(documents, labelled, names)
    member_schema = StructType([*documents.select(*carried).schema.fields, *MEMBER_FIELDS])

    def belong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                count, features = model.features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in carried), pa.array(count),
                     pa.array(list(model.membership(features)), pa.list_(pa.float64()))],
                    [*carried, "n_tokens", "membership"])

    path = new_work_dir(spark, "memberships")
    documents.select(*dict.fromkeys([*carried, "text"])).mapInArrow(belong, member_schema).write.parquet(path)
    members = spark.read.parquet(path)

    def totals(slopes: list[np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(names))
            for batch in batches:
                membership = batch.column("membership").flatten().to_numpy().reshape(-1, len(names))
                total += (rates(membership, slopes, highest_rate)[1] * batch.column("n_tokens").to_numpy()) @ membership
            yield pa.RecordBatch.from_pydict({"domain": pa.array(range(len(names)), pa.int32()), "tokens": total})

        sums = members.select("n_tokens", "membership").mapInArrow(add, "domain int, tokens double").groupBy("domain").agg(F.sum("tokens").alias("tokens"))
        found = {r["domain"]: r["tokens"] for r in sums.collect()}
        return np.array([found.get(i, 0.0) for i in range(len(names))])

    present = totals([])
    target = np.array([targets[name] for name in names])
    largest = int(target.argmax())
    target = target * present[largest] / target[largest]
    slopes: list[np.ndarray] = []
    now = present
    for _ in range(STEPS if present.sum() else 0):
        slopes.append((now - target) / present.sum())
        now = totals(slopes)
        if np.abs((now - target) / present.sum() - slopes[-1]).max() < 1e-5:
            break

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            membership = batch.column("membership").flatten().to_numpy().reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates(membership, slopes, highest_rate)[0])], [*batch.schema.names, "rate"])

    return members.mapInArrow(rate, StructType([*member_schema.fields, StructField("rate", DoubleType())]))


def label_domains(labels: DataFrame) -> DataFrame:
    """Domains of labelled documents: toxic, low (quality 0) or clean."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low")
                         .when(F.col("quality") == 1, "clean").alias("domain"))


def mixed_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Memberships and rates that bring all documents to the target shares."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return mix(documents, label_domains(spark.read.parquet(f"{root}/labels.parquet")), TARGETS)
