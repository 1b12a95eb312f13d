"""Scoring text quality with a small byte-level convolutional network.

A document's bytes are cut into overlapping chunks that cover all of it.
Learned filters run over each chunk's embedded bytes and are max-pooled; the
pooled values' maximum and mean over all chunks are combined into one
probability.  Everything is numpy; only the text is ever an input.

The network is fitted on a bounded sample of labelled documents: at most
``TRAINING_ROWS`` of each label, none over ``TRAINING_BYTES`` long.  The share
of each label in all labelled rows then sets the network's prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.llm.text import text_slices

TRAINING_ROWS = 2000
TRAINING_BYTES = 20_000
STEPS, BATCH = 1500, 32
FOLDS = 5
THRESHOLD = 0.3

CHUNK, WIDTH, STRIDE = 512, 8, 2
CHANNELS, FILTERS = 4, 24
SCHEMA = "doc_id long, score double"


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of each text (at least one), and each text's first chunk."""
    stride = CHUNK - WIDTH + STRIDE
    count = np.maximum(-(-(np.diff(offsets) - WIDTH + STRIDE) // stride), 1)
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(count)), count)
    start = offsets[text] + (np.arange(count.sum()) - first[text]) * stride
    place = start[:, None] + np.arange(CHUNK)
    inside = place < offsets[text + 1][:, None]
    return np.where(inside, np.append(data, 0)[np.where(inside, place, len(data))], 0), first


class Network:
    """Byte embedding, filters, max-pooling over chunks, one logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.parameters = [
            rng.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
            rng.normal(0, (WIDTH * CHANNELS) ** -0.5, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, dtype=np.float32),
            np.zeros(2 * FILTERS, dtype=np.float32),
            np.zeros(1, dtype=np.float32),
        ]

    def pool(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each chunk, and where it was."""
        embedding, filters, shift = self.parameters[:3]
        embedded = embedding[pieces].reshape(len(pieces), -1)
        windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * CHANNELS, axis=1)[:, ::STRIDE * CHANNELS]
        response = np.ascontiguousarray(windows).reshape(-1, WIDTH * CHANNELS) @ filters
        response = response.reshape(len(pieces), -1, FILTERS)
        return np.maximum(response.max(axis=1) + shift, 0), response

    def features(self, pooled: np.ndarray, first: np.ndarray) -> np.ndarray:
        count = np.diff(np.append(first, len(pooled)))[:, None]
        return np.concatenate([np.maximum.reduceat(pooled, first), np.add.reduceat(pooled, first) / count], axis=1)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pieces, first = chunks(data, offsets)
        pooled = np.concatenate([self.pool(pieces[i:i + 128])[0] for i in range(0, len(pieces), 128)])
        weights, bias = self.parameters[3:]
        return 1 / (1 + np.exp(-(self.features(pooled, first) @ weights + bias[0]).astype(np.float64)))

    def gradients(self, pieces: np.ndarray, first: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss; only the pooled windows carry any."""
        embedding, filters, _, weights, bias = self.parameters
        pooled, response = self.pool(pieces)
        features = self.features(pooled, first)
        error = (1 / (1 + np.exp(-(features @ weights + bias[0]))) - label) / len(label)
        count = np.diff(np.append(first, len(pieces)))
        text = np.repeat(np.arange(len(first)), count)
        top = pooled == features[text, :FILTERS]
        back = error[text, None] * (weights[:FILTERS] * top + weights[FILTERS:] / count[text, None]) * (pooled > 0)
        piece, which = np.nonzero(back)
        at = response.argmax(axis=1)[piece, which] * STRIDE
        read = pieces[piece[:, None], at[:, None] + np.arange(WIDTH)]
        inputs, flow = embedding[read].reshape(len(piece), WIDTH * CHANNELS), back[piece, which]
        for_filters = inputs.T @ (flow[:, None] * (which[:, None] == np.arange(FILTERS)))
        to_bytes = (filters.T[which] * flow[:, None]).reshape(-1, CHANNELS)
        for_embedding = np.stack([np.bincount(read.ravel(), to_bytes[:, c], 256) for c in range(CHANNELS)], axis=1)
        return [for_embedding, for_filters, back.sum(axis=0), error @ features, error.sum(keepdims=True)]


def fit(texts: list[bytes], label: np.ndarray, share: float, seed: int = 0) -> Network:
    """Trains on the texts with Adam; ``share`` is the label's share at large."""
    network, rng = Network(seed), np.random.default_rng(seed)
    cut = [chunks(np.frombuffer(t, dtype=np.uint8), np.array([0, len(t)]))[0] for t in texts]
    mean = [np.zeros_like(p) for p in network.parameters]
    square = [np.zeros_like(p) for p in network.parameters]
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(STEPS * BATCH // len(texts) + 1)])
    for step in range(STEPS):
        batch, rate = order[step * BATCH:(step + 1) * BATCH], 0.01 * (1 - step / STEPS)
        count = np.array([len(cut[i]) for i in batch])
        found = network.gradients(np.concatenate([cut[i] for i in batch]), np.cumsum(count) - count, label[batch])
        for p, g, m, s in zip(network.parameters, found, mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(s / (1 - 0.999 ** (step + 1))) + 1e-8)
    seen = label.mean()
    network.parameters[4] += np.log(share / (1 - share)) - np.log(seen / (1 - seen))
    return network


def held_out(doc_id: str):
    """Whether a document belongs to the fold that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def fit_quality(documents: DataFrame, labels: DataFrame) -> Network | None:
    """Learns ``labels`` (doc_id, quality) from the texts outside the held-out
    fold; None if they don't hold both qualities."""
    known = labels.select("doc_id", "quality").where("quality IN (0, 1)").where(~held_out("doc_id"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    draw = F.xxhash64("doc_id")
    drawn = [known.where(F.col("quality") == q).orderBy(draw).limit(TRAINING_ROWS) for q in (0, 1)]
    text = documents.select("doc_id", "text").where(F.octet_length("text").between(1, TRAINING_BYTES))
    sample = text.join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id").select("text", "quality", "doc_id").toArrow()
    sample = sample.sort_by("doc_id")
    label = sample.column("quality").to_numpy().astype(np.float32)
    if not 0 < label.sum() < len(label):
        return None
    return fit([t.encode() for t in sample.column("text").to_pylist()], label, counts[1] / sum(counts.values()))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability of quality 1, for every row of
    ``documents`` (doc_id, text).

    A null text counts as empty and is scored too.  Repeated rows and rows
    without an id are each scored.  Without labels of both kinds every score
    is 0.5.
    """
    network = fit_quality(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                found = np.full(rows.num_rows, 0.5) if network is None else network.score(data, offsets)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, SCHEMA)


def keep_quality(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` whose text scores ``threshold`` or more, as they are."""
    network = fit_quality(documents, labels)
    if network is None:
        return documents

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                yield rows.filter(pa.array(network.score(data, offsets) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def document_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and the label it predicts."""
    scored = score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
