"""Joining documents whose word shingles overlap: 100 * common >= 75 * all.

1. Every document's set of five-word shingles is hashed into bit sketches: each
   shingle flips one bit, so two sketches differ in at most as many bits as the
   sets differ in shingles.  Sketches are made per size band, since linked sets
   differ in size by a third at most; a set near a band's edge has one for each
   side.
2. A sketch is cut into segments.  Linked sets differ in few shingles, so some
   segment is the same in both (the pigeonhole principle): segments are joined.
   A segment is very wide and sparse and is kept as the XOR of its set bits'
   random names.  Among documents with an equal segment, those whose narrow
   sketches differ too much are told apart at once.
3. Candidates are grouped, their shingles are counted again from the texts and
   compared exactly, and linked documents become components.  Large groups are
   compared in blocks that share a few documents; only what these don't
   connect is compared with all the rest.

Sets of under 64 shingles have a segment for each shingle.  Linked sets share
three quarters of them, so a quarter and one more of each set's shingles, taken in
an order that is the same for all, hold one in common and no linked pair is missed.
The order puts the most common shingles last: those of a footer that many texts
have bring no texts together that share nothing else.  Larger ones have a fixed number of segments, over a share of the
shingles drawn alike from all documents: a pair at the very threshold then has
less than one chance in a billion to share no segment.

Documents with equal sets stand for each other throughout, so copies add no
pairs.  A null or wordless text has no shingles and is linked with nothing;
a row without an id has no component of its own.  Repeated rows are linked like
copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.llm.components import components
from loglatency.llm.text import BASE, mix, text_slices, whole_groups, words
from loglatency.session import new_work_dir

WORDS = 5
PERCENT = 75
SEGMENTS = 48
SAMPLED_FROM = 6  # bands of 2**6 shingles and more have segments; larger ones are sampled down to it
SKETCH_WORDS = 4
BLOCK = 2000  # texts compared in one task
SHARED = 16  # texts of a large group that all its blocks hold
COMMON = 1000  # shingles known as the most common ones

SKETCH = pa.struct([("keys", pa.list_(pa.int64())), ("sampled", pa.int32()), ("bits", pa.binary())])
SET_SCHEMA = ("doc_id long, n_shingles long, content binary, "
              "sketches array<struct<keys: array<long>, sampled: int, bits: binary>>")


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles, as sorted hashes."""
    hashes, _, _, bounds = words(data, offsets, fold_case=True)
    count = len(hashes) - size + 1
    shingles = np.zeros(max(count, 0), dtype=np.uint64)
    for k in range(size if count > 0 else 0):
        shingles = shingles * np.uint64(BASE) + hashes[k:count + k]
    shingles = mix(shingles)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(shingles[a:b - size + 1]))
        else:
            whole = np.uint64(b - a)
            for word in hashes[a:b]:
                whole = mix(np.array([whole ^ word]))[0]
            sets.append(np.array([whole] if b > a else [], dtype=np.uint64))
    return sets


def sketch(shingles: np.ndarray, band: int) -> dict:
    """Segment keys and the narrow sketch of one set in one band."""
    rate = max(band - SAMPLED_FROM, 0)
    if rate:
        shingles = shingles[:np.searchsorted(shingles, np.uint64(1 << (64 - rate)))]
    bit = mix(shingles + np.uint64(band))
    narrow = np.bincount((bit & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    if band < SAMPLED_FROM or not len(bit):
        keys = bit
    else:
        segment = (bit >> np.uint64(32)) % np.uint64(SEGMENTS)
        order = np.argsort(segment)
        start = np.flatnonzero(np.append(True, np.diff(segment[order]) != 0))
        keys = mix(np.bitwise_xor.reduceat(mix(bit)[order], start) + segment[order][start])
    return {"keys": keys.view(np.int64), "sampled": len(shingles), "bits": np.packbits(narrow.astype(np.uint8)).tobytes()}


def sketches(shingles: np.ndarray) -> list[dict]:
    """Sketches for the set's own band and, near its lower edge, for the band below."""
    band = len(shingles).bit_length() - 1
    if band < 0:
        return []
    below = band > 0 and PERCENT * len(shingles) <= 100 * ((1 << band) - 1)
    return [sketch(shingles, b) for b in ([band, band - 1] if below else [band])]


def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            sets = shingle_sets(data, offsets, WORDS)
            content = [np.array([s.sum(), mix(s).sum()]).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(content, pa.binary()),
                 pa.array([sketches(s) for s in sets], pa.list_(SKETCH))],
                ["doc_id", "n_shingles", "content", "sketches"])


def most_common_shingles(sets: DataFrame) -> np.ndarray:
    """The most common segments of single shingles, rarer ones first."""
    keys = sets.select(F.explode("sketches").alias("sketch"), "n_shingles").where("size(sketch.keys) = n_shingles").select(
        F.explode("sketch.keys").alias("key"))
    found = keys.agg(F.expr(f"approx_top_k(key, {COMMON}, 65536)").alias("top")).first()["top"] or []
    return np.array([r["item"] for r in reversed(found)], dtype=np.int64)


def choose_segments(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Leaves each sketch with the segments that a linked one must share."""
    order = np.argsort(common)
    for batch in batches:
        keys, count = batch.column("keys"), batch.column("n_shingles").to_numpy()
        size = np.diff(keys.offsets.to_numpy())
        row, flat = np.repeat(np.arange(len(size)), size), keys.flatten().to_numpy()
        rank = np.zeros(len(flat), dtype=np.int64)
        if len(common):
            at = np.minimum(np.searchsorted(common[order], flat), len(common) - 1)
            rank = np.where(common[order][at] == flat, order[at] + 1, 0)
        flat = flat[np.lexsort((flat, rank, row))]
        needed = np.where(size == count, size - -(-PERCENT * size // 100) + 1, size)
        chosen = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size) < np.repeat(needed, size)
        offsets = np.append(0, np.cumsum(np.minimum(needed, size))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat[chosen]))
        yield pa.RecordBatch.from_arrays([lists if name == "keys" else batch.column(name) for name in batch.schema.names], batch.schema.names)


def may_link(bits: np.ndarray, sampled: np.ndarray, size: np.ndarray, one) -> np.ndarray:
    """Which rows may be linked with row(s) ``one``, by size and narrow sketch."""
    apart = np.bitwise_count(bits ^ bits[one]).sum(axis=1)
    expected = (sampled + sampled[one]) * (100 - PERCENT) / (100 + PERCENT)
    whole = (sampled == size) & (sampled[one] == size[one])
    limit = expected + np.where(whole, 0, 6 * np.sqrt(expected) + 6)
    small, large = np.minimum(size, size[one]), np.maximum(size, size[one])
    return (apart <= limit) & (100 * small >= PERCENT * large)


def link_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connects documents that share a segment and may be linked.

    Within each segment only as many edges are returned as connect its rows.
    """
    for group in whole_groups(batches, "key"):
        key, node, size, sampled = (group.column(c).to_numpy() for c in ("key", "node", "n_shingles", "sampled"))
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        count = np.diff(np.append(start, len(key)))
        keep = np.repeat(count > 1, count)
        if not keep.any():
            continue
        bits = np.frombuffer(b"".join(group.column("bits").filter(pa.array(keep)).to_pylist()), dtype=np.uint64)
        bits, node, size, sampled = bits.reshape(-1, SKETCH_WORDS), node[keep], size[keep], sampled[keep]
        count = count[count > 1]
        start = np.cumsum(count) - count
        pivot = np.repeat(start, count)
        close = may_link(bits, sampled, size, pivot)
        a, b = [node[close]], [node[pivot[close]]]
        for s, n in zip(start.tolist(), count.tolist()):
            if n > 2 and not close[s:s + n].all():
                x, y = connect(n, lambda i, rest, s=s: may_link_among(bits, sampled, size, s + i, s + rest))
                a.append(node[s + x])
                b.append(node[s + y])
        a, b = np.concatenate(a), np.concatenate(b)
        pairs = np.unique(np.stack([a, b], axis=1)[a != b], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])


def may_link_among(bits, sampled, size, one: int, rest: np.ndarray) -> np.ndarray:
    rows = np.append(rest, one)
    return may_link(bits[rows], sampled[rows], size[rows], len(rest))[:-1]


def connect(n: int, linked) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what ``linked(i, others)`` links among n items.

    Each item is compared only with those that nothing has reached yet.
    """
    rest, waiting, a, b = np.arange(n), [], [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
            continue
        one = waiting.pop()
        hit = linked(one, rest)
        reached = rest[hit]
        a.append(reached)
        b.append(np.full(len(reached), one))
        waiting.extend(reached.tolist())
        rest = rest[~hit]
    return np.concatenate(a), np.concatenate(b)


def link_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the sets whose overlap reaches the threshold."""
    size = np.array([len(s) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    start = np.cumsum(size) - size
    flag = np.zeros(shingle.max(initial=0) + 1, dtype=np.int64)

    def linked(one, rest):
        own = shingle[start[one]:start[one] + size[one]]
        flag[own] = 1
        if 4 * len(rest) > len(sets):
            common = np.add.reduceat(flag[shingle], start)[rest]
        else:
            common = np.array([flag[shingle[start[i]:start[i] + size[i]]].sum() for i in rest.tolist()], dtype=np.int64)
        flag[own] = 0
        return 100 * common >= PERCENT * (size[one] + size[rest] - common)

    return connect(len(sets), linked)


def link_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, "task", least_rows=1):
        node, sets = group.column("node").to_numpy(), []
        for batch in group.select(["text"]).to_batches():
            for _, data, offsets in text_slices(batch):
                sets.extend(shingle_sets(data, offsets, WORDS))
        task = group.column("task").to_numpy()
        edge = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
        for s, e in zip(edge.tolist(), [*edge[1:].tolist(), len(task)]):
            a, b = link_sets(sets[s:e])
            yield pa.RecordBatch.from_arrays([pa.array(node[s + a]), pa.array(node[s + b])], ["a", "b"])


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable over links, itself included."""
    spark = documents.sparkSession
    text = documents.select("doc_id", "text")
    path = new_work_dir(spark, "shingle-sketches")
    text.mapInArrow(read_sets, SET_SCHEMA).write.parquet(path)
    sets = spark.read.parquet(path)
    distinct = sets.where("content IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketches").alias("sketches"))
    common = most_common_shingles(sets)
    segments = (
        distinct.where("node IS NOT NULL")
        .select("node", "n_shingles", F.explode("sketches").alias("sketch"))
        .select("node", "n_shingles", "sketch.sampled", "sketch.bits", "sketch.keys")
        .mapInArrow(lambda batches: choose_segments(batches, common),
                    "node long, n_shingles long, sampled int, bits binary, keys array<long>")
        .select("node", "n_shingles", "sampled", "bits", F.explode("keys").alias("key"))
    )
    candidates = components(
        segments.repartition("key").sortWithinPartitions("key").mapInArrow(link_segments, "a long, b long"))
    roots = candidates.select(F.col("component").alias("id"), "component").distinct()
    members = candidates.unionAll(roots)
    links = _link_members(text, members)
    nodes = distinct.select("content", "node").join(links.withColumnRenamed("id", "node"), "node", "left")
    return sets.join(nodes, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))


def _link_members(text: DataFrame, members: DataFrame) -> DataFrame:
    """The components of the exact links among ``members`` (id, component) of candidate groups.

    A large group is cut into blocks.  Each is compared within itself and with
    a few documents that all blocks share, which connects a group of near
    copies at a cost in proportion to its size.  Documents still outside their
    group's largest component are then compared with the whole group, block by
    block, so that no link is missed and no task holds more than two blocks.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    dealt = members.join(sizes, "component").withColumn("blocks", F.ceil(F.col("size") / BLOCK)).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks"))).checkpoint()
    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit("shared")), F.col("size")) < SHARED)
    within = dealt.select("id", "component", F.explode(
        F.when(shared, _numbers("blocks")).otherwise(F.array("block"))).alias("block"))
    links = components(_compare(text, within.select("id", F.xxhash64("component", "block").alias("task"))))

    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    placed = large.join(links.select("id", F.col("component").alias("linked")), "id", "left").withColumn(
        "linked", F.coalesce("linked", "id")).checkpoint()
    largest = placed.groupBy("component", "linked").count().groupBy("component").agg(
        F.max(F.struct("count", "linked"))["linked"].alias("largest"))
    placed = placed.join(largest, "component").checkpoint()
    outside = placed.where("linked != largest")
    counts = outside.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts")).checkpoint()
    if counts.isEmpty():
        return links
    parts = outside.join(counts, "component").select(
        "id", "component", F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).alias("part"),
        F.explode(_numbers("blocks")).alias("block"))
    wholes = placed.join(counts, "component").select("id", "component", F.explode(_numbers("parts")).alias("part"), "block")
    across = parts.unionAll(wholes).select("id", F.xxhash64("component", "part", "block").alias("task")).distinct()
    path = new_work_dir(text.sparkSession, "near-duplicate-links")
    links.select(F.col("id").alias("a"), F.col("component").alias("b")).write.parquet(path)
    _compare(text, across).write.mode("append").parquet(path)
    return components(text.sparkSession.read.parquet(path))


def _numbers(count: str):
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _compare(text: DataFrame, tasks: DataFrame) -> DataFrame:
    """Links among the texts of each task; ``tasks`` has (id, task)."""
    return (
        tasks.withColumnRenamed("id", "node").join(text.withColumnRenamed("doc_id", "node"), "node")
        .repartition("task").sortWithinPartitions("task")
        .mapInArrow(link_texts, "a long, b long")
    )


def near_duplicate_components_query(spark: SparkSession, root: str) -> DataFrame:
    """Size of each document's shingle set and its group of near duplicates."""
    return near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"))
