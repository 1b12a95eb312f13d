"""Grouping near-identical vectors with a forest of random-projection trees.

Each tree splits the space by random directions, again and again.  Rows close
to a split go to both sides (spill), so close vectors rarely part, and several
trees catch the rest.  Only rows in one leaf are compared, by exact cosine, and
linked rows become components.

The splits are fitted on a bounded sample (``SAMPLE`` rows); every row is then
dealt to its leaves.  A leaf with many rows of one label is cut into blocks,
and every two blocks are compared in a task of their own.  Equal vectors stand
for each other.  A pair that shares several leaves counts in the first only, so
links are counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglatency.llm.components import components
from loglatency.llm.ngram_join import connect
from loglatency.llm.text import whole_groups

COSINE = 0.98
TREES = 4
SAMPLE = 20_000
LEAF = 4096
LEAST_SAMPLE = 4  # sampled rows that a leaf has at least
BLOCK = 2000
# Two unit vectors at the threshold are 0.2 apart; along a random direction in d
# dimensions that is 0.2 / sqrt(d) on average, and rarely over twice the spill.
SPILL = 0.25

Tree = list[tuple[np.ndarray, np.ndarray]]  # for each level, a direction and a threshold per node


def unit(flat: np.ndarray, dimensions: int) -> np.ndarray:
    rows = flat.reshape(-1, dimensions).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow_tree(sample: np.ndarray, depth: int, seed: int) -> Tree:
    """Random splits near the median, where few rows lie close to the split."""
    rng = np.random.default_rng(seed)
    margin = SPILL / np.sqrt(sample.shape[1])
    levels, nodes = [], [np.arange(len(sample))]
    for _ in range(depth):
        directions = rng.normal(size=(len(nodes), sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        thresholds, below = np.zeros(len(nodes)), []
        for i, rows in enumerate(nodes):
            at = np.sort(sample[rows] @ directions[i])
            if len(at):
                tried = np.quantile(at, np.linspace(0.3, 0.7, 9))
                near = np.searchsorted(at, tried + margin) - np.searchsorted(at, tried - margin)
                thresholds[i] = tried[np.argmin(near)]
            right = sample[rows] @ directions[i] > thresholds[i]
            below += [rows[~right], rows[right]]
        levels.append((directions, thresholds))
        nodes = below
    return levels


def find_leaves(rows: np.ndarray, forest: list[Tree]) -> tuple[np.ndarray, np.ndarray]:
    """All (row, leaf) pairs, leaves numbered over the whole forest."""
    margin = SPILL / np.sqrt(rows.shape[1])
    found_rows, found_leaves = [], []
    for number, tree in enumerate(forest):
        row, node = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        for directions, thresholds in tree:
            at = np.einsum("ij,ij->i", rows[row], directions[node]) - thresholds[node]
            left, right = at <= margin, at > -margin
            row, node = np.append(row[left], row[right]), np.append(2 * node[left], 2 * node[right] + 1)
        found_rows.append(row)
        found_leaves.append(node + (number << len(tree)))
    return np.concatenate(found_rows), np.concatenate(found_leaves)


def link_rows(rows: np.ndarray, block: np.ndarray, across: bool, leaves: list[np.ndarray], leaf: int, weight: np.ndarray):
    """Links among the rows of one leaf: edges that connect them, and each
    row's number of links that no earlier leaf has counted.  With ``across``,
    only links between different blocks count: others have a task of their own."""
    linked = rows @ rows.T >= COSINE
    np.fill_diagonal(linked, False)
    on = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(on, on)]
    a, b = connect(len(on), lambda one, rest: linked[one, rest])
    earlier = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *(leaves[i][leaves[i] < leaf] for i in on)]))
    member = np.zeros((len(on), len(earlier)), dtype=np.float32)
    for i, row in enumerate(on):
        member[i, np.searchsorted(earlier, leaves[row][leaves[row] < leaf])] = 1
    counted = linked & (member @ member.T == 0)
    if across:
        counted &= block[on][:, None] != block[on][None, :]
    links = np.zeros(len(rows), dtype=np.int64)
    links[on] = counted @ weight[on]
    return on[a], on[b], links


def compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, "task", least_rows=1):
        task = group.column("task").to_numpy()
        edge = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
        for start, end in zip(edge.tolist(), [*edge[1:].tolist(), len(task)]):
            part = group.slice(start, end - start).combine_chunks()
            ids, leaf, block, weight = (part.column(c).to_numpy() for c in ("id", "leaf", "block", "copies"))
            rows = np.array(part.column("embedding").to_pylist(), dtype=np.float64)
            leaves = [np.array(x) for x in part.column("leaves").to_pylist()]
            a, b, links = link_rows(unit(rows, rows.shape[1]), block, part.column("across")[0].as_py(), leaves, leaf[0], weight)
            on = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(ids[a], ids[on])), pa.array(np.append(ids[b], ids[on])),
                 pa.array(np.append(np.zeros(len(a), dtype=np.int64), links[on]))], ["a", "b", "links"])


def near_identical_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector (vec_id, embedding, label): ``n_links``, ``component_id`` and
    ``kept``, comparing only vectors with the same label and length.

    Vectors that are null, empty, zero or hold a null or non-finite component,
    and rows without a label or id, link with nothing.  Repeated rows are linked
    like copies.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    sound = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0))
    distinct = sound.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    tasks = []
    for size, count in distinct.groupBy(F.size("embedding")).count().collect():
        tasks.append(_leaf_tasks(distinct.where(F.size("embedding") == size), size, count))
    none = distinct.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).cast("long").alias("links")).limit(0)
    found = none
    for task in tasks:
        found = found.unionAll(task.mapInArrow(compare_leaves, "a long, b long, links long"))
    found = found.checkpoint()
    links = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "id", "left").join(components(found.select("a", "b")), "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.join(groups, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def _leaf_tasks(rows: DataFrame, dimensions: int, count: int) -> DataFrame:
    """Deals vectors of one length to the leaves of a forest, and these to tasks."""
    sample = rows.select("embedding").sample(min(1.0, SAMPLE / count), seed=7).limit(SAMPLE).toArrow()
    flat = sample.column("embedding").combine_chunks().flatten().to_numpy()
    sample = unit(flat, dimensions)
    depth = int(np.ceil(np.log2(max(count / LEAF, 1))))
    depth = min(depth, int(np.log2(max(len(sample) / LEAST_SAMPLE, 1))))
    forest = [grow_tree(sample, depth, seed) for seed in range(TREES)]

    def deal(batches):
        for batch in batches:
            vectors = unit(batch.column("embedding").flatten().to_numpy(), dimensions)
            row, leaf = find_leaves(vectors, forest)
            order = np.lexsort((leaf, row))
            leaves = np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x.tolist() for x in leaves], pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])

    dealt = rows.select("id", "label", "copies", "embedding").mapInArrow(
        deal, f"id long, label {rows.schema['label'].dataType.simpleString()}, copies long, "
              f"embedding {rows.schema['embedding'].dataType.simpleString()}, leaves array<long>"
    ).withColumn("leaf", F.explode("leaves"))
    blocks = dealt.groupBy("label", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (
        dealt.join(blocks, ["label", "leaf"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("task", F.xxhash64("label", "leaf", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("across", F.col("block") != F.col("other"))
        .select("task", "id", "leaf", "block", "across", "copies", "embedding", "leaves")
        .repartition("task").sortWithinPartitions("task")
    )


def near_identical_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every vector among those with its label."""
    return near_identical_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
