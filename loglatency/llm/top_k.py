"""Exact top-k search by inner product, with a three-phase uniform threshold.

Each vector is cut into slices of dimensions, and a query's score is the sum
of its slices' partial scores.

1. Every block of rows returns, for each query, the best entries of its local
   list for each slice, with their full scores.
2. The k-th best of these is a safe cutoff: the true top k cannot score less.
   An entry that reaches the cutoff must reach an equal share of it in at least
   one slice, so every block collects just those entries.
3. Their scores are resolved exactly, and the best k remain.

Queries and rows are both packed into blocks of bounded size; every block of
queries meets every block of rows once.  Components are scaled to integers and
scores are exact: where a double could not hold a sum, integers are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCALE = 1024
TOP = 10
SLICES = 2
BLOCK = 4096
CELL_PAIRS = 1 << 32  # pairs of a query and a row that one task scores, about
EXACT = float(1 << 53)  # a double holds all integers up to this
LARGEST = float(1 << 62)  # scaled components from here on have no score in 64 bits
PACK_SCHEMA = "dimensions int, pack long, ids binary, vectors binary, cutoffs binary"
SCORE_SCHEMA = "query_id long, vec_id long, score long"


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs vectors (vec_id, embedding, cutoff) of equal length into blocks."""
    for batch in batches:
        size = np.diff(batch.column("embedding").offsets.to_numpy())
        ids, cutoffs = batch.column("vec_id").to_numpy(), batch.column("cutoff").to_numpy()
        flat = np.floor(SCALE * batch.column("embedding").flatten().to_numpy().astype(np.float64)).astype(np.int64)
        start = np.cumsum(size) - size
        for n in np.unique(size):
            rows = np.flatnonzero(size == n)
            for block in np.split(rows, range(BLOCK, len(rows), BLOCK)):
                vectors = flat[start[block][:, None] + np.arange(n)]
                if np.abs(vectors).max() < 1 << 31:
                    vectors = vectors.astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "dimensions": pa.array([n], pa.int32()),
                    "pack": pa.array([int(ids[block].sum())]),
                    "ids": [ids[block].tobytes()], "vectors": [vectors.tobytes()], "cutoffs": [cutoffs[block].tobytes()],
                })


def _vectors(packed: bytes, rows: int, dimensions: int) -> np.ndarray:
    kind = np.int32 if len(packed) == 4 * rows * dimensions else np.int64
    return np.frombuffer(packed, dtype=kind).reshape(rows, dimensions)


def _unpack(batches: Iterator[pa.RecordBatch]):
    """The query and row blocks that meet: ids, vectors and the queries' cutoffs.

    Vectors are doubles where these hold all their scores exactly, else integers.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            query_ids, queries, cutoffs, ids, rows, n = (
                batch.column(c)[row].as_py() for c in ("query_ids", "query_vectors", "cutoffs", "ids", "vectors", "dimensions"))
            query_ids, cutoffs, ids = (np.frombuffer(x, dtype=np.int64) for x in (query_ids, cutoffs, ids))
            queries, rows = _vectors(queries, len(query_ids), n), _vectors(rows, len(ids), n)
            size = float(np.abs(queries).max()) * float(np.abs(rows).max()) * n
            kind = np.float64 if size < EXACT / SLICES else np.int64
            yield query_ids, queries.astype(kind), cutoffs, ids, rows.astype(kind)


def _slices(queries: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    for part in np.array_split(np.arange(queries.shape[1]), SLICES):
        yield queries[:, part] @ rows[:, part].T


def _best(query_ids, row_ids, query, row, score, k: int) -> pa.RecordBatch:
    """The k best entries of each query; ties go to the smaller vec_id."""
    order = np.lexsort((row_ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1])[:len(query)])
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    on = rank < k
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[query[on]]), pa.array(row_ids[row[on]]), pa.array(score[on].astype(np.int64))],
        ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The k rows of ``vectors`` with the highest score for each query.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.

    Vectors without an id, null, empty, or with a null or non-finite component
    take no part, nor do those with a component of 2**62 or more when scaled,
    whose scores 64 bits can't hold.  A row with the query's
    own id is no candidate; other repeated rows each count.  A query id that
    occurs several times is asked once, with its largest vector.  Only vectors
    of the same length are compared.
    """
    def sound(df):
        return df.select("vec_id", "embedding").where("vec_id IS NOT NULL AND size(embedding) > 0").where(
            F.forall("embedding", lambda x: F.coalesce(F.abs(x) * SCALE < LARGEST, F.lit(False))))

    # A grid of cells, in the shape that copies the fewest vectors.
    n_rows, n_queries = max(vectors.count(), 1), max(queries.count(), 1)
    cells = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_rows * n_queries // CELL_PAIRS)
    row_cells = min(max(round((cells * n_rows / n_queries) ** 0.5), 1), cells)
    query_cells = -(-cells // row_cells)

    def cell(number: int):
        return F.pmod(F.xxhash64("pack"), F.lit(number)).cast("int")

    def every(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def meet(cutoffs: DataFrame) -> DataFrame:
        """Every block of queries beside every block of rows."""
        asked = cutoffs.mapInArrow(pack, PACK_SCHEMA).select(
            "dimensions", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "cutoffs",
            cell(query_cells).alias("query_cell"), every(row_cells).alias("row_cell"))
        rows = sound(vectors).withColumn("cutoff", F.lit(0).cast("long")).mapInArrow(pack, PACK_SCHEMA).select(
            "dimensions", "ids", "vectors", cell(row_cells).alias("row_cell"), every(query_cells).alias("query_cell"))
        return rows.join(asked, ["dimensions", "row_cell", "query_cell"])

    def local_lists(batches):
        for query_ids, asked, _, row_ids, rows in _unpack(batches):
            top = []
            for partial in _slices(asked, rows):
                partial[query_ids[:, None] == row_ids[None, :]] = -LARGEST
                top.append(np.argpartition(-partial, min(k, len(row_ids)) - 1, axis=1)[:, :k])
            query = np.repeat(np.arange(len(query_ids)), sum(t.shape[1] for t in top))
            entry = np.unique(query * len(row_ids) + np.concatenate(top, axis=1).ravel())
            query, row = np.divmod(entry, len(row_ids))
            other = query_ids[query] != row_ids[row]
            query, row = query[other], row[other]
            yield _best(query_ids, row_ids, query, row, np.einsum("ij,ij->i", asked[query], rows[row]), k)

    def sufficient_entries(batches):
        for query_ids, asked, cutoffs, row_ids, rows in _unpack(batches):
            reached = np.zeros((len(query_ids), len(row_ids)), dtype=bool)
            least = -(-cutoffs[:, None] // SLICES)
            for partial in _slices(asked, rows):
                reached |= partial >= least
            reached &= query_ids[:, None] != row_ids[None, :]
            query, row = np.nonzero(reached)
            score = np.concatenate([np.empty(0, dtype=asked.dtype), *(
                np.einsum("ij,ij->i", asked[query[i:i + 100_000]], rows[row[i:i + 100_000]])
                for i in range(0, len(query), 100_000))])
            on = score >= cutoffs[query]
            yield _best(query_ids, row_ids, query[on], row[on], score[on], k)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = sound(queries).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    lowest = F.lit(-(1 << 62)).cast("long")
    cutoffs = (
        meet(asked.withColumn("cutoff", lowest)).mapInArrow(local_lists, SCORE_SCHEMA)
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
        .select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    )
    return (
        meet(asked.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest)))
        .mapInArrow(sufficient_entries, SCORE_SCHEMA)
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
