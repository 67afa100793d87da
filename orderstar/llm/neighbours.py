"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Every row is indexed: vectors are packed into blocks, and each block hashes its
vectors (scaled to length 1) into several tables of buckets, by random
projections cut into steps. A query visits its own bucket and then perturbed
ones, in the order in which they are likeliest to hold a near vector. The
candidates of all tables are merged and ranked by their exact cosine. Queries
travel in blocks too, so that only the best of each block leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.arrays import mix64
from orderstar.sources.tables import read_table

BLOCK_ROWS = 4096
TABLES, PROJECTIONS, STEP, PROBES = 12, 8, 1.9, 80
QUERY_EVERY, NEAREST = 50, 5


def perturbations(projections: int, probes: int) -> np.ndarray:
    """The ``probes`` likeliest moves to neighbouring buckets, shape (probes, 2 * projections), as 0 and 1.

    Column ``j`` stands for the move over the ``j``-th nearest of a query's
    ``2 * projections`` bucket walls; moves are ordered by the sum of the squared
    distances expected at these ranks, and no projection moves both ways.
    """
    m = projections
    j = np.arange(1, 2 * m + 1)
    near = j * (j + 1) / (4 * (m + 1) * (m + 2))
    far = 1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2))
    cost = np.where(j <= m, near, far)
    sets = [s for s in product((0, 1), repeat=2 * m) if sum(s) <= m and not any(s[i] and s[-1 - i] for i in range(m))]
    sets = np.array(sorted(sets, key=lambda s: float(np.dot(s, cost))), np.int64)
    return sets[:probes]


class Index:
    """Hash tables over one block of vectors of length 1."""

    def __init__(self, units: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, step: float = STEP,
                 probes: int = PROBES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.lines = rng.normal(size=(tables, units.shape[1], projections))
        self.shifts = rng.uniform(0, step, size=(tables, projections))
        self.step, self.moves = step, perturbations(projections, probes)
        self.weights = mix64(np.arange(projections, dtype=np.uint64) + np.uint64(97)) | np.uint64(1)
        self.rows, self.keys = [], []
        for lines, shifts in zip(self.lines, self.shifts, strict=True):
            keys = self._key(np.floor((units @ lines + shifts) / step).astype(np.int64))
            self.rows.append(np.argsort(keys, kind="stable"))
            self.keys.append(keys[self.rows[-1]])

    def _key(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.uint64) * self.weights).sum(axis=-1, dtype=np.uint64)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Row numbers of the vectors in the buckets that the probes of one query visit."""
        found = []
        for lines, shifts, rows, keys in zip(self.lines, self.shifts, self.rows, self.keys, strict=True):
            place = (query @ lines + shifts) / self.step
            cell = np.floor(place)
            walls = np.concatenate([place - cell, 1 - (place - cell)])
            order = np.argsort(walls, kind="stable")
            moves = np.zeros_like(self.moves)
            moves[:, order] = self.moves
            n = len(cell)
            probes = np.unique(self._key(cell.astype(np.int64) + moves[:, n:] - moves[:, :n]))
            first, last = np.searchsorted(keys, probes), np.searchsorted(keys, probes, side="right")
            found += [rows[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True) if b > a]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, index: Index,
                  nearest: int) -> Iterator[tuple[int, int, float]]:
    """``(query id, vector id, cosine)`` of each query's nearest candidates in a block, never itself."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        length = np.sqrt(np.einsum("i,i->", query, query))
        rows = index.candidates(query / length)
        rows = rows[ids[rows] != query_id]
        if len(rows) < nearest:  # too few in the probed buckets: look at the whole block
            rows = np.flatnonzero(ids != query_id)
        scores = np.einsum("ij,j->i", vectors[rows], query) / (lengths[rows] * length)
        if len(rows) > nearest:
            keep = scores >= np.partition(scores, -nearest)[-nearest]
            rows, scores = rows[keep], scores[keep]
        best = np.lexsort((ids[rows], -scores))[:nearest]
        yield from zip([query_id] * len(best), ids[rows[best]].tolist(), scores[best].tolist(), strict=True)


def _blocks(vectors: DataFrame, prefix: str) -> DataFrame:
    """Usable vectors packed into rows of at most ``BLOCK_ROWS``: their ids and one matrix, as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def packed() -> pa.RecordBatch:
            width = len(rows[0])
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([np.array(ids, "<i8").tobytes()]),
                 pa.array([np.array(rows, "<f8").tobytes()])], [f"{prefix}{n}" for n in ("width", "ids", "matrix")])

        for batch in batches:
            for vec_id, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if rows and (len(rows) == BLOCK_ROWS or len(row) != len(rows[0])):
                    yield packed()
                    ids, rows = [], []
                ids.append(vec_id)
                rows.append(row)
        if rows:
            yield packed()

    return vectors.mapInArrow(pack, f"{prefix}width int, {prefix}ids binary, {prefix}matrix binary")


def find_nearest(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """Each query's nearest vectors: ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``.

    Both inputs have ``vec_id`` and ``embedding``. Vectors that are null, all
    zero, or hold a null, infinite or undefined component take no part; vectors
    of different lengths never meet. A query gets all others if there are fewer
    than ``nearest``; one that is given twice has one answer. An empty table gives no rows.
    """
    usable = lambda df: df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
        "vec_id is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, index = None, None
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                matrix = np.frombuffer(row["matrix"], "<f8").reshape(len(ids), -1)
                if known != row["ids"]:
                    known, index = row["ids"], Index(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
                query_ids = np.frombuffer(row["q_ids"], "<i8")
                found = list(best_of_block(query_ids, np.frombuffer(row["q_matrix"], "<f8").reshape(len(query_ids), -1),
                                           ids, matrix, index, nearest))
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                    ["query_id", "vec_id", "score"])

    # A given set of queries meets all rows block by block; no pairs of single rows are formed.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = _blocks(usable(vectors), "").crossJoin(_blocks(usable(queries).dropDuplicates(["vec_id"]), "q_")).filter("width = q_width")
    # Comparing two blocks takes far longer than moving them.
    found = pairs.repartition(tasks).mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one in a corpus folder's embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
