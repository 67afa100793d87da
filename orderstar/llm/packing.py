"""Best-fit packing of documents into fixed-length training sequences.

Only the number of pieces of each length decides how sequences are filled, so
the plan is made from a histogram with at most ``capacity`` entries, however
large the corpus is. Documents above a third of the capacity are matched
greedily, at most two to a sequence; the smaller ones go to the tightest gap
that holds them. Each piece then finds its place in the plan by its rank among
the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.bpe import default_vocabulary, encode_column
from orderstar.session import fresh_dir
from orderstar.sources.tables import read_table

CAPACITY = 2048
END_OF_DOCUMENT = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, after a shorter first one if need be."""
    rest = length % capacity or min(length, capacity)
    return [(0, rest), *((at, capacity) for at in range(rest, length, capacity))]


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's pieces, numbered within their task and length (``part``, ``place``)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.array([end_id], "<u4")
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, last, ids, offsets in encode_column(batch.column(1), vocabulary_path):
                rows = []
                for i in range(last - first):
                    own = np.append(ids[offsets[i]:offsets[i + 1]], end).astype("<u4")
                    for k, (start, length) in enumerate(cut(len(own), capacity)):
                        crc = zlib.crc32(own[start:start + length].tobytes())
                        rows.append((doc_ids[first + i], k, start, length, crc, part, seen[length]))
                        seen[length] += 1
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


class _Gaps:
    """Kinds of sequences by the room they have left: ``(lengths in order, how many such sequences)``."""

    def __init__(self, capacity: int):
        self.kinds: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
        self.capacity = capacity

    def add(self, lengths: tuple[int, ...], number: int) -> None:
        if number:
            self.kinds[self.capacity - sum(lengths)].append((lengths, number))

    def tightest(self, length: int) -> int | None:
        return next((gap for gap in range(length, self.capacity + 1) if self.kinds.get(gap)), None)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How many sequences to fill with which lengths, from the number of pieces of each length."""
    left, gaps = dict(histogram), _Gaps(capacity)
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((n for n in large if n <= capacity - a and left[n] > (n == a)), None)
            if b is None:
                gaps.add((a,), left[a])
                left[a] = 0
            else:
                number = left[a] // 2 if a == b else min(left[a], left[b])
                gaps.add((a, b), number)
                left[a] -= number
                left[b] -= number
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            gap = gaps.tightest(n)
            lengths, number = gaps.kinds[gap].pop() if gap is not None else ((), -(-left[n] // (capacity // n)))
            each = min((gap or capacity) // n, left[n])
            filled = min(number, left[n] // each)
            gaps.add(lengths + (n,) * each, filled)
            if gap is not None:
                gaps.add(lengths, number - filled)
            left[n] -= filled * each
    return [kind for kinds in gaps.kinds.values() for kind in kinds]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """The plan by piece length and rank: ``length, first rank, first sequence, offset``, sorted."""
    rows, sequence, ranks = [], 0, defaultdict(int)
    for lengths, number in plan:
        offset = 0
        for n in lengths:
            rows.append((n, ranks[n], sequence, offset))
            ranks[n] += number
            offset += n
        sequence += number
    return tuple(np.array(c, np.int64) for c in zip(*sorted(rows), strict=True)) if rows else (np.zeros(0, np.int64),) * 4


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. Null and empty texts are one
    end token; repeated rows are packed each; no documents give no rows.
    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "packing")
    token_pieces(docs, vocabulary_path or default_vocabulary(), capacity, end_id).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)
    tally = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in tally.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    lengths, first_ranks, sequences, offsets = _places(plan_sequences(histogram, capacity))
    span = max([1, *histogram.values()]) + 1
    keys = lengths * span + first_ranks
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = tally.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    ranked = pieces.join(ahead, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("ahead") + F.col("place")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(5).to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, batch.column(3).to_numpy(zero_copy_only=False) * span + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + rank - first_ranks[at]), pa.array(offsets[at])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, PACKED)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a corpus folder packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
