"""Near copies among documents: an exact Jaccard join of word n-grams with a token-group matrix.

1. Each text becomes its set of word n-grams, as sorted hashes; equal sets are
   joined outright.
2. Two sets above the threshold share at least a known number of their smallest
   hashes. Sets whose smallest hashes occur too seldom elsewhere have no
   partner; on ordinary text that leaves few.
3. The remaining sets are put into groups of similar ones. The matrix holds the
   tokens of each group's union (of its sets' rarest shared tokens, one of which
   any partner must share). A pair of groups without a common token is never
   looked at.
4. In each pair that is left, a set's overlap with the other group's union
   bounds its similarity to every member. Only sets that pass are compared, by
   exact counts, and each pair of groups reports a few links that span what it
   found, not all pairs.

No step has a cap, and no group is handled in one piece: large groups are dealt
to parts of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrays import SpanHasher, mix64, text_chunks
from orderstar.llm.components import smallest_reachable
from orderstar.llm.large_groups import join_groups
from orderstar.llm.row_keys import ROW, keyed_rows
from orderstar.session import fresh_dir
from orderstar.sources.tables import read_table

WORDS, PERCENT = 5, 80  # words of an n-gram, and least similarity in per cent
#: How many of a set's smallest hashes to look at beyond those in which two partners can differ, as a share of
#: the set: first over all sets, then over the rest. More of them cost more rows and rule out more sets.
FIRST_EXTRA, SECOND_EXTRA = 0.1, 0.3
#: Tokens and sets that a part of a group holds, about.
GROUP_TOKENS, GROUP_SETS = 150_000, 4096
#: Sets are compared in blocks of so many rows, over so many tokens at a time.
MATRIX_ROWS, MATRIX_COLUMNS = 1024, 4096
MARK_BITS = 1 << 25  # of the filter that marks the texts to read again; fixed, whatever their number
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BETWEEN = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
HASH = SpanHasher(256)
SETS = "doc_id bigint, n_shingles bigint, digest binary, set_key bigint, tokens array<bigint>"


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text of a chunk.

    A text with fewer words has one n-gram, its whole sequence; a text without words has none.
    """
    data = LOWER[data]
    inside = np.concatenate([[False], ~BETWEEN[data], [False]])
    cuts = np.zeros(len(data) + 2, bool)
    cuts[offsets + 1] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cuts[1:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cuts[2:])) + 1
    hashes = HASH(data, starts, ends)
    bounds = np.searchsorted(starts, offsets).tolist()
    factors = mix64(np.arange(words, dtype=np.uint64) + np.uint64(7)) | np.uint64(1)
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        grams += hashes[i:i + len(grams)] * factors[i]
    grams = mix64(grams).astype(np.int64)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            own = np.sort(grams[a:b - words + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(mix64(np.sum(hashes[a:b] * factors[:b - a], keepdims=True) + np.uint64(b - a)).astype(np.int64)[:b - a])
    return sets


def _least(n: int, percent: int) -> int:
    """The fewest n-grams that a set of ``n`` shares with any partner."""
    return -(-n * percent // 100)


def _looked_at(n: int, percent: int, extra: float) -> int:
    """How many of a set's smallest hashes to look at, so that partners share ``_needed`` of them."""
    return min(n, n - _least(n, percent) + 1 + int(n * extra))


def _needed(n: Column, percent: int, extra: float) -> Column:
    """How many of the hashes looked at any partner shares: the extra ones of the smallest partner."""
    return 1 + F.floor(F.ceil(n * percent / 100) * extra)


def _read_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, digest and smallest hashes of every document's set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                sets = ngram_sets(data, offsets, words)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                heads = [s[:_looked_at(len(s), percent, FIRST_EXTRA)] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()),
                     pa.array([int.from_bytes(d[:8], "little", signed=True) for d in digests], pa.int64()), _lists(heads)],
                    ["doc_id", "n_shingles", "digest", "set_key", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, SETS)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _marks(ids: DataFrame) -> np.ndarray:
    """A bit array of fixed size with a bit for each ``doc_id``; others may share it."""
    at = F.pmod(F.xxhash64("doc_id"), F.lit(MARK_BITS))
    words = ids.select(F.floor(at / 64).alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))").alias("bit"))
    marks = np.zeros(MARK_BITS // 64, np.int64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        marks[row.word] = row.bits
    return marks


def _whole_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full sets of the documents in ``ids``; texts are read where they lie and not shuffled."""
    marks = docs.sparkSession.sparkContext.broadcast(_marks(ids))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy(zero_copy_only=False)
            wanted = pa.array((marks.value[at // 64] >> (at % 64)) & 1 == 1)
            batch = batch.filter(wanted)
            for first, last, data, offsets in text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], _lists(ngram_sets(data, offsets, words))],
                                                 ["doc_id", "tokens"])

    at = F.pmod(F.xxhash64("doc_id"), F.lit(MARK_BITS))
    some = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null").select("doc_id", "text", at)
    return some.mapInArrow(read, "doc_id long, tokens array<long>").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _possible(sets: DataFrame, percent: int) -> DataFrame:
    """The ``doc_id`` of one document for each distinct set that may have a partner."""
    tokens = sets.select("doc_id", "set_key", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("set_key").alias("one"), F.max("set_key").alias("other")).filter("one != other")
    counts = tokens.select("doc_id", "token").join(shared.select("token"), "token").groupBy("doc_id").agg(F.count("*").alias("n"))
    left = sets.select("doc_id", "n_shingles", "digest").join(counts, "doc_id")
    return (left.filter(F.col("n") >= _needed(F.col("n_shingles"), percent, FIRST_EXTRA))
            .groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))


def _rarest_shared(sets: DataFrame, percent: int) -> DataFrame:
    """For each set that may have a partner: its group, and the rarest shared tokens, one of which any partner has.

    ``sets`` has ``doc_id``, ``n`` and ``head``, the smallest hashes looked at.
    """
    tokens = sets.select("doc_id", F.explode("head").alias("token"))
    spread = tokens.groupBy("token").agg(F.count("*").alias("spread")).filter("spread > 1")
    shared = tokens.join(spread, "token").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("spread", "token"))).alias("shared"), F.min("token").alias("kin"))
    surplus = F.size("shared") - _needed(F.col("n"), percent, SECOND_EXTRA) + 1
    return (sets.select("doc_id", "n").join(shared, "doc_id").withColumn("surplus", surplus.cast("int"))
            .filter("surplus > 0").select("doc_id", "n", "kin", F.slice("shared.token", F.lit(1), F.col("surplus")).alias("rare")))


def _groups(sets: DataFrame) -> DataFrame:
    """Sets with the same smallest shared token form a group, dealt to parts of bounded tokens and sets."""
    parts = sets.groupBy("kin").agg(
        F.greatest(F.ceil(F.sum("n") / GROUP_TOKENS), F.ceil(F.count("*") / GROUP_SETS)).alias("parts"))
    return sets.join(parts, "kin").withColumn("part", F.xxhash64("kin", F.pmod(F.xxhash64("doc_id"), "parts")))


def spanning_links(ids: np.ndarray, tokens: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of two groups (``side`` 0 and 1, or all 0 for one group with itself).

    A set is opened only if the tokens it shares with the other group's union could reach the threshold.
    """
    sizes = np.array([len(t) for t in tokens])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, column = np.unique(np.concatenate(tokens), return_inverse=True)
    width = int(column.max()) + 1
    held = [np.bincount(column[side[owner] == s], minlength=width) for s in (0, 1)]
    two = bool(side.any())
    union = (held[1] > 0, held[0] > 0) if two else (held[0] > 1,) * 2
    reached = np.where(side[owner] == 0, union[0][column], union[1][column])
    overlap = np.bincount(owner, weights=reached, minlength=len(ids))
    opened = overlap * 100 >= percent * sizes
    rows = [np.flatnonzero(opened & (side == s)) for s in ((0, 1) if two else (0, 0))]
    if len(rows[0]) == 0 or len(rows[1]) == 0:
        return []
    keep = reached & opened[owner]
    _, packed = np.unique(column[keep], return_inverse=True)
    owner = owner[keep]
    order = np.argsort(packed, kind="stable")
    packed, owner = packed[order], owner[order]
    columns = rows[-1]
    lowest, links = ids[columns].copy(), set()
    for first in range(0, len(rows[0]), MATRIX_ROWS):
        block = rows[0][first:first + MATRIX_ROWS]
        common = _common_tokens(block, columns, owner, packed, len(ids))
        similar = common.astype(np.int64) * (100 + percent) >= percent * (sizes[block][:, None] + sizes[columns][None, :])
        # Both sides take the smallest name in reach until nothing changes; columns keep theirs for the next block.
        left, right = _smallest_names(similar, ids[block], lowest)
        for old, new in ((ids[block], left), (lowest, right)):
            links.update(zip(old[old != new].tolist(), new[old != new].tolist(), strict=True))
        lowest = right
    return sorted(links)


def _common_tokens(rows: np.ndarray, columns: np.ndarray, owner: np.ndarray, tokens: np.ndarray, sets: int) -> np.ndarray:
    """How many tokens each set of ``rows`` shares with each of ``columns``; ``tokens`` ascend, with their sets in ``owner``."""
    places = []
    for chosen in (rows, columns):
        place = np.full(sets, -1)
        place[chosen] = np.arange(len(chosen))
        places.append(place)
    common = np.zeros((len(rows), len(columns)), np.float32)
    for first in range(0, int(tokens[-1]) + 1, MATRIX_COLUMNS):
        a, b = np.searchsorted(tokens, [first, first + MATRIX_COLUMNS])
        block, own = tokens[a:b] - first, owner[a:b]
        matrices = []
        for chosen, place in zip((rows, columns), places, strict=True):
            matrix = np.zeros((len(chosen), int(block.max()) + 1), np.float32)
            at = place[own]
            matrix[at[at >= 0], block[at >= 0]] = 1
            matrices.append(matrix)
        common += matrices[0] @ matrices[1].T
    return common


def _smallest_names(similar: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest name that each row and each column reaches over similar pairs."""
    top = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(similar, left[:, None], top).min(axis=0))
        new_left = np.minimum(left, np.where(similar, new_right[None, :], top).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets, found in each pair of groups that have a token of the matrix in common."""
    matrix = groups.select("part", F.explode("rare").alias("token")).groupBy("token", "part").agg(F.count("*").alias("sets"))
    other = matrix.select("token", F.col("part").alias("other"))
    pairs = (matrix.join(other, "token").filter("part < other or part = other and sets > 1")
             .select("part", "other").distinct())
    named = pairs.select(F.struct("part", "other").alias("pair"), F.explode(F.array_distinct(F.array("part", "other"))).alias("part"))
    members = groups.select("doc_id", "part").join(sets.select("doc_id", "tokens"), "doc_id")

    def open_pair(table: pa.Table) -> pa.Table:
        part = table["part"].to_numpy()
        tokens = table["tokens"].combine_chunks()
        flat, offsets = tokens.values.to_numpy(zero_copy_only=False), tokens.offsets.to_numpy()
        lists = [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        found = spanning_links(table["doc_id"].to_numpy(), lists, (part != part.min()).astype(np.int64), percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    opened = named.join(members, "part").select("pair", "part", "doc_id", "tokens")
    return opened.groupBy("pair").applyInArrow(open_pair, "a long, b long")


def similarity_classes(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row: the smallest ``doc_id`` reachable over similar documents.

    Documents link when the Jaccard similarity of their word n-grams is at least
    ``percent`` per cent. Texts without words, null ones included, link with
    nothing. ``doc_id`` identifies a document; rows that repeat one get one
    result each.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "near-copies")
    _read_sets(docs, words, percent).write.parquet(f"{root}/sets")
    sets = spark.read.schema(SETS).parquet(f"{root}/sets")
    _possible(sets, percent).write.parquet(f"{root}/possible")
    _whole_sets(docs, spark.read.schema("doc_id bigint").parquet(f"{root}/possible"), words).write.parquet(f"{root}/whole")
    whole = spark.read.schema("doc_id bigint, tokens array<bigint>").parquet(f"{root}/whole").withColumn("n", F.size("tokens"))
    looked_at = F.least("n", F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
                        + F.floor(F.col("n") * SECOND_EXTRA)).cast("int")
    rarest = _rarest_shared(whole.select("doc_id", "n", F.slice("tokens", F.lit(1), looked_at).alias("head")), percent)
    _groups(rarest).select("doc_id", "part", "rare").write.parquet(f"{root}/groups")
    groups = spark.read.schema("doc_id bigint, part bigint, rare array<bigint>").parquet(f"{root}/groups")
    reached = smallest_reachable(_links(whole, groups, percent))
    worded = sets.filter("n_shingles > 0").select("doc_id", "n_shingles", "digest")
    (worded.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")).join(reached, "node", "left")
     .select("digest", "copies", F.coalesce("component", "node").alias("component_id")).write.parquet(f"{root}/classes"))
    same = spark.read.schema("digest binary, copies bigint, component_id bigint").parquet(f"{root}/classes")
    wordless = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return join_groups(worded, same, "digest", "copies").select("doc_id", "n_shingles", "component_id").unionByName(wordless)


def drop_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents with one row of each class of near copies, that with the smallest ``doc_id``; all columns stay.

    Rows are told apart by keys of their own, so ``doc_id`` may be null or repeated.
    """
    rows = keyed_rows(docs)
    classes = similarity_classes(rows.select(F.col(ROW).alias("doc_id"), "text"), words, percent).select(
        F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = rows.select(ROW, "doc_id").join(classes, ROW).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    dropped = classes.select(ROW).join(kept, ROW, "left_anti")
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)


def trigram_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of the documents of a corpus folder that share nine tenths of their three-word sequences."""
    return similarity_classes(read_table(spark, folder, "documents"), words=3, percent=90)
