"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into byte ranges. Where a range of each ends at the
same byte, the text has a shared cut. Cuts are found by divide and conquer: in
each stretch the common end nearest to the middle is located by bisection, and
both halves are searched the same way; a stretch without a cut is a group of
tokens that only fit together as a whole. All stretches of a chunk of texts are
halved at once.

The tokens of both sides that end at a cut are linked. How often each pair of
ids is linked in the whole corpus tells which ids stand for each other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderstar.llm.arrays import ragged_take, text_chunks
from orderstar.llm.bpe import BytePairCodec, default_vocabulary
from orderstar.session import fresh_dir
from orderstar.sources.tables import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: So many of the most frequent id pairs are sent to all tasks; the others are looked up by a join.
COMMON_PAIRS = 1 << 18
LINKS = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
         "pairs array<bigint>, times array<bigint>")


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Indexes of the ends in ``a_ends`` that ``b_ends`` has too; both ascend.

    ``firsts`` and ``lasts`` bound the tokens of each text; every text's last
    token ends at a cut.
    """
    cuts = [lasts]
    low, high = firsts, lasts  # the ends from low up to, not including, high are still to be searched
    while True:
        some = low < high
        low, high = low[some], high[some]
        if len(low) == 0:
            return np.sort(np.concatenate(cuts))
        at = _common_end_near_middle(a_ends, b_ends, low, high)
        found = at >= 0
        low, high, at = low[found], high[found], at[found]
        cuts.append(at)
        low, high = np.concatenate([low, at + 1]), np.concatenate([at, high])


def _common_end_near_middle(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each stretch the index of the common end nearest to its middle, or -1."""
    result = np.full(len(low), -1)
    middle, left = (low + high) // 2, np.arange(len(low))
    step = 0
    while len(left):
        for probe in ((middle[left] + step, middle[left] - step) if step else (middle[left],)):
            inside = (probe >= low[left]) & (probe < high[left]) & (result[left] < 0)
            at, ends = left[inside], a_ends[probe[inside]]
            same = b_ends[np.searchsorted(b_ends, ends)] == ends
            result[at[same]] = probe[inside][same]
        step += 1
        left = left[(result[left] < 0) & ((middle[left] + step < high[left]) | (middle[left] - step >= low[left]))]
    return result


def _decimals(size: int, marks: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every id below ``size`` as decimal text, followed by each of ``marks``: flat bytes, starts and lengths."""
    texts = [f"{i}{mark}".encode() for i in range(size) for mark in marks]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary (A) and of a sentence piece model (B)."""

    def __init__(self, vocabulary_path: str, model_path: str):
        self.a = BytePairCodec(vocabulary_path)
        self.a.special = {}  # the strings of special tokens are plain text
        self.b = SentencePieceProcessor(model_file=model_path)
        self.b_size = self.b.get_piece_size()
        pieces = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(map(self.b.id_to_piece, range(self.b_size)))]
        self.b_lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.b_starts = np.cumsum(self.b_lengths) - self.b_lengths
        self.b_data = np.frombuffer(b"".join(pieces), np.uint8)
        # Ids of A are followed by "," or "|", ids of B by ",", ";" or, at a text's end, nothing.
        a_text, b_text = _decimals(self.a.size, ",|"), _decimals(self.b_size, ",;") + _decimals(self.b_size, " ")
        self.text = np.concatenate([a_text[0], b_text[0], b_text[3]])
        b_from, last_from = len(a_text[0]), len(a_text[0]) + len(b_text[0])
        self.text_starts = np.concatenate([a_text[1], b_text[1] + b_from, b_text[4] + last_from])
        self.text_lengths = np.concatenate([a_text[2], b_text[2], b_text[5] - 1])

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and their offsets by text, of A and of B; none where either side's bytes differ from the text.

        Each text starts with the space that B adds by itself.
        """
        raw = data.tobytes()
        bounds = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
        a_ids, a_offsets = self.a.encode_chunk(data, offsets)
        lists = self.b.encode([raw[s + 1:e].decode() for s, e in bounds], num_threads=1)
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        b_ids = np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum()))
        b_offsets = np.concatenate([[0], np.cumsum(counts)])
        good = np.ones(len(lists), bool)
        for ids, own, lengths, read in ((a_ids, a_offsets, self.a.token_lengths, self.a.decode_bytes(a_ids)),
                                        (b_ids, b_offsets, self.b_lengths, ragged_take(self.b_data, self.b_starts[b_ids], self.b_lengths[b_ids]))):
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])[own].tolist()
            read = read.tobytes()
            good &= [read[s:e] == raw[a:b] for s, e, (a, b) in zip(ends[:-1], ends[1:], bounds, strict=True)]
        result = []
        for ids, own in ((a_ids, a_offsets), (b_ids, b_offsets)):
            sizes = np.where(good, np.diff(own), 0)
            result += [ragged_take(ids, own[:-1], sizes).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])]
        return tuple(result)

    def align(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, list | np.ndarray]:
        """Per text: numbers of tokens and groups, the digest of the groups, and the links by id pair."""
        a_ids, a_offsets, b_ids, b_offsets = self.tokens(data, offsets)
        a_ends, b_ends = np.cumsum(self.a.token_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids])
        filled = a_offsets[1:] > a_offsets[:-1]
        cuts = shared_cuts(a_ends, b_ends, a_offsets[:-1][filled], a_offsets[1:][filled] - 1)
        others = np.searchsorted(b_ends, a_ends[cuts])
        group_offsets = np.searchsorted(cuts, a_offsets)
        n_texts = len(offsets) - 1
        text_of_cut = np.repeat(np.arange(n_texts), np.diff(group_offsets))
        span = self.a.size * self.b_size
        keys, times = np.unique(text_of_cut * span + a_ids[cuts] * self.b_size + b_ids[others], return_counts=True)
        return {"n_a": np.diff(a_offsets), "n_b": np.diff(b_offsets), "n_groups": np.diff(group_offsets),
                "digests": self._digests(a_ids, b_ids, cuts, others, a_offsets, b_offsets),
                "pairs": keys % span, "times": times, "pair_offsets": np.searchsorted(keys, np.arange(n_texts + 1) * span)}

    def _digests(self, a_ids: np.ndarray, b_ids: np.ndarray, cuts: np.ndarray, others: np.ndarray,
                 a_offsets: np.ndarray, b_offsets: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        a_last, b_last = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_last[cuts] = 1
        b_last[others] = 1
        rows = np.zeros(len(a_ids) + len(b_ids), np.int64)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        b_before = np.concatenate([[0], others + 1])[a_group]
        rows[np.arange(len(a_ids)) + b_before] = 2 * a_ids + a_last
        b_rows = 2 * self.a.size + 2 * b_ids + b_last
        final = b_offsets[1:][b_offsets[1:] > b_offsets[:-1]] - 1
        b_rows[final] = 2 * self.a.size + 2 * self.b_size + b_ids[final]
        rows[np.arange(len(b_ids)) + (cuts + 1)[b_group]] = b_rows
        lengths = self.text_lengths[rows]
        text = ragged_take(self.text, self.text_starts[rows], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[a_offsets + b_offsets].tolist()
        return [hashlib.sha256(text[s:e]).hexdigest() if e > s else "" for s, e in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=1)
def aligner(vocabulary_path: str, model_path: str) -> Aligner:
    """The aligner of two vocabulary files, built once per Python worker."""
    return Aligner(vocabulary_path, model_path)


def _linked(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """Groups and links of every row's text, in the columns of ``LINKS``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(2), 1_000_000):
                found = aligner(vocabulary_path, model_path).align(data, offsets)
                lists = [pa.ListArray.from_arrays(pa.array(found["pair_offsets"], pa.int32()), pa.array(found[name]))
                         for name in ("pairs", "times")]
                numbers = [pa.array(found[name], pa.int64()) for name in ("n_a", "n_b", "n_groups")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], batch.column(1)[first:last], *numbers, pa.array(found["digests"], pa.string()), *lists],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), spaced).mapInArrow(link, LINKS)


def _judged_pairs(links: DataFrame, b_size: int) -> DataFrame:
    """Each id pair's number of links in the corpus, and whether no other pair with its B id has more."""
    counts = links.groupBy("pair").agg(F.sum("times").alias("links"))
    best = counts.groupBy((F.col("pair") % b_size).alias("b")).agg(F.max("links").alias("most"))
    return (counts.join(best, F.col("pair") % b_size == F.col("b"))
            .select("pair", "links", (F.col("links") == F.col("most")).cast("long").alias("best")))


def align_documents(docs: DataFrame, vocabulary_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document, one row per input row.

    ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups`` smallest groups of
    tokens that cover the same bytes, with ``groups_sha256`` over their ids;
    ``n_links`` pairs of tokens that end together; ``n_best`` of them whose pair
    is the commonest for its B id in the corpus, ties included; ``count_sum``,
    the links' corpus-wide counts added up.

    Null and empty texts, and those that a tokenizer does not reproduce byte by
    byte, have zeros and an empty digest. Rows that repeat a ``doc_id`` count
    each. Texts of any length are read whole; an empty table gives no rows.
    """
    spark, root = docs.sparkSession, fresh_dir(docs.sparkSession, "token-alignment")
    vocabulary_path = vocabulary_path or default_vocabulary()
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    b_size = SentencePieceProcessor(model_file=model_path).get_piece_size()
    _linked(docs, vocabulary_path, model_path).write.option("compression", "zstd").parquet(f"{root}/documents")
    aligned = spark.read.schema(LINKS).parquet(f"{root}/documents")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    _judged_pairs(links, b_size).write.parquet(f"{root}/pairs")
    pairs = spark.read.schema("pair bigint, links bigint, best bigint").parquet(f"{root}/pairs")
    common = F.broadcast(pairs.orderBy(F.desc("links"), "pair").limit(COMMON_PAIRS))
    totals = [F.sum(F.col("times") * F.col("links")).alias("count_sum"), F.sum(F.col("times") * F.col("best")).alias("n_best")]
    frequent = links.join(common, "pair").groupBy("row").agg(*totals)
    rare = links.join(common.select("pair"), "pair", "left_anti").join(pairs, "pair").groupBy("row").agg(*totals)
    scores = frequent.unionByName(rare).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    none = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def corpus_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of every document of a corpus folder."""
    return align_documents(read_table(spark, folder, "documents"))
