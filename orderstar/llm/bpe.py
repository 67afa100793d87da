"""Byte-level BPE encoding and decoding by speculation and verification.

Texts are split into words as the tokenizer's pattern does. For the distinct
words of a chunk, a trie proposes the greedy longest-match tokens; a proposal is
the true encoding exactly when every adjacent pair of its tokens encodes to
itself, which one vectorised lookup tests for all pairs. Only the words that
fail are merged step by step.

Null texts count as empty and have no tokens. The text of a special token
inside a document becomes that token, as in the tokenizer itself.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from orderstar.llm.arrays import SpanHasher, ragged_take, text_chunks
from orderstar.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English contractions that are words of their own after an apostrophe.
SHORT_CONTRACTIONS, LONG_CONTRACTIONS = "stmd", ("re", "ve", "ll")
SEPARATOR = "Ā"  # no byte, so no token crosses it


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            kinds[code] = LETTER
        elif kind == "N":
            kinds[code] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def _byte_alphabet() -> dict[str, int]:
    """The vocabulary file writes printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def split_words(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Start positions of the words of consecutive non-empty texts, given as one array of code points.

    A word is a run of letters, of digits or of other signs with at most one
    space before it, an English contraction, or remaining white space.
    """
    n = len(codes)
    kinds = _character_classes()[codes]
    first_of_text = np.zeros(n + 1, bool)
    first_of_text[text_starts] = True
    first_of_text[n] = True
    run = first_of_text.copy()
    run[1:n] |= kinds[1:] != kinds[:-1]
    run_starts = np.flatnonzero(run[:n])
    run_ends = np.append(run_starts[1:], n)
    starts = run[:n].copy()
    # The last white space before a word stands apart; a plain space joins the word.
    before_word = (kinds[run_starts] == SPACE) & ~first_of_text[run_ends]
    last = run_ends[before_word] - 1
    starts[last] = True
    joined = last[codes[last] == 0x20] + 1
    starts[joined] = False
    # Contractions: a lone apostrophe that starts a word, then its letters.
    marks = run_starts[(run_ends - run_starts == 1) & (codes[run_starts] == 0x27) & starts[run_starts]
                       & ~first_of_text[run_ends]]
    if len(marks):
        one = codes[marks + 1]
        two = np.where(marks + 2 < n, codes[np.minimum(marks + 2, n - 1)], 0)
        two[first_of_text[np.minimum(marks + 2, n)]] = 0
        short = np.isin(one, [ord(c) for c in SHORT_CONTRACTIONS])
        long = np.zeros(len(marks), bool)
        for a, b in LONG_CONTRACTIONS:
            long |= (one == ord(a)) & (two == ord(b))
        starts[marks[short | long] + 1] = False
        after = np.concatenate([marks[short] + 2, marks[long] + 3])
        starts[after[after < n]] = True
    return np.flatnonzero(starts)


class BytePairCodec:
    """Encodes and decodes texts with a byte-level BPE vocabulary file."""

    #: Remembered results per worker; beyond these they are forgotten and found anew.
    MAX_KNOWN_PAIRS = 2_000_000
    MAX_KNOWN_WORDS = 1_000_000

    def __init__(self, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet, vocabulary = _byte_alphabet(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        to_bytes = lambda token: bytes(alphabet[c] for c in token)
        ids = {to_bytes(t): i for t, i in vocabulary.items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ranks = {bytes([b]): b for b in range(256)}
        for left, right in merges:
            ranks.setdefault(to_bytes(left + right), len(ranks))
        self.special = special
        self.ranks = ranks
        self.size = max([*ids.values(), *special.values()]) + 1
        self.id_of_rank = np.zeros(len(ranks), np.uint32)
        for token, rank in ranks.items():
            self.id_of_rank[rank] = ids[token]
        self.merger = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        texts = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        self.token_lengths = np.array([len(texts.get(i, b"")) for i in range(self.size)], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_data = np.frombuffer(b"".join(texts.get(i, b"") for i in range(self.size)), np.uint8)
        self.texts = texts
        self.trie = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.merge(token) == [rank]:
                self.trie.add_word(token.decode("latin-1"), int(self.id_of_rank[rank]))
        self.trie.make_automaton()
        self.hash_words = SpanHasher(0x110000)
        self._forget_pairs()
        self._forget_words()

    def _forget_pairs(self) -> None:
        self.pairs, self.pair_holds = np.zeros(0, np.int64), np.zeros(0, bool)

    def _forget_words(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.word_starts = self.word_counts = np.zeros(0, np.int64)
        self.word_ids = np.zeros(0, np.uint32)

    def merge(self, word: bytes) -> list[int]:
        """Ranks of a word's tokens by exact merging: always the lowest-ranked adjacent pair first."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbouring tokens encodes to itself."""
        keys, back = np.unique(left.astype(np.int64) * self.size + right, return_inverse=True)
        at = np.searchsorted(self.pairs, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.pairs)
        known[inside] = self.pairs[at[inside]] == keys[inside]
        holds = np.zeros(len(keys), bool)
        holds[known] = self.pair_holds[at[known]]
        if not known.all():
            new = keys[~known]
            fresh = []
            for key in new.tolist():
                a, b = divmod(key, self.size)
                fresh.append([int(self.id_of_rank[r]) for r in self.merge(self.texts[a] + self.texts[b])] == [a, b])
            holds[~known] = fresh
            if len(self.pairs) > self.MAX_KNOWN_PAIRS:
                self._forget_pairs()
            pairs, pair_holds = np.append(self.pairs, new), np.append(self.pair_holds, fresh)
            order = np.argsort(pairs, kind="stable")
            self.pairs, self.pair_holds = pairs[order], pair_holds[order].astype(bool)
        return holds[back]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, flat, and the number of tokens of each."""
        raw = [w if w.isascii() else w.encode().decode("latin-1") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        found = list(self.trie.iter_long(SEPARATOR.join(raw)))
        ends = np.fromiter((m[0] for m in found), np.int64, len(found)) + 1
        ids = np.fromiter((m[1] for m in found), np.int64, len(found))
        word_ends = np.cumsum(lengths + 1) - 1
        owner = np.searchsorted(word_ends, ends)
        covered = np.bincount(owner, weights=self.token_lengths[ids], minlength=len(raw)).astype(np.int64)
        good = covered == lengths
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        holds = self._compatible(ids[inner], ids[inner + 1])
        good[owner[inner[~holds]]] = False
        counts = np.bincount(owner, minlength=len(raw))
        failing = np.flatnonzero(~good)
        if len(failing) == 0:
            return ids.astype(np.uint32), counts
        merged = [self.merger.encode_ordinary(words[i]) for i in failing.tolist()]
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        flat = self.id_of_rank[np.fromiter((r for m in merged for r in m), np.int64, int(sizes.sum()))]
        starts = np.cumsum(counts) - counts
        starts[failing] = len(ids) + np.cumsum(sizes) - sizes
        counts[failing] = sizes
        return ragged_take(np.concatenate([ids.astype(np.uint32), flat]), starts, counts), counts

    def _encode_plain(self, data: bytes, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_texts = len(starts) - 1
        if len(codes) == 0:
            return np.zeros(0, np.uint32), np.zeros(n_texts + 1, np.int64)
        text = data.decode("utf-8")
        words = split_words(codes, starts[:-1][starts[1:] > starts[:-1]])
        word_ends = np.append(words[1:], len(codes))
        keys, first, which = np.unique(self.hash_words(codes, words, word_ends), return_index=True, return_inverse=True)
        if len(self.words) > self.MAX_KNOWN_WORDS:
            self._forget_words()
        at = np.searchsorted(self.words, keys)
        new = np.append(self.words, np.uint64(0))[at] != keys
        new |= at == len(self.words)
        if new.any():
            spans = zip(words[first[new]].tolist(), word_ends[first[new]].tolist(), strict=True)
            ids, counts = self.encode_words([text[a:b] for a, b in spans])
            begins = len(self.word_ids) + np.cumsum(counts) - counts
            self.words = np.insert(self.words, at[new], keys[new])
            self.word_starts = np.insert(self.word_starts, at[new], begins)
            self.word_counts = np.insert(self.word_counts, at[new], counts)
            self.word_ids = np.concatenate([self.word_ids, ids])
            at = np.searchsorted(self.words, keys)
        taken = self.word_counts[at][which]
        totals = np.concatenate([[0], np.cumsum(taken)])
        return ragged_take(self.word_ids, self.word_starts[at][which], taken), totals[np.searchsorted(words, starts)]

    def encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts given as UTF-8 bytes with offsets: flat ids, and their offsets."""
        raw = data.tobytes()
        if any(s.encode() in raw for s in self.special):
            return self._encode_with_special([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        leading = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        return self._encode_plain(raw, codes, leading[offsets])

    def _encode_with_special(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, offsets = [], [0]
        for text in texts:
            total = offsets[-1]
            while text:
                at, mark = min(((text.find(s), s) for s in self.special if s in text), default=(len(text), ""))
                raw = text[:at].encode()
                codes = np.frombuffer(text[:at].encode("utf-32-le"), np.uint32)
                parts.append(self._encode_plain(raw, codes, np.array([0, len(codes)]))[0])
                total += len(parts[-1])
                if mark:
                    parts.append(np.array([self.special[mark]], np.uint32))
                    total += 1
                text = text[at + len(mark):]
            offsets.append(total)
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.array(offsets)

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        data = np.frombuffer(text.encode(), np.uint8)
        return self.encode_chunk(data, np.array([0, len(data)]))[0].tolist()

    def decode_bytes(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that a sequence of ids stands for."""
        return ragged_take(self.token_data, self.token_starts[ids], self.token_lengths[ids])

    def decode(self, ids: list[int]) -> str:
        """The text of one sequence of ids; bytes that are no UTF-8 become replacement characters."""
        return self.decode_bytes(np.array(ids, np.int64)).tobytes().decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec(vocabulary_path: str) -> BytePairCodec:
    """The codec of a vocabulary file, built once per Python worker."""
    return BytePairCodec(vocabulary_path)


def default_vocabulary() -> str:
    """The vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_column(column: pa.Array, vocabulary_path: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Encode a text column chunk by chunk: ``(first_row, last_row, ids, offsets)``."""
    coder = codec(vocabulary_path)
    for first, last, data, offsets in text_chunks(column):
        yield first, last, *coder.encode_chunk(data, offsets)


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Each document's ``doc_id`` and ``ids`` (array of int), one row per input row."""
    path = vocabulary_path or default_vocabulary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, offsets in encode_column(batch.column(1), path):
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every text, decode its ids again, and return lengths and digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (the decoded text in UTF-8)
    and ``lossless``, whether the decoded text equals the original.
    """
    path = vocabulary_path or default_vocabulary()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(path)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                ids, id_offsets = coder.encode_chunk(data, offsets)
                decoded = coder.decode_bytes(ids)
                ends = np.concatenate([[0], np.cumsum(coder.token_lengths[ids])])[id_offsets]
                rows = [[], [], []]
                for i in range(last - first):
                    text = decoded[ends[i]:ends[i + 1]].tobytes().decode("utf-8", errors="replace").encode()
                    rows[0].append(hashlib.sha256(ids[id_offsets[i]:id_offsets[i + 1]].astype("<u4").tobytes()).hexdigest())
                    rows[1].append(hashlib.sha256(text).hexdigest())
                    rows[2].append(text == data[offsets[i]:offsets[i + 1]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(np.diff(id_offsets)), *map(pa.array, rows)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, lossless boolean")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The encoding and decoding of every document of a corpus folder, as digests."""
    return round_trip(read_table(spark, folder, "documents"))
