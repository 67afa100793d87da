"""Toxicity scores from a small convolutional network over hashed word embeddings.

Each word is the sum of the embeddings of itself and of its first letters, so
that new forms of a known stem are recognised. Filters of several widths run
over the whole text and keep their maximum. The network is trained in numpy on
a bounded sample of labelled documents. Its thresholds are set per language;
the language is told from the text's own function words, so a score depends on
the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrays import SpanHasher, text_chunks
from orderstar.sources.tables import read_table

#: At most this many labelled documents of each class are learned from.
TRAINING_DOCUMENTS = 4000
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
STEMS = (4, 6)  # bytes of a word's start that have embeddings of their own
EPOCHS, BATCH, RATE = 6, 32, 0.02
MIN_TEXTS = 6  # a word or stem must occur in so many of the training texts to have an embedding
THRESHOLD = 0.3
#: Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was on are this from",
    "de": "der die und das den von mit ist für auf dem nicht im ein",
    "fr": "le les des et une est dans pour que qui sur du par avec",
    "es": "el los las del y en por con una para se su como al",
}
#: Labels of these documents are never learned from.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Lower-casing of ASCII letters, and which bytes belong to words: letters, digits and all non-ASCII."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    word = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    return lower, word


LOWER, IN_WORD = _byte_kinds()
HASH = SpanHasher(256)
PAD = BUCKETS  # between texts, so that no filter spans two


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed ids of each word and its stems, shape (words, 3), with word offsets by text."""
    data = LOWER[data]
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    cuts = np.zeros(len(data) + 2, bool)
    cuts[offsets + 1] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cuts[1:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cuts[2:])) + 1
    columns = [HASH(data, starts, ends), *(HASH(data, starts, np.minimum(ends, starts + n)) for n in STEMS)]
    ids = np.stack([(c + np.uint64(i)) % np.uint64(BUCKETS) for i, c in enumerate(columns)], axis=1).astype(np.int32)
    return ids, np.searchsorted(starts, offsets)


def _language_of_word() -> np.ndarray:
    languages = np.zeros(BUCKETS + 1, np.uint8)
    for i, words in enumerate(FUNCTION_WORDS.values()):
        data = np.frombuffer(words.encode(), np.uint8)
        languages[word_features(data, np.array([0, len(data)]))[0][:, 0]] = i + 1
    return languages


LANGUAGE = _language_of_word()


def languages(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of each text's likeliest language; texts without function words count as the first."""
    words = LANGUAGE[ids[:, 0]]
    counts = [np.diff(np.concatenate([[0], np.cumsum(words == i + 1)])[offsets]) for i in range(len(FUNCTION_WORDS))]
    return np.argmax(counts, axis=0)


@dataclass
class Network:
    """Embeddings, filters by width, and the output layer, with the threshold of each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    bias: float
    thresholds: np.ndarray

    @classmethod
    def new(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.1, (BUCKETS + 1, SIZE)).astype(np.float32)
        embeddings[PAD] = 0
        filters = [rng.normal(0, 0.4, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        return cls(embeddings, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                   rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), 0.0,
                   np.full(len(FUNCTION_WORDS), 0.5))

    def _pad(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gap = max(WIDTHS) - 1
        starts = offsets[:-1] + gap * np.arange(len(offsets) - 1)
        padded = np.full((len(ids) + gap * (len(offsets) - 1) + gap + 1, ids.shape[1]), PAD, np.int32)
        padded[np.arange(len(ids)) + np.repeat(gap * np.arange(len(offsets) - 1), np.diff(offsets))] = ids
        return padded, starts

    def pool(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Each text's highest response of every filter."""
        padded, starts = self._pad(ids, offsets)
        words = self.embeddings[padded[:, 0]]
        for k in range(1, ids.shape[1]):
            words += self.embeddings[padded[:, k]]
        n, pooled, responses = len(padded) - max(WIDTHS) + 1, [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases, strict=True):
            response = words[:n] @ weights[0]
            for j in range(1, width):
                response += words[j:n + j] @ weights[j]
            responses.append(response)
            pooled.append(np.maximum(np.maximum.reduceat(response, starts, axis=0) + bias, 0))
        return np.concatenate(pooled, axis=1), responses, padded, starts

    def probability(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pooled = self.pool(ids, offsets)[0]
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30).astype(np.float64)))

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probabilities moved so that each language's threshold lies at ``THRESHOLD``."""
        p, cut = self.probability(ids, offsets), self.thresholds[languages(ids, offsets)]
        return np.where(p < cut, p / cut * THRESHOLD, THRESHOLD + (p - cut) / (1 - cut) * (1 - THRESHOLD))


def _step(net: Network, moments: dict[str, np.ndarray], ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> None:
    """One AdaGrad step on a batch; only the words that won a maximum get a gradient."""
    pooled, responses, padded, starts = net.pool(ids, offsets)
    p = 1 / (1 + np.exp(-np.clip(pooled @ net.output + net.bias, -30, 30)))
    error = ((p - labels) / len(labels)).astype(np.float32)

    def move(name: str, value: np.ndarray, gradient: np.ndarray, at=slice(None)) -> None:
        moments.setdefault(name, np.full(value.shape, 1e-6, np.float32))[at] += gradient ** 2
        value[at] -= RATE * gradient / np.sqrt(moments[name][at])

    back = np.outer(error, net.output) * (pooled > 0)
    ends = np.append(starts[1:], len(responses[0]))
    rows, gradients = [], []
    for k, (width, response) in enumerate(zip(WIDTHS, responses, strict=True)):
        own = back[:, k * FILTERS:(k + 1) * FILTERS]
        won = np.stack([a + np.argmax(response[a:b], axis=0) for a, b in zip(starts, ends, strict=True)])
        for j in range(width):
            word = padded[won + j]
            values = net.embeddings[word].sum(axis=2)
            spread = own[:, :, None] * net.filters[k][j].T[None]
            rows.append(word.reshape(-1))
            gradients.append(np.repeat(spread.reshape(-1, SIZE), word.shape[2], axis=0))
            move(f"filter{k}.{j}", net.filters[k][j], np.einsum("tf,tfs->sf", own, values))
        move(f"bias{k}", net.biases[k], own.sum(axis=0))
    move("output", net.output, pooled.T @ error)
    net.bias -= RATE * float(error.sum())
    touched, back_to = np.unique(np.concatenate(rows), return_inverse=True)
    total = np.zeros((len(touched), SIZE), np.float32)
    np.add.at(total, back_to, np.concatenate(gradients))
    total[~net.embeddings[touched].any(axis=1)] = 0
    move("embeddings", net.embeddings, total, touched)


def _best_threshold(p: np.ndarray, labels: np.ndarray, weights: np.ndarray, default: float) -> float:
    """The cut with the highest F1, halfway to the next score; ``default`` unless both classes occur."""
    if len(np.unique(labels)) < 2:
        return default
    order = np.argsort(-p, kind="stable")
    hits, misses = np.cumsum((weights * labels)[order]), np.cumsum((weights * (1 - labels))[order])
    f1 = 2 * hits / (hits + misses + hits[-1])
    f1[:-1][p[order][1:] == p[order][:-1]] = 0
    best = int(np.argmax(f1))
    after = p[order][best + 1] if best + 1 < len(p) else 0.0
    return float(np.clip((p[order][best] + after) / 2, 0.02, 0.98))


def _place_words(net: Network, texts: list[tuple[np.ndarray, int]], labels: np.ndarray) -> None:
    """Start each embedding along one axis by how much likelier its word is in texts of label 1.

    Words of fewer than ``MIN_TEXTS`` texts get none, now and in training: else
    the network learns texts by heart.
    """
    found = [np.bincount(np.concatenate([np.unique(ids) for ids, y in texts if y == label]), minlength=BUCKETS + 1)
             for label in (0, 1)]
    clean, toxic = ((n + 0.5) / (np.sum(labels == label) + 1) for label, n in enumerate(found))
    net.embeddings *= 0.1
    net.embeddings[:, 0] += 0.2 * np.log(toxic / clean).astype(np.float32)
    net.embeddings[found[0] + found[1] < MIN_TEXTS] = 0
    net.embeddings[PAD] = 0


def train(texts: list[tuple[np.ndarray, int]], clean_weight: float = 1.0, seed: int = 7) -> Network:
    """Fit the network to ``(word features, label)`` pairs; ``clean_weight`` says how many each clean one stands for."""
    net, moments, rng = Network.new(seed), {}, np.random.default_rng(seed)
    labels = np.array([y for _, y in texts], np.float64)
    if len(np.unique(labels)) < 2:
        net.output[:], net.bias = 0, -3.0
        return net
    _place_words(net, texts, labels)
    join = lambda rows: (np.concatenate([texts[i][0] for i in rows]),
                         np.concatenate([[0], np.cumsum([len(texts[i][0]) for i in rows])]))
    for _ in range(max(EPOCHS, EPOCHS * 2000 // len(texts))):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            _step(net, moments, *join(rows), labels[rows])
    blocks = [np.arange(len(texts))[at:at + BATCH] for at in range(0, len(texts), BATCH)]
    p = np.concatenate([net.probability(*join(b)) for b in blocks])
    language = np.concatenate([languages(*join(b)) for b in blocks])
    weights = np.where(labels == 1, 1.0, clean_weight)
    overall = _best_threshold(p, labels, weights, 0.5)
    net.thresholds = np.array([_best_threshold(p[language == i], labels[language == i], weights[language == i], overall)
                               for i in range(len(FUNCTION_WORDS))])
    return net


def train_on(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Network:
    """Fit the network to labelled documents outside the held-out quarter, at most ``most`` of each class."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~F.expr(HELD_OUT)).select("doc_id", "toxic")
    counts = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    picked = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, data, offsets in text_chunks(batch.column(1)):
                ids, words = word_features(data, offsets)
                rows += [ids[a:b].astype("<i4").tobytes() for a, b in zip(words[:-1], words[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(rows, pa.binary())],
                                             ["doc_id", "toxic", "ids"])

    rows = sample.select("doc_id", "text", F.col("toxic").cast("int")).mapInArrow(
        features, "doc_id long, toxic int, ids binary").collect()
    texts = [(np.frombuffer(r.ids, "<i4").reshape(-1, 1 + len(STEMS)), r.toxic) for r in sorted(rows, key=lambda r: r.doc_id)]
    return train(texts, max(1.0, counts.get(0, 0) / most))


def score_documents(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1), 500_000):
                scores = shared.value.score(*word_features(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, net: Network) -> DataFrame:
    """The rows whose text scores below ``THRESHOLD``; all columns stay."""
    shared, at = docs.sparkSession.sparkContext.broadcast(net), docs.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(*word_features(data, offsets)) for _, _, data, offsets in text_chunks(batch.column(at), 500_000)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < THRESHOLD))

    return docs.mapInArrow(judge, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a corpus folder, by a network fitted to its labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, train_on(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
