"""Text quality from random-indexing word vectors and a small two-layer network.

Every word has a fixed random index vector with few entries. Its word vector is
the sum of the index vectors of the words around it, over the whole corpus, so
words used alike have like vectors. A document is the mean of its words' vectors,
how far they spread and how alike neighbours are, with its length. A network
with one hidden layer is trained on a bounded sample of labelled documents; a
temperature, fitted to labelled documents that the network did not see, makes
its scores probabilities.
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
#: Word vectors: how many there are (rarer words share one), their size, and the entries of an index vector.
BUCKETS, SIZE, ENTRIES = 1 << 14, 32, 4
WINDOW = 2  # words on each side that count as a word's surroundings
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 24, 60, 64, 0.01, 1e-4
#: One in so many training documents is kept for the temperature.
CALIBRATION_SHARE = 5
CHUNK_BYTES = 1_000_000
THRESHOLD = 0.3
#: Labels of these documents are never learned from.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SPACE, SIGN, LETTER = 0, 1, 2
KINDS = np.array([SPACE if b in b" \t\n\x0b\x0c\r" else LETTER if b >= 128 or chr(b).isalnum() else SIGN for b in range(256)], np.uint8)
HASH = SpanHasher(256)
FEATURES = 2 * SIZE + 2


def _index_vectors() -> np.ndarray:
    """A sparse vector of +1 and -1 for each bucket; the last one, for no word, is empty."""
    rng = np.random.default_rng(11)
    vectors = np.zeros((BUCKETS + 1, SIZE), np.int32)
    for _ in range(ENTRIES):
        vectors[np.arange(BUCKETS), rng.integers(0, SIZE, BUCKETS)] = rng.choice([-1, 1], BUCKETS)
    return vectors


INDEX = _index_vectors()


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word and of each run of signs, with offsets by text."""
    data = LOWER[data]
    kinds = KINDS[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = kinds[1:] != kinds[:-1]
    border[offsets] = True
    edges = np.flatnonzero(border)
    inside = kinds[edges[:-1]] != SPACE
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return (HASH(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts, offsets)


def surroundings(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word the sum of the index vectors of the words around it in the same text."""
    n_texts = len(offsets) - 1
    place = np.arange(len(words)) + np.repeat(WINDOW * np.arange(1, n_texts + 1), np.diff(offsets))
    padded = np.full(len(words) + WINDOW * (n_texts + 1), BUCKETS)
    padded[place] = words
    vectors = INDEX[padded]
    near = np.zeros((len(words), SIZE), np.int32)
    for step in range(1, WINDOW + 1):
        near += vectors[place - step] + vectors[place + step]
    return near


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every bucket, from all texts; a table of fixed size, whatever the corpus."""
    names = [f"v{i}" for i in range(SIZE)]
    schema = "bucket int, n long, " + ", ".join(f"{name} long" for name in names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BUCKETS, SIZE + 1), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words, starts = word_buckets(data, offsets)
                near = surroundings(words, starts)
                sums[:, 0] += np.bincount(words, minlength=BUCKETS)
                for i in range(SIZE):
                    sums[:, i + 1] += np.bincount(words, weights=near[:, i], minlength=BUCKETS).astype(np.int64)
        seen = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(column) for column in sums[seen].T)], ["bucket", "n", *names])

    rows = docs.select("text").mapInArrow(add_up, schema).groupBy("bucket").agg(*(F.sum(name).alias(name) for name in ["n", *names]))
    table = np.array([list(r) for r in rows.collect()], np.float64).reshape(-1, SIZE + 2)
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    if len(table):
        means = table[:, 2:] / table[:, 1:2]
        means -= table[:, 2:].sum(axis=0) / table[:, 1].sum()  # what all words have around them tells nothing
        vectors[table[:, 0].astype(np.int64)] = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    return vectors


def pool(vectors: np.ndarray, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's mean word vector, its spread, the likeness of neighbours, and its length; a text without words has zeros."""
    counts = np.diff(offsets)
    result = np.zeros((len(counts), FEATURES), np.float32)
    filled = counts > 0
    if filled.any():
        own, starts, n = vectors[words], offsets[:-1][filled], counts[filled, None]
        mean = np.add.reduceat(own, starts, axis=0) / n
        spread = np.sqrt(np.maximum(np.add.reduceat(own * own, starts, axis=0) / n - mean ** 2, 0))
        alike = np.append(np.einsum("ij,ij->i", own[1:], own[:-1]), 0)
        alike[offsets[1:][filled] - 1] = 0  # a text's last word has no neighbour after it
        result[filled] = np.concatenate([mean, spread, np.add.reduceat(alike, starts)[:, None] / n, np.log1p(n)], axis=1)
    return result


@dataclass
class Network:
    """Scaling of the features, two layers, and the temperature of the scores."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        layer = np.tanh((features - self.center) / self.scale @ self.hidden + self.hidden_bias)
        return (layer @ self.output + self.bias).astype(np.float64)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def train(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, seed: int = 5) -> Network:
    """Fit the network with Adam, and its temperature to every fifth document, which it does not learn from.

    ``weights`` says how many documents each one stands for. With labels of one
    class only, every score is that class's share, smoothed.
    """
    rng = np.random.default_rng(seed)
    share = (np.sum(weights * labels) + 0.5) / (np.sum(weights) + 1)
    center = features.mean(axis=0) if len(features) else np.zeros(FEATURES)
    scale = features.std(axis=0) + 1e-3 if len(features) else np.ones(FEATURES)
    net = Network(center, scale, rng.normal(0, 1 / np.sqrt(FEATURES), (FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
                  np.array(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return net
    order = rng.permutation(len(labels))
    aside, learned = order[::CALIBRATION_SHARE], np.delete(order, np.s_[::CALIBRATION_SHARE])
    inputs, weights = (features - center) / scale, weights / weights.mean()
    values = [net.hidden, net.hidden_bias, net.output, net.bias]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(max(EPOCHS, EPOCHS * 1000 // len(learned))):
        for rows in np.array_split(rng.permutation(learned), max(1, len(learned) // BATCH)):
            layer = np.tanh(inputs[rows] @ net.hidden + net.hidden_bias)
            error = weights[rows] * (1 / (1 + np.exp(-np.clip(layer @ net.output + net.bias, -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, net.output) * (1 - layer ** 2)
            gradients = [inputs[rows].T @ back + DECAY * net.hidden, back.sum(axis=0), layer.T @ error + DECAY * net.output, error.sum()]
            step += 1
            for value, gradient, mean, square in zip(values, gradients, first, second, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                value -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    logits, known, weight = net.logits(features[aside]), labels[aside], weights[aside]
    loss = lambda t: np.sum(weight * (np.logaddexp(0, logits / t) - known * logits / t))
    net.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))
    return net


def train_on(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, most: int = TRAINING_DOCUMENTS) -> Network:
    """Fit the network to labelled documents outside the held-out fifth, at most ``most`` of each class."""
    known = labels.filter(F.col("quality").isin(0, 1) & ~F.expr(HELD_OUT)).select("doc_id", F.col("quality").cast("int"))
    counts = {r.quality: r.n for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    picked = [known.filter(F.col("quality") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    rows = _pooled(sample.select("doc_id", "text", "quality"), vectors, "doc_id long, quality int, features array<float>").collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.features))
    labels = np.array([r.quality for r in rows], np.float64)
    weights = np.where(labels == 1, max(1.0, counts.get(1, 0) / most), max(1.0, counts.get(0, 0) / most))
    return train(np.array([r.features for r in rows], np.float64).reshape(-1, FEATURES), labels, weights)


def _pooled(docs: DataFrame, vectors: np.ndarray, schema: str) -> DataFrame:
    """``doc_id``, a third column and the pooled features of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                features = pool(shared.value, *word_buckets(data, offsets))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1) * FEATURES, pa.int32()), pa.array(features.reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], batch.column(2)[first:last], lists], ["doc_id", "quality", "features"])

    return docs.mapInArrow(read, schema)


def score_documents(docs: DataFrame, vectors: np.ndarray, net: Network) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every row, from its whole text.

    Null texts count as empty; an empty text has a score too. Rows that repeat a
    ``doc_id`` get one result each; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vectors, net))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                scores = shared.value[1].score(pool(shared.value[0], *word_buckets(data, offsets)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of a corpus folder, by a network fitted to its labels."""
    docs = read_table(spark, folder, "documents")
    vectors = learn_word_vectors(docs)
    scored = score_documents(docs, vectors, train_on(docs, read_table(spark, folder, "labels"), vectors))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
