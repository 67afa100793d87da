"""Phrase collocations from a weighted de Bruijn graph of a corpus.

The nodes are pairs of neighbouring words; an edge from ``a b`` to ``b c`` is
the three-word phrase ``a b c``, with the number of its occurrences as weight.
Every occurrence of a pair leaves its node by one edge, or ends its piece of
text there; so a pair's count is its node's outflow plus the piece ends, and
only the longest phrases are counted in the text. Stretches of the frequent
graph where every node has one way in and one way out are compacted to runs:
their length tells a collocation from a part of a passage that is repeated as a
whole.

Words are handled as 64-bit hashes of language and spelling. Should two words
ever share one, all are hashed anew with another seed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.arrays import SpanHasher, mix64, text_chunks
from orderstar.session import fresh_dir
from orderstar.sources.tables import read_table

MIN_COUNT = 10
#: A phrase goes if a longer one holds it in at least this share of its occurrences, in per cent.
COVERED_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"
CHUNK_BYTES = 8_000_000
#: Words that make up at least one in so many of all words count as common; there are never more of them than this.
COMMON_SHARE = 1000
#: Nodes and lookups of common words are dealt to so many tasks.
SALTS = 64
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_WORD, BETWEEN_WORDS, BETWEEN_PIECES = 0, 1, 2
KINDS = np.array([BETWEEN_PIECES if b in b".,;:!?\n\x0b\x0c\r" else BETWEEN_WORDS if b in b" \t" else IN_WORD for b in range(256)], np.uint8)
WORDS = "word_id bigint, lang string, word string, n bigint"
#: An edge; ``c`` 0 stands for the end of a piece. ``salt`` deals the edges of busy nodes to several tasks.
EDGES = "a bigint, b bigint, c bigint, salt int, weight bigint"


def word_ids(langs: list[str], data: np.ndarray, offsets: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Ids of all words of a chunk of texts (never 0), their starts and ends, which of them end a piece, and their texts."""
    kinds = KINDS[data]
    inside = np.concatenate([[False], kinds == IN_WORD, [False]])
    cuts = np.zeros(len(data) + 2, bool)
    cuts[offsets + 1] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cuts[1:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cuts[2:])) + 1
    hasher = SpanHasher(256)
    hasher.letters = mix64(hasher.letters + np.uint64(seed))
    text = np.searchsorted(offsets, starts, side="right") - 1
    salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    ids = mix64(hasher(data, starts, ends) ^ np.array([salts[lang] for lang in langs], np.uint64)[text]).astype(np.int64)
    ids[ids == 0] = 1
    piece = np.cumsum(kinds == BETWEEN_PIECES)[starts] if len(starts) else starts
    last = np.ones(len(starts), bool)
    last[:-1] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    return ids, starts, ends, last, text


def _count_words(docs: DataFrame, seed: int) -> DataFrame:
    """Every word with its language and number of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, last, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                data = LOWER[data]
                ids, starts, ends, _, text = word_ids(langs[first:last], data, offsets, seed)
                keys, at, counts = np.unique(ids, return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[s:e].decode() for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                own = [langs[first + i] for i in text[at].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own, pa.string()), pa.array(words, pa.string()), pa.array(counts)],
                                                 ["word_id", "lang", "word", "n"])

    return docs.mapInArrow(count, WORDS).groupBy("word_id", "lang", "word").agg(F.sum("n").alias("n"))


def _edges(docs: DataFrame, common: list[int], seed: int) -> DataFrame:
    """The edges of the graph, summed up within each chunk of text."""
    busy = np.sort(np.array([*common, 0], np.int64))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, last, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                ids, _, _, ends, _ = word_ids(langs[first:last], LOWER[data], offsets, seed)
                if len(ids) < 2:
                    continue
                at = np.flatnonzero(~ends[:-1])
                a, b, c = ids[at], ids[at + 1], np.where(ends[at + 1], 0, np.append(ids, 0)[at + 2])
                order = np.lexsort((c, b, a))
                a, b, c = a[order], b[order], c[order]
                new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (c[1:] != c[:-1])])[:len(a)])
                weights = np.diff(np.append(new, len(a)))
                a, b, c = a[new], b[new], c[new]
                crowded = (busy[np.searchsorted(busy, a) % len(busy)] == a) & (busy[np.searchsorted(busy, b) % len(busy)] == b)
                salts = np.where(crowded, 1 + c % SALTS, 0).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(c), pa.array(salts), pa.array(weights)],
                                                 ["a", "b", "c", "salt", "weight"])

    return docs.mapInArrow(connect, EDGES)


def _frequent_phrases(edges: DataFrame, min_count: int) -> DataFrame:
    """Phrases of three words by their edges' weights, and of two (``c`` is null) by their nodes' outflow.

    Frequent piece ends stay in, with ``c`` 0: a filter on ``c`` would reach below
    the exchange, and both results could no longer share it.
    """
    merged = edges.repartition("a", "b", "salt").groupBy("a", "b", "salt", "c").agg(F.sum("weight").alias("weight"))
    longest = merged.filter(F.col("weight") >= min_count).select("a", "b", "c", "weight")
    flow = merged.groupBy("a", "b", "salt").agg(F.sum("weight").alias("weight")).filter((F.col("salt") != 0) | (F.col("weight") >= min_count))
    pairs = flow.groupBy("a", "b").agg(F.sum("weight").alias("weight")).filter(F.col("weight") >= min_count)
    return longest.unionByName(pairs.select("a", "b", F.lit(None).cast("long").alias("c"), "weight"))


def _run_lengths(phrases: DataFrame) -> DataFrame:
    """``a, b, run_words``: the length of the run that each node with a single way on or back lies in.

    Every node looks on to the next one; each round it takes over what that one
    sees, so the distance doubles. What never reaches an end goes in circles and has no run.
    """
    spark, root = phrases.sparkSession, fresh_dir(phrases.sparkSession, "runs")
    edges = phrases.filter("c is not null and not (a = b and b = c)")
    out = edges.groupBy("a", "b").agg(F.count("*").alias("ways"), F.min("c").alias("c")).filter("ways = 1")
    back = edges.groupBy("b", "c").agg(F.count("*").alias("ways")).filter("ways = 1").select("b", "c")
    ahead = out.join(back, ["b", "c"]).select("a", "b", F.col("b").alias("to_a"), F.col("c").alias("to_b"), F.lit(1).cast("long").alias("steps"))
    schema, before, number = "a bigint, b bigint, to_a bigint, to_b bigint, steps bigint, open boolean", None, 0
    while True:
        onward = ahead.select(F.col("a").alias("to_a"), F.col("b").alias("to_b"), F.col("to_a").alias("far_a"),
                              F.col("to_b").alias("far_b"), F.col("steps").alias("more"))
        further = ahead.join(onward, ["to_a", "to_b"], "left").select(
            "a", "b", F.coalesce("far_a", "to_a").alias("to_a"), F.coalesce("far_b", "to_b").alias("to_b"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("more").isNotNull().alias("open"))
        further.write.parquet(f"{root}/{number}")
        seen = spark.read.schema(schema).parquet(f"{root}/{number}")
        left = seen.filter("open").count()
        if left in (0, before):
            break
        ahead, before, number = seen.drop("open"), left, number + 1
    closed = seen.filter("not open")
    lengths = closed.groupBy("to_a", "to_b").agg((F.max("steps") + 2).alias("run_words"))
    inner = closed.select("a", "b", "to_a", "to_b").join(lengths, ["to_a", "to_b"]).select("a", "b", "run_words")
    return inner.unionByName(lengths.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"), "run_words"))


def _look_up(phrases: DataFrame, words: DataFrame, common: list[int], column: str) -> DataFrame:
    """Add the word, as ``<column>_word``, and count, as ``<column>_n``, of a column of ids, and the language with the first.

    Rows of common words are dealt to several tasks.
    """
    hot = F.col(column).isin(common) if common else F.lit(False)
    salted = phrases.withColumn("_salt", F.when(hot, F.pmod(F.xxhash64("a", "b", "c"), F.lit(SALTS))).otherwise(0).cast("int"))
    salts = F.when(F.col("word_id").isin(common), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))) if common else F.array(F.lit(0))
    named = words.select(F.col("word_id").alias(column), F.col("word").alias(f"{column}_word"), F.col("n").alias(f"{column}_n"),
                         F.explode(salts).alias("_salt"), *(["lang"] if column == "a" else []))
    return salted.join(named, [column, "_salt"]).drop("_salt")


def association(whole: str, left: str, right: str) -> Column:
    """``floor(1000000 * whole^2 / (left * right))`` of three columns, exactly."""
    wide = lambda name: f"cast({name} as decimal(16, 0))"
    return F.expr(f"(1000000BD * {wide(whole)} * {wide(whole)}) div ({wide(left)} * {wide(right)})")


def _scored(phrases: DataFrame, words: DataFrame, common: list[int]) -> DataFrame:
    """Each phrase's text, counts and score at its weakest cut."""
    pairs = phrases.filter("c is null")
    short = _look_up(_look_up(pairs, words, common, "a"), words, common, "b").select(
        "lang", "a", "b", "c", "weight", F.concat_ws(" ", "a_word", "b_word").alias("phrase"), F.col("a_n").alias("l"), F.col("b_n").alias("r"),
        association("weight", "a_n", "b_n").alias("score"))
    counts = pairs.select("a", "b", "weight")
    long = (phrases.filter("c is not null").join(counts.withColumnRenamed("weight", "ab_n"), ["a", "b"])
            .join(counts.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("weight").alias("bc_n")), ["b", "c"]))
    for column in ("a", "b", "c"):
        long = _look_up(long, words, common, column)
    long = long.withColumn("early", association("weight", "a_n", "bc_n")).withColumn("late", association("weight", "ab_n", "c_n"))
    early = F.col("early") <= F.col("late")
    return short.unionByName(long.select(
        "lang", "a", "b", "c", "weight", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"), F.when(early, F.col("a_n")).otherwise(F.col("ab_n")).alias("l"),
        F.when(early, F.col("bc_n")).otherwise(F.col("c_n")).alias("r"), F.least("early", "late").alias("score")))


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The phrases of two or three words that hold together most, for each language of ``lang`` (null: ``und``).

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    breaks; phrases lie within a piece. A phrase of ``min_count`` occurrences
    ``a`` is cut into parts of ``l`` and ``r`` occurrences so that its score
    ``a * a / (l * r)``, in millionths, is least; of equal cuts the first counts.
    Phrases that mostly occur inside a longer one go. Columns: ``lang``,
    ``rank`` (from 1, by score, ``a``, then phrase), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language), ``score``, and ``run_words``: the
    length of the fixed run of words that the phrase begins in.

    Null and empty texts hold no words; repeated rows count each; an empty table
    gives no rows. Texts are read whole, in chunks of bounded size or one by one.
    """
    spark, root = docs.sparkSession, fresh_dir(docs.sparkSession, "collocations")
    texts, seed = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text"), 0
    while True:
        _count_words(texts, seed).write.parquet(f"{root}/words-{seed}")
        words = spark.read.schema(WORDS).parquet(f"{root}/words-{seed}")
        if words.groupBy("word_id").count().filter("count > 1").isEmpty():
            break
        seed += 1
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    total = words.agg(F.sum("n")).first()[0] or 0
    common = [r.word_id for r in words.filter(F.col("n") * COMMON_SHARE >= total).select("word_id").collect()]
    _frequent_phrases(_edges(texts, common, seed), min_count).write.parquet(f"{root}/phrases")
    phrases = spark.read.schema("a bigint, b bigint, c bigint, weight bigint").parquet(f"{root}/phrases").filter("c is null or c != 0")
    longer = phrases.filter("c is not null")
    cover = (longer.select("a", "b", "weight").unionByName(longer.select(F.col("b").alias("a"), F.col("c").alias("b"), "weight"))
             .groupBy("a", "b").agg(F.max("weight").alias("cover")))
    scored = _scored(phrases, words.filter(F.col("n") >= min_count), common).join(cover, ["a", "b"], "left")
    covered = F.col("c").isNull() & (100 * F.coalesce("cover", F.lit(0)) >= covered_percent * F.col("weight"))
    order = [F.desc("score"), F.desc("weight"), F.asc("phrase")]
    some = scored.filter(~covered).withColumn("place", F.row_number().over(
        Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order))).filter(F.col("place") <= top)
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return (best.join(totals, "lang").join(_run_lengths(phrases), ["a", "b"], "left")
            .select("lang", F.col("rank").cast("long"), "phrase", F.col("weight").alias("a"), "l", "r", F.col("words").alias("n"), "score",
                    F.coalesce("run_words", F.when(F.col("c").isNull(), 2).otherwise(3).cast("long")).alias("run_words")))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of a corpus folder's documents."""
    return find_collocations(read_table(spark, folder, "documents"))
