"""Collocations, token alignment and quality scores; all texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from orderstar.llm import bpe, collocations, quality, token_alignment
from tests.llm.rows import corpus, table, words

COLUMNS = "lang string, text string, phrase string, a string"


def counted_phrases(rows, min_count, top):
    """Collocations by counting every phrase of one to three words in Python."""
    counts, found = {}, set()
    for lang, text in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            split = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(split[i:i + k]) for k in (1, 2, 3) for i in range(len(split) - k + 1))
    for lang, own in counts.items():
        n = sum(count for phrase, count in own.items() if len(phrase) == 1)
        frequent = {phrase: count for phrase, count in own.items() if len(phrase) > 1 and count >= min_count}
        scored = []
        for phrase, a in frequent.items():
            if any(len(other) > len(phrase) and phrase in (other[:2], other[1:]) and 2 * more >= a for other, more in frequent.items()):
                continue
            score, k = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


def test_collocations_equal_plain_counts(spark):
    rng, letters = random.Random(3), "A b c d e é the of".split()
    rows = [(rng.choice(["en", "fr", None, "und", ""]), "".join(rng.choice(letters) + rng.choice("  \t .,\n") for _ in range(rng.randrange(60))))
            for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", " . "), (None, "x y " * 400), ("fr", "a fixed run of eight words stands here. " * 12)]
    docs = spark.createDataFrame([(lang, text, "x", "y") for lang, text in rows], COLUMNS)
    for min_count, top in ((10, 2000), (3, 7)):
        result = collocations.find_collocations(docs, min_count, top=top).collect()
        assert {tuple(r)[:8] for r in result} == counted_phrases(rows, min_count, top)
        assert len(result) == len({(r.lang, r.rank) for r in result})
    runs = {r.phrase: r.run_words for r in collocations.find_collocations(docs).collect() if r.lang == "fr"}
    assert runs["fixed run of"] == 8
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_association_is_exact_beyond_64_bits(spark):
    rows = [(10**15, 10**15, 10**15 + 1), (999_999_999_999_999, 10**15, 999_999_999_999_999), (1, 3, 7)]
    result = spark.createDataFrame(rows, "a long, l long, r long").select(collocations.association("a", "l", "r")).collect()
    assert [r[0] for r in result] == [10**6 * a * a // (left * right) for a, left, right in rows]


def test_common_cuts_equal_set_intersection():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.unique(np.append(rng.integers(1, 400, rng.integers(0, 150)), 400)) for _ in range(2))
        cuts = token_alignment.shared_cuts(a, b, np.array([0]), np.array([len(a) - 1]))
        assert a[cuts].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    far = np.arange(1, 200_001)
    assert len(token_alignment.shared_cuts(far * 2, np.append(far[:-1] * 2 + 1, 400_000), np.array([0]), np.array([199_999]))) == 1


def test_alignment_equals_a_plain_walk_over_both_tokenizers(spark):
    first = Tokenizer.from_file(bpe.default_vocabulary())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECE_MODEL_FILE))
    letters = bpe._byte_alphabet()
    rows = corpus()[:30] + [(4, "One two"), (50, "a<s> </s> <|endoftext|> <0x41>"), (51, "  é漢🎉\n\n x\x00"), (None, "no id")]
    expected, links = {}, Counter()
    for number, (_, text) in enumerate(rows):
        groups, own = [], []
        if text:
            encoded = first.encode(f" {text}", add_special_tokens=False)
            sides = [[(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)],
                     [(i, bytes([i - second.piece_to_id("<0x00>")]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
                      for i in second.encode(text)]]
            assert all(b"".join(t for _, t in side) == f" {text}".encode() for side in sides)
            while sides[0]:
                group, lengths = ([], []), [0, 0]
                while lengths[0] != lengths[1] or not lengths[0]:
                    side = int(lengths[1] < lengths[0])
                    token, raw = sides[side].pop(0)
                    group[side].append(token)
                    lengths[side] += len(raw)
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                own.append((group[0][-1], group[1][-1]))
        links.update(own)
        expected[number] = (";".join(groups), own)
    most = Counter()
    for (_, b), count in links.items():
        most[b] = max(most[b], count)
    wanted = sorted((str(doc_id), len(own), sum(links[p] == most[p[1]] for p in own), sum(links[p] for p in own),
                     hashlib.sha256(text.encode()).hexdigest() if text else "")
                    for (doc_id, _), (text, own) in zip(rows, expected.values(), strict=True))
    for common in (1 << 18, 5):  # also with most pairs looked up by the join
        token_alignment.COMMON_PAIRS = common
        result = token_alignment.align_documents(table(spark, rows)).collect()
        assert sorted((str(r.doc_id), r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in result) == wanted
    assert token_alignment.align_documents(table(spark, rows).limit(0)).count() == 0


def test_texts_that_a_tokenizer_changes_have_no_tokens():
    aligner = token_alignment.aligner(bpe.default_vocabulary(), os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECE_MODEL_FILE))
    data = np.frombuffer(b" one two", np.uint8)
    starts = aligner.b_lengths.copy()
    try:
        aligner.b_lengths = starts + 1  # as if the pieces stood for other bytes
        assert [len(part) for part in aligner.tokens(data, np.array([0, len(data)]))] == [0, 2, 0, 2]
    finally:
        aligner.b_lengths = starts


def test_quality_on_held_out_documents(spark):
    rng, vocabulary = random.Random(9), words(300, 12)
    rows, labels = [(0, None), (-1, ""), (-2, " \n")], []
    for i in range(1, 900):
        text, good = [rng.choice(vocabulary) for _ in range(rng.randint(20, 90))], int(rng.random() < 0.7)
        if not good:
            text = [t for word in text for t in ([word, "|"] if i % 2 else [word] * 6)]
        rows.append((i, " ".join(text)))
        labels.append((i, good))
    docs, known = table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int")
    vectors = quality.learn_word_vectors(docs)
    net = quality.train_on(docs, known, vectors)
    scores = {r.doc_id: r.score for r in quality.score_documents(docs, vectors, net).collect()}
    held = {r.doc_id for r in docs.filter(quality.HELD_OUT).select("doc_id").collect()}
    tested = [(scores[i], good) for i, good in labels if i in held]
    assert len(scores) == len(rows) and len(tested) > 120 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(s >= 0.5) == bool(good) for s, good in tested]) > 0.95
    assert np.mean([(s - good) ** 2 for s, good in tested]) < 0.05  # the scores are probabilities
    assert quality.score_documents(docs.limit(0), vectors, net).count() == 0
    nothing = quality.learn_word_vectors(docs.limit(0))
    unlabelled = quality.train_on(docs, known.limit(0), nothing)
    assert {r.score for r in quality.score_documents(docs, nothing, unlabelled).collect()} == {0.5}


def test_word_vectors_are_sums_of_their_surroundings():
    text = "one two three one".encode()
    ids, offsets = quality.word_buckets(np.frombuffer(text + b"one", np.uint8), np.array([0, len(text), len(text) + 3]))
    near = quality.surroundings(ids, offsets)
    index = quality.INDEX[ids]
    assert offsets.tolist() == [0, 4, 5] and ids[0] == ids[3] == ids[4]
    assert (near[0] == index[1] + index[2]).all() and (near[1] == index[0] + index[2] + index[3]).all() and not near[4].any()
    assert not quality.pool(np.ones((quality.BUCKETS, quality.SIZE), np.float32), ids[:0], np.array([0, 0])).any()
