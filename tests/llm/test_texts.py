import random
import re

import numpy as np

from orderstar.llm import neighbours, pii, toxicity
from tests.llm.rows import table, words

# Plain patterns of the kinds that are found by form alone.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if ((kind == "email") or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                    or (kind == "card" and 16 <= len(digits) <= 19 and pii.luhn(digits))
                    or (kind == "phone" and 8 <= len(digits) <= 15)):
                yield kind, m.start(), m.end()


def test_spans_match_plain_patterns_on_random_signs():
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab1234567890.@+- ()é") for _ in range(60)) for _ in range(4000)]
    texts += ["4111 1111 1111 1111 a@b.c..d 1.2.3.4.5.6.7.8 +49 (30) 1234567", "1" * 200_000, "a" * 200_000 + "@"]
    for text in texts:
        assert [s[:3] for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS] == list(plain(text) if len(text) < 1000 else [])


def test_checksums_and_context_add_spans():
    # Made-up numbers with valid check digits.
    text = "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; phone 030 1234567 but 030 1234567"
    assert {s.kind for s in pii.find_spans(text)} >= {"iban", "local_phone"}
    assert sum(s.kind == "iban" for s in pii.find_spans(text)) == 1


def test_numbers_are_found_whatever_follows_them():
    # Made-up accounts and phone numbers; the check digits are valid.
    account, other = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for after in ("", ".", " BIC COBADEFFXXX", " EUR 500", " 500,00", " Please pay", f" {other}", " A", "\n"):
        text = f"IBAN {account}{after}"
        found = [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"]
        assert found == [account, other][:1 + (other in after)]
    assert not [s for s in pii.find_spans(f"IBAN {account}7 and {account}x") if s.kind == "iban"]
    for after, number in ((".", 1), (". Then", 1), ("", 1), (".5", 0), (".de", 0)):
        assert sum(s.kind == "local_phone" for s in pii.find_spans(f"Call 030 1234567{after}")) == number


def test_masking_keeps_columns_and_nulls(spark):
    docs = table(spark, [(1, None), (2, ""), (3, "write to é.b@c.de now"), (4, "nothing 7")])
    masked = pii.mask(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: None, 2: "", 3: "write to é<EMAIL> now", 4: "nothing 7"}
    assert pii.detect(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng, stems = random.Random(8), ("grubwo", "snarfi")  # invented insults
    rows, labels = [(0, None), (-1, "")], []
    for i in range(1, 700):
        text, toxic = words(rng.randint(20, 80), 1000 + i), int(rng.random() < 0.3)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(stems) + rng.choice(("x", "len", "mi")))
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    docs, known = table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, toxicity.train_on(docs, known)).collect()}
    held = {r.doc_id for r in docs.filter(toxicity.HELD_OUT).select("doc_id").collect()}
    right = [(scores[i] >= toxicity.THRESHOLD) == bool(y) for i, y in labels if i in held]
    assert len(scores) == len(rows) and len(right) > 100 and np.mean(right) > 0.95
    toxic = next(text for i, text in rows if scores[i] >= toxicity.THRESHOLD)
    mixed = table(spark, [(None, toxic), (1, toxic), (1, "clean"), (None, None)])
    assert [(r.doc_id, r.text) for r in toxicity.drop_toxic(mixed, toxicity.train_on(docs, known)).collect()] == [(1, "clean"), (None, None)]
    unlabelled = toxicity.train_on(docs, known.limit(0))
    assert all(0 <= r.score < toxicity.THRESHOLD for r in toxicity.score_documents(docs, unlabelled).collect())


def test_few_vectors_are_all_found(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(1).normal(size=(6, 48)))]
    few = spark.createDataFrame(rows + [(7, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = neighbours.find_nearest(few, few.unionByName(few)).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(q, v) for q in range(6) for v in range(6) if q != v]
    assert sorted(r.rank for r in found if r.query_id == 3) == [1, 2, 3, 4, 5]


def test_neighbours_recall_against_all_pairs(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 32))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32), (9005, [])]
    table_ = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.find_nearest(table_, table_.filter("vec_id % 50 = 0")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        scores = units @ units[q]
        scores[q] = -9
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        best = np.lexsort((np.arange(3000), -scores.round(12)))[:5]
        hits += len({r.vec_id for r in own} & set(best.tolist()))
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
    assert hits >= 0.9 * 5 * 60
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 150), key=lambda r: r.rank)] == [100, 101, 102, 103, 104]
    assert neighbours.find_nearest(table_.limit(0), table_).count() == 0
