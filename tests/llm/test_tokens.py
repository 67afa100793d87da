import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from orderstar.llm import bpe, packing
from tests.llm.rows import corpus, table


def reference():
    return Tokenizer.from_file(bpe.default_vocabulary())


def test_codec_equals_the_tokenizers_library_on_odd_texts():
    codec, tokenizer, rng = bpe.codec(bpe.default_vocabulary()), reference(), random.Random(4)
    letters = "ab c'stredvlmn  \n\t0123٣é漢字🎉.,!?-_ 　́²"
    texts = ["", "<|endoftext|>", "it's<|endoftext|> we'll  ", "\U0010ffff\x00"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(30))) for _ in range(3000)]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_loses_nothing(spark):
    rows = corpus()
    result = bpe.round_trip(table(spark, rows)).collect()
    assert len(result) == len(rows) and all(r.lossless for r in result)
    ids = {r.doc_id: r.ids for r in bpe.encode_documents(table(spark, rows)).collect()}
    assert ids[1] == [] and ids[4] == reference().encode("One two").ids


def test_packing_places_every_token_once(spark):
    rows = corpus() + [(4, "One two")]
    for capacity in (16, 2048):
        pieces = packing.pack_documents(table(spark, rows), capacity=capacity).collect()
        sequences, documents = {}, {}
        for p in pieces:
            sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
            documents.setdefault(p.doc_id, []).append(p)
        for spans in sequences.values():
            at = 0
            for offset, length in sorted(spans):
                assert offset == at
                at += length
            assert at <= capacity
        total = sum(p.length for p in pieces)
        assert len(sequences) <= 1.15 * total / capacity + 2
        ids = np.array(reference().encode(dict(rows)[300]).ids + [0], "<u4")
        for p in documents[300]:
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
        assert sum(p.length for p in documents[300]) == len(ids)
        assert len([p for p in documents[4] if p.piece == 0]) == 2
    assert packing.pack_documents(table(spark, rows).limit(0)).count() == 0


def test_plan_uses_every_piece():
    rng = random.Random(5)
    histogram = {n: rng.randrange(1, 50) for n in rng.sample(range(1, 101), 60)}
    used = {}
    for lengths, number in packing.plan_sequences(histogram, 100):
        assert sum(lengths) <= 100 and sum(3 * n > 100 for n in lengths) <= 2
        for n in lengths:
            used[n] = used.get(n, 0) + number
    assert used == histogram
