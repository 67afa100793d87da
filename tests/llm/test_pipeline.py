import random

import corpus_pipeline
from tests.llm.rows import words


def test_stages_drop_copies_and_toxic_texts_and_pack_the_rest(spark, tmp_path):
    """A small corpus made up for the test: invented insults, exact and near copies, repeated and missing ids."""
    rng, insults, rows, labels = random.Random(3), ("grubwox", "snarfilen", "grubwomi"), [], []
    for i in range(600):
        text, toxic = words(rng.randint(30, 60), 5000 + i), i % 3 == 0
        for insult in insults * toxic:
            text.insert(rng.randrange(len(text)), insult)
        rows.append((i, " ".join(text), "en", "a"))
        labels.append((i, int(toxic)))
    near = words(80, 1)
    rows += [(1001, " ".join(near), "en", "a"), (1002, " ".join([*near[:-1], "other"]), "en", "a"), (1003, rows[1][1], "en", "a"),
             (1004, None, None, None), (1004, "", None, None), (None, "write to é.b@c.de now", "en", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, _row string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    kept = {r.doc_id for r in found}
    clean = {i for i, toxic in labels if not toxic}
    assert len(kept & clean) >= 0.97 * len(clean) - 1 and len(kept & {i for i, toxic in labels if toxic}) <= 10
    assert 1001 in kept and 1002 not in kept  # near copies: the smallest id stays
    assert 1003 in kept and 1 not in kept  # exact copies: the largest id stays
    assert {1004, None} <= kept
