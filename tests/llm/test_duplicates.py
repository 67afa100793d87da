import hashlib
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from orderstar.llm import components, exact_dedup, large_groups, near_copies
from tests.llm.rows import corpus, table, words


def test_exact_copies_match_grouping_in_python(spark):
    rows = corpus()
    result = {r.doc_id: r for r in exact_dedup.find_copies(table(spark, rows).repartition(5), max_files=2).collect()}
    assert len(result) == len(rows)
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for text, ids in groups.items():
        for doc_id in ids:
            r = result[doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), doc_id == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_texts_that_share_a_digest_stay_apart(spark):
    weak = lambda text: F.substring(exact_dedup.text_digest(text), 1, 0)
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, None)]
    kept = {r.doc_id: r.keep_id for r in exact_dedup.find_copies(table(spark, rows), digest=weak).collect()}
    assert kept == {1: 3, 2: 2, 3: 3, 4: 4}


def test_dropping_copies_keeps_columns_and_handles_an_empty_table(spark):
    docs = table(spark, [(1, "a"), (2, "a"), (3, "b")])
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3]
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_rows_are_kept_and_dropped_one_by_one(spark):
    # Made-up rows: a file that arrived twice, rows without an id, and one id with two texts.
    one, two, three = (" ".join(words(40, seed)) for seed in (1, 2, 3))
    docs = table(spark, [(1, one), (1, one), (None, two), (None, two), (5, three), (5, one), (6, None), (None, None)])
    exact = [(r.doc_id, r.text or "") for r in exact_dedup.drop_copies(docs).collect()]
    assert sorted(exact, key=str) == sorted([(5, one), (None, two), (5, three), (6, "")], key=str)
    assert sum(r.kept for r in exact_dedup.find_copies(docs).collect()) == 4
    near = [(r.doc_id, r.text) for r in near_copies.drop_near_copies(docs).collect()]
    assert sorted(near, key=str) == sorted([(1, one), (None, two), (5, three), (6, None), (None, None)], key=str)


def brute_classes(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        grams = [tuple(own[i:i + words]) for i in range(len(own) - words + 1)] if len(own) >= words else [tuple(own)] * bool(own)
        sets[doc_id] = set(grams)
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and low[a] != low[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return {i: (len(s), low[i]) for i, s in sets.items()}


def test_near_copies_match_all_pairs(spark):
    rows = corpus()
    for words, percent in ((3, 90), (5, 80)):
        found = near_copies.similarity_classes(table(spark, rows), words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_classes(rows, words, percent)


def test_a_group_of_many_short_texts_is_dealt_to_parts(spark):
    sets = spark.range(20_000).selectExpr("id as doc_id", "6 as n", "7L as kin")
    assert max(r["count"] for r in near_copies._groups(sets).groupBy("part").count().collect()) < 1.2 * near_copies.GROUP_SETS


def test_memory_does_not_grow_with_the_square_of_the_sets():
    # Sets that share all tokens but the last, and are still too different.
    tokens = [np.array([1, 2, 3, 4, 5, 100 + i]) for i in range(8000)]
    tracemalloc.start()
    links = near_copies.spanning_links(np.arange(8000), tokens, np.zeros(8000, np.int64), 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [] and peak < 4 * 8000 * 8000


def test_links_found_in_blocks_join_the_same_sets(monkeypatch):
    monkeypatch.setattr(near_copies, "MATRIX_ROWS", 3)
    monkeypatch.setattr(near_copies, "MATRIX_COLUMNS", 5)
    rng = np.random.default_rng(3)
    for two in (0, 1) * 100:
        tokens = [np.unique(rng.integers(0, 9, 7)) for _ in range(24)]
        ids, side = rng.permutation(24), np.arange(24) % 2 * two
        similar = [(ids[a], ids[b]) for a in range(24) for b in range(a) if (side[a] != side[b] or not two)
                   and 100 * len(np.intersect1d(tokens[a], tokens[b])) >= 80 * len(np.union1d(tokens[a], tokens[b]))]
        assert joined(near_copies.spanning_links(ids, tokens, side, 80)) == joined(similar)


def joined(links):
    low = list(range(24))
    for a, b in links:
        low = [min(low[a], low[b]) if n in (low[a], low[b]) else n for n in low]
    return low


def test_near_copies_of_an_empty_table(spark):
    assert near_copies.similarity_classes(table(spark, corpus()).limit(0)).count() == 0


def test_components_reach_over_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (41, 5)]
    found = {r.node: r.component for r in components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 150)} | {41: 5}
    assert found == expected


def test_large_groups_meet_their_rows(spark):
    rows = spark.createDataFrame([("hot" if i % 3 else f"k{i % 40}", i) for i in range(3000)], "k string, i long")
    groups = rows.filter("k != 'k0'").groupBy("k").agg(F.count("*").alias("n"))
    for share in (1000, 2):  # all groups are large, then one
        large_groups.LARGE_SHARE = share
        for how in ("inner", "left"):
            found = large_groups.join_groups(rows, groups, "k", "n", how)
            assert sorted(found.collect(), key=str) == sorted(rows.join(groups, "k", how).collect(), key=str)
    large_groups.LARGE_SHARE = 1000
