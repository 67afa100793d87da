"""Replayed loads: counts and bookmarks recomputed in Python from the judged lines.

Each run's status comes from its quality gates; given those statuses, the
lines a run takes, rejects and loads and the bookmark it leaves follow from the
inclusive bookmark rule alone, which this test replays run by run.
"""

import datetime as dt
import os

import duckdb

from orderstar.plans import feed_sql, jobs


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


def test_replay_counts_and_bookmarks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in ("order_feed", "product_feed", "customer_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    lines = con.execute(f"SELECT entity, load_id, gid, updated_at, reason_path FROM ({feed_sql.ALL_JUDGED_SQL})").fetchall()
    got = jobs.incremental_replay(spark, folder).collect()
    status = {r["load_id"]: r["status"] for r in got}
    bookmarks = {"orders": None, "products": None, "customers": None}
    want = {}
    for load_id in sorted(status):
        after = dict(bookmarks)
        for entity in bookmarks:
            mark = bookmarks[entity]
            taken = [ln for ln in lines if ln[0] == entity and ln[1] == load_id
                     and (mark is None or ln[3] is None or _utc(ln[3]) >= mark)]
            valid = [ln for ln in taken if ln[4] is None]
            newest = max((_utc(ln[3]) for ln in valid), default=None)
            if status[load_id] == "SUCCESS" and newest is not None:
                after[entity] = newest
            want[(load_id, entity)] = (len(taken), len(taken) - len(valid), len({ln[2] for ln in valid}),
                                       after[entity])
        if status[load_id] == "SUCCESS":
            bookmarks = after
    assert {(r["load_id"], r["entity"]): (r["rows_extracted"], r["rows_rejected"], r["rows_loaded"],
                                          _utc(r["bookmark_after"])) for r in got} == want
    assert len({r["status"] for r in got if r["load_id"] == 1}) == 1
