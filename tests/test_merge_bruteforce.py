"""Merged raw orders against winners picked in Python.

Batch writes come from the SQL statement of judged feed lines (run in DuckDB),
webhook writes from the sequential receiver pass; the latest write per GID wins,
batch before webhook at equal times, then arrival.
"""

import datetime as dt
import json
import os

import duckdb
import pyarrow.parquet as pq

from orderstar.plans import feed_sql, webhooks
from tests.test_webhook_bruteforce import _decide


def _instant(text):
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if t.tzinfo is None:
        return t
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def test_merge_winners_and_stale_overwrites(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_feed AS SELECT * FROM read_parquet('{folder}/order_feed.parquet')")
    batch = con.execute(
        f"SELECT gid, extracted_at, record_no, load_id, updated_at FROM ({feed_sql.judged_sql('orders')}) "
        f"WHERE reason_path IS NULL").fetchall()
    writes = [(gid, _utc(at), 0, rec, "batch", load, _utc(upd)) for gid, at, rec, load, upd in batch]
    rows = sorted(pq.read_table(os.path.join(folder, "deliveries.parquet")).to_pylist(), key=lambda r: r["seq"])
    seen = {}
    for r in rows:
        outcome, gid = _decide(r, seen)
        if outcome == "processed":
            body = json.loads(r["body"].decode("utf-8", "replace"))
            writes.append((gid, _utc(r["received_at"]), 1, r["seq"], "webhook", 0, _instant(body["updated_at"])))
    winners = {}
    for w in writes:
        if w[0] not in winners or w[1:4] > winners[w[0]][1:4]:
            winners[w[0]] = w
    got = {r["order_gid"]: (r["source"], r["load_id"], _utc(r["written_at"]), r["arrival"])
           for r in webhooks.merge_feeds(spark, folder).collect()}
    assert got == {g: (w[4], w[5], w[1], w[3]) for g, w in winners.items()}

    newest = {}
    for gid, _, _, _, upd in batch:
        newest[gid] = max(newest.get(gid, _utc(upd)), _utc(upd))
    stale = {g: (w[3], w[6], newest[g]) for g, w in winners.items()
             if w[4] == "webhook" and g in newest and w[6] < newest[g]}
    got_stale = {r["order_gid"]: (r["webhook_seq"], _utc(r["webhook_updated_at"]), _utc(r["batch_updated_at"]))
                 for r in webhooks.stale_webhook_overwrites(spark, folder).collect()}
    assert got_stale == stale
