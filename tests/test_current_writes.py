"""Which of the batch records and webhooks of an order counts, on rows made up for the test."""

import datetime as dt

from orderstar.operators import merge

WRITES = "entity string, gid string, source string, load_id bigint, written_at timestamp, arrival bigint, payload string"


def test_last_load_meets_last_webhook(spark):
    day = [dt.datetime(2026, 5, d) for d in range(1, 6)]
    batch = [("orders", "a", "batch", 2, day[1], 1, "a2"), ("orders", "a", "batch", 1, day[2], 9, "a1"),  # the load decides, not the time
             ("orders", "b", "batch", 1, day[2], 5, "b1"), ("orders", "c", "batch", 1, day[3], 6, "c1"),
             ("orders", "e", "batch", 1, day[0], 7, "e1"), ("orders", "e", "batch", 1, day[0], 8, "e2"),
             ("products", "b", "batch", 1, day[0], 2, "p1")]
    hooks = [("orders", "b", "webhook", 0, day[2], 1, "b-hook"),  # at equal times the webhook is later
             ("orders", "c", "webhook", 0, day[1], 2, "c-hook"), ("orders", "d", "webhook", 0, day[1], 3, "d-old"),
             ("orders", "d", "webhook", 0, day[1], 4, "d-hook")]
    won = merge.current_writes(spark.createDataFrame(batch, WRITES), spark.createDataFrame(hooks, WRITES))
    assert sorted((r["entity"], r["gid"], r["source"], r["load_id"], r["payload"]) for r in won.collect()) == [
        ("orders", "a", "batch", 2, "a2"), ("orders", "b", "webhook", 0, "b-hook"), ("orders", "c", "batch", 1, "c1"),
        ("orders", "d", "webhook", 0, "d-hook"), ("orders", "e", "batch", 1, "e2"), ("products", "b", "batch", 1, "p1")]
