import base64
import datetime as dt
import hmac
import os
import tempfile

from pyspark.sql import functions as F

from orderstar.operators import webhooks
from orderstar.operators.current import latest_per_key
from orderstar.plans import streams
from orderstar.plans.webhooks import DEFAULT_SECRET
from orderstar.sources.deliveries import DELIVERY_SCHEMA, read_deliveries
from orderstar.streaming import first_deliveries
from orderstar.streaming import webhook_stream as W


def _batch_answer(spark, folder):
    out = webhooks.delivery_outcomes(read_deliveries(spark, folder), DEFAULT_SECRET)
    done = out.filter(F.col("outcome") == "processed").select("order_gid", "seq")
    won = latest_per_key(done, ["order_gid"], ["seq"], [])
    hours = (out.groupBy(F.date_trunc("hour", "received_at").alias("hour_start"), "topic", "outcome")
             .agg(F.count(F.lit(1)).alias("deliveries")))
    return sorted(won.collect()), sorted(hours.collect(), key=str)


def test_stream_equals_batch_across_splits_and_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    source = tempfile.mkdtemp(prefix="run-")
    deliveries = spark.read.parquet(os.path.join(folder, "deliveries.parquet"))
    bounds = deliveries.agg(F.min("seq"), F.max("seq")).first()
    cut1 = bounds[0] + (bounds[1] - bounds[0]) // 3
    cut2 = bounds[0] + 2 * (bounds[1] - bounds[0]) // 3
    parts = [deliveries.filter(F.col("seq") <= cut1),
             deliveries.filter((F.col("seq") > cut1) & (F.col("seq") <= cut2)),
             deliveries.filter(F.col("seq") > cut2)]
    root = tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    landing = tempfile.mkdtemp(prefix="run-")
    # first two files, then a stop, then the third file arrives and the stream restarts
    for i in range(2):
        for f in os.listdir(os.path.join(source, f"part{i}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(source, f"part{i}", f), os.path.join(landing, f"d{i}.parquet"))
    W.start_ingest(spark, landing, root, DEFAULT_SECRET, max_files_per_trigger=1).awaitTermination()
    for f in os.listdir(os.path.join(source, "part2")):
        if f.endswith(".parquet"):
            os.link(os.path.join(source, "part2", f), os.path.join(landing, "d2.parquet"))
    W.start_ingest(spark, landing, root, DEFAULT_SECRET, max_files_per_trigger=1).awaitTermination()
    sink = W.WebhookSink(spark, root)
    got = sorted(W.raw_webhook_orders(sink).select("order_gid", "seq").collect())
    hours = sorted(W.hourly_outcomes(sink).collect(), key=str)
    want_orders, want_hours = _batch_answer(spark, folder)
    assert got == want_orders
    assert hours == want_hours
    assert sink.read("outcomes").select("batch_id").distinct().count() == 3
    assert webhooks.handled(sink.read("outcomes")).count() == sink.read("outcomes").count()


def test_forged_deliveries_leave_only_a_count(spark):
    sink = W.WebhookSink(spark, tempfile.mkdtemp(prefix="run-"))
    # Made up for the test: a body signed with nothing.
    forged = spark.createDataFrame([(1, dt.datetime(2026, 5, 1, 9, 30), bytearray(b"{}"), "AAAA", "evt-1", "orders/create")],
                                   DELIVERY_SCHEMA)
    W.process_batch(sink, forged, 0, b"key")
    assert [sink.read(name).count() for name in ("outcomes", "raw_orders", "rejects", "ledger")] == [0, 0, 0, 0]
    assert [(r["outcome"], r["deliveries"]) for r in W.hourly_outcomes(sink).collect()] == [("unauthorized", 1)]


def test_seen_ids_are_skipped_after_restarts(spark):
    """Made-up deliveries in five files: one id returns in a later file and after two restarts, the empty one always counts."""
    key, body = b"made-up key", b"{}"
    signature = base64.b64encode(hmac.new(key, body, "sha256").digest()).decode()
    source, root = (tempfile.mkdtemp(prefix="run-") for _ in range(2))
    at = dt.datetime(2026, 5, 1)
    files = [[(2, "a", signature), (1, "a", signature), (3, None, signature)], [(4, "b", "forged"), (5, "", signature)],
             [(6, "a", signature), (7, "b", signature)], [(8, "a", signature), (9, "", signature)], [(10, "b", signature)]]
    want = {(1, "a"), (3, ""), (5, ""), (7, "b"), (9, "")}
    for number, rows in enumerate(files):
        table = spark.createDataFrame([(seq, at, bytearray(body), signed, event, "orders/create") for seq, event, signed in rows], DELIVERY_SCHEMA)
        table.coalesce(1).write.mode("append").parquet(source)
        if number % 2 == 0:  # a start, and restarts that find one or two new files
            first_deliveries.follow(spark, source, root, key, max_files_per_trigger=1)
            found = [tuple(r) for r in first_deliveries.first_deliveries(spark, root).collect()]
            last = max(seq for seq, _, _ in rows)
            assert sorted(found) == sorted((seq, event) for seq, event in want if seq <= last)


def test_landed_deliveries_give_the_batch_answer(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    out = webhooks.handled(webhooks.delivery_outcomes(read_deliveries(spark, folder), DEFAULT_SECRET)).select("seq", "event_id")
    assert sorted(streams.dedup_deliveries(spark, folder).collect()) == sorted(out.collect())
    landed = streams.delivery_stream(spark, folder)
    assert landed.exceptAll(read_deliveries(spark, folder)).count() == 0 and landed.count() == read_deliveries(spark, folder).count()


def _landing_in_parts(spark) -> str:
    """A landing folder whose delivery table is a folder of files; the three deliveries are made up, two share an id."""
    folder, body = tempfile.mkdtemp(prefix="run-"), b'{"id": 71}'
    signature = base64.b64encode(hmac.new(DEFAULT_SECRET, body, "sha256").digest()).decode()
    rows = [(seq, dt.datetime(2026, 5, 1), bytearray(body), signature, event, None) for seq, event in ((1, "a"), (2, "a"), (3, None))]
    spark.createDataFrame(rows, DELIVERY_SCHEMA).repartition(3, "seq").write.parquet(f"{folder}/deliveries.parquet")
    return folder


def test_redeliveries_are_skipped_in_a_table_of_several_files(spark):
    folder = _landing_in_parts(spark)
    assert sorted(map(tuple, streams.dedup_deliveries(spark, folder).collect())) == [(1, "a"), (3, "")]
    hours = streams.hourly_delivery_outcomes(spark, folder).collect()
    assert {r["outcome"]: r["deliveries"] for r in hours} == {"duplicate": 1, "validation_reject": 2}


def test_every_delivery_of_several_files_is_landed(spark):
    landed = streams.delivery_stream(spark, _landing_in_parts(spark))
    assert sorted((r["seq"], bytes(r["body"]), r["event_id"], r["topic"]) for r in landed.collect()) == [
        (1, b'{"id": 71}', "a", ""), (2, b'{"id": 71}', "a", ""), (3, b'{"id": 71}', "", "")]
