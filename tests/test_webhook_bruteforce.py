"""Webhook outcomes against a sequential, one-delivery-at-a-time Python pass.

The pass below reads the landed deliveries with pyarrow and decides every
outcome with Python's own ``hmac`` and ``json``, in arrival order, keeping the
set of recorded event ids as it goes: the way a single receiver would.
"""

import base64
import datetime as dt
import hashlib
import hmac
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from orderstar.plans import streams, webhooks

SECRET = webhooks.DEFAULT_SECRET
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def _instant_ok(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return False
    try:
        dt.datetime.fromisoformat(v.replace("Z", "+00:00")[:19])
        return True
    except ValueError:
        return False


def _digits(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return str(v)
    if isinstance(v, str):
        return v
    return None


def _gid(kind, supplied, raw_id):
    if isinstance(supplied, str) and supplied:
        return supplied
    return f"gid://shopify/{kind}/{_digits(raw_id)}"


def _decide(row, seen):
    body, sig, eid = row["body"], row["signature"] or "", row["event_id"] or ""
    expected = base64.b64encode(hmac.new(SECRET, body, hashlib.sha256).digest()).decode()
    if not sig or sig != expected:
        return "unauthorized", None
    ledger = eid if eid else "unknown"
    if eid and ledger in seen:
        return "duplicate", None
    try:
        doc = json.loads(body.decode("utf-8", "replace"))
        ok_shape = isinstance(doc, dict)
        if ok_shape and "line_items" in doc:
            items = doc["line_items"]
            ok_shape = isinstance(items, list) and all(isinstance(i, dict) for i in items)
        if ok_shape and doc.get("customer") is not None:
            ok_shape = isinstance(doc["customer"], dict)
    except ValueError:
        ok_shape = False
    if not ok_shape:
        seen.setdefault(ledger, (row["seq"], None, "rejected"))
        return "parse_reject", None
    raw_id = doc.get("id")
    supplied = doc.get("admin_graphql_api_id")
    if isinstance(supplied, str) and supplied:
        order_gid = supplied
    else:
        order_gid = None if raw_id is None else _gid("Order", None, raw_id)
    fields = [order_gid, doc.get("name")]
    valid = all(isinstance(v, str) for v in fields)
    valid = valid and all(_instant_ok(doc.get(k)) for k in ("created_at", "processed_at", "updated_at"))
    valid = valid and all(isinstance(doc.get(k), str) for k in ("currency", "total_price", "subtotal_price"))
    status = "processed" if valid else "rejected"
    seen.setdefault(ledger, (row["seq"], order_gid, status))
    return ("processed" if valid else "validation_reject"), order_gid


@pytest.fixture(scope="module")
def expected(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = sorted(pq.read_table(os.path.join(folder, "deliveries.parquet")).to_pylist(), key=lambda r: r["seq"])
    seen, outcomes, raw = {}, {}, {}
    for r in rows:
        outcome, gid = _decide(r, seen)
        outcomes[r["seq"]] = outcome
        if outcome == "processed":
            raw[gid] = r["seq"]
    return folder, outcomes, seen, raw


def test_outcomes_match_sequential_pass(spark, expected):
    folder, outcomes, _, _ = expected
    got = {r["seq"]: r["outcome"] for r in webhooks.delivery_outcomes(spark, folder).collect()}
    assert got == outcomes


def test_ledger_matches_sequential_pass(spark, expected):
    folder, _, seen, _ = expected
    got = {r["event_id"]: (r["seq"], r["shopify_gid"], r["status"]) for r in webhooks.event_ledger(spark, folder).collect()}
    assert got == seen


def test_stream_raw_orders_match_sequential_pass(spark, expected):
    folder, _, _, raw = expected
    got = {r["order_gid"]: r["seq"] for r in streams.webhook_ingest_stream(spark, folder).collect()}
    assert got == raw
