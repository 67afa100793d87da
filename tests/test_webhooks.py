import base64
import datetime as dt
import hashlib
import hmac
import json

from pyspark.sql import functions as F

from orderstar.functions.signatures import hmac_sha256_base64, signature_matches
from orderstar.operators import webhooks
from orderstar.sources.deliveries import DELIVERY_SCHEMA, with_headers_filled

SECRET = b"a key for shelves and lamps"  # made up for the tests


def _sign(body: bytes, secret: bytes = SECRET) -> str:
    return base64.b64encode(hmac.new(secret, body, hashlib.sha256).digest()).decode()


def test_hmac_matches_rfc4231_case_2(spark):
    df = spark.createDataFrame([(bytearray(b"what do ya want for nothing?"),)], "b binary")
    assert df.select(hmac_sha256_base64(F.col("b"), b"Jefe")).first()[0] == \
        "W9zBRr9gdU5qBCQmCJV1x1oAPwidJzmDnexYuWTsOEM="


def test_signature_edge_cases(spark):
    body = b'{"id": 1}'
    long_key = b"k" * 100
    rows = [(bytearray(body), _sign(body)), (bytearray(body + b" "), _sign(body)), (bytearray(body), ""),
            (bytearray(body), None), (bytearray(body), _sign(body).lower()), (bytearray(b""), _sign(b"")),
            (bytearray(b"\xff\xfe"), _sign(b"\xff\xfe"))]
    df = spark.createDataFrame(rows, "body binary, sig string")
    got = [r[0] for r in df.select(signature_matches(F.col("body"), F.col("sig"), SECRET)).collect()]
    assert got == [True, False, False, False, False, True, True]
    long = spark.createDataFrame([(bytearray(body), _sign(body, long_key))], "body binary, sig string")
    assert long.select(signature_matches(F.col("body"), F.col("sig"), long_key)).first()[0]
    assert not df.select(signature_matches(F.col("body"), F.col("sig"), b"")).first()[0]


def _body(n, **over):
    rec = {"id": 5000000000000000000 + n, "name": f"#{n}", "created_at": "2026-06-01T10:00:00Z",
           "processed_at": "2026-06-01T10:00:00Z", "updated_at": "2026-06-01T10:00:00Z", "currency": "EUR",
           "total_price": "10.00", "subtotal_price": "10.00", "customer": {"id": 7},
           "line_items": [{"id": 11, "title": "Tea Towel", "quantity": 1, "sku": "TOWEL-3", "price": "10.00", "product_id": 0}]}
    rec.update(over)
    return json.dumps(rec).encode()


def _deliveries(spark, items):
    t = dt.datetime(2026, 6, 1, 10, 0)
    rows = [(i + 1, t, bytearray(b), sig, eid, "orders/create") for i, (b, sig, eid) in enumerate(items)]
    return with_headers_filled(spark.createDataFrame(rows, DELIVERY_SCHEMA))


def test_outcomes_in_order(spark):
    ok = _body(1)
    items = [
        (ok, "forged", "e1"),                        # unauthorized, does not use up e1
        (ok, _sign(ok), "e1"),                       # processed
        (ok, _sign(ok), "e1"),                       # duplicate
        (b"{not json", _sign(b"{not json"), "e2"),   # parse reject
        (_body(2, name=None), _sign(_body(2, name=None)), "e3"),  # validation reject
        (_body(2), _sign(_body(2)), "e3"),           # corrected resend of a used id: duplicate
        (_body(3), _sign(_body(3)), ""),             # empty id: processed
        (_body(4), _sign(_body(4)), None),           # null id: processed, never a duplicate
        (_body(5, line_items=None), _sign(_body(5, line_items=None)), "e5"),  # parse reject
        (_body(6, customer=[]), _sign(_body(6, customer=[])), "e6"),  # parse reject
    ]
    out = webhooks.delivery_outcomes(_deliveries(spark, items), SECRET).orderBy("seq")
    assert [r["outcome"] for r in out.collect()] == [
        "unauthorized", "processed", "duplicate", "parse_reject", "validation_reject", "duplicate",
        "processed", "processed", "parse_reject", "parse_reject"]
    ledger = {r["event_id"]: r for r in webhooks.event_ledger(out).collect()}
    assert set(ledger) == {"e1", "e2", "e3", "unknown", "e5", "e6"}
    assert ledger["unknown"]["seq"] == 7 and ledger["e3"]["status"] == "rejected"
    assert ledger["e2"]["shopify_gid"] is None


def test_normalized_gids(spark):
    body = _body(8, admin_graphql_api_id="", customer={"admin_graphql_api_id": "gid://shopify/Customer/9"},
                 line_items=[{"id": 14000000000000001, "quantity": 2, "price": "1.00", "product_id": None}])
    out = webhooks.delivery_outcomes(_deliveries(spark, [(body, _sign(body), "x")]), SECRET).first()
    assert out["order_gid"] == "gid://shopify/Order/5000000000000000008"
    assert out["customer_gid"] == "gid://shopify/Customer/9"
    node = out["line_nodes"][0]
    assert node["id"] == "gid://shopify/LineItem/14000000000000001" and node["product"] is None
    guest = _body(9, customer={})
    g = webhooks.delivery_outcomes(_deliveries(spark, [(guest, _sign(guest), "y")]), SECRET).first()
    assert g["customer_gid"] is None and g["outcome"] == "processed"
    no_id = json.dumps({k: v for k, v in json.loads(_body(10)).items() if k != "id"}).encode()
    n = webhooks.delivery_outcomes(_deliveries(spark, [(no_id, _sign(no_id), "z")]), SECRET).first()
    assert n["order_gid"] is None and n["outcome"] == "validation_reject" and n["reason_path"] == "id"


def test_line_item_values_keep_their_text(spark):
    body = _body(11, line_items=[{"id": 1, "title": "Tea Towel", "quantity": 2, "sku": None, "price": 12.5,
                                  "product_id": 3}])
    out = webhooks.delivery_outcomes(_deliveries(spark, [(body, _sign(body), "p")]), SECRET).first()
    node = out["line_nodes"][0]
    assert node["originalUnitPriceSet"]["shopMoney"]["amount"] == "12.5"
    assert node["sku"] is None and node["quantity"] == 2
    assert node["product"]["id"] == "gid://shopify/Product/3"
