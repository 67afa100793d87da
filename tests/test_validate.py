import json

from orderstar.operators.validate import validate_records
from tests.fixtures import FEED, feed_rows, order_records


def _reasons(spark, entity, payloads):
    rows = feed_rows(entity, payloads)
    got = validate_records(spark.createDataFrame(rows, FEED)).orderBy("record_no").collect()
    return [r["reason_path"] for r in got]


def _order(**changes):
    rec = order_records()[0]
    for k, v in changes.items():
        if v is KeyError:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec)


def test_order_rules_name_first_failure(spark):
    cases = [
        (_order(), None),
        (_order(totalPriceSet=KeyError), "totalPriceSet"),
        (_order(totalPriceSet={"shopMoney": {"amount": 30}}), "totalPriceSet.shopMoney.amount"),
        (_order(subtotalPriceSet={"x": 1}), "subtotalPriceSet.shopMoney"),
        (_order(name=KeyError, currencyCode=KeyError), "name"),
        (_order(id=None), "id"),
        (_order(id=123), "id"),
        (_order(updatedAt="2025-02-30T00:00:00Z"), "updatedAt"),
        (_order(updatedAt="10:00:00"), "updatedAt"),
        (_order(updatedAt=1761812342), "updatedAt"),
        (_order(updatedAt=""), "updatedAt"),
        (_order(updatedAt="2026-06-01T10:00:00.5+02:00"), None),
        (_order(updatedAt="2026-06-01T10:00:00"), None),
        (_order(customer={}), "customer.id"),
        (_order(customer="x"), "customer"),
        (_order(customer=KeyError), None),
        (_order(note="extra keys are fine"), None),
        ('{"id": "gid://shopify/Order/9", "name": "#9", "created', "$"),
        ("[1, 2]", "$"),
        ("not json", "$"),
    ]
    assert _reasons(spark, "orders", [c for c, _ in cases]) == [want for _, want in cases]


def test_product_and_customer_rules(spark):
    prod = {"id": "shelf-4", "title": "Oak Shelf", "status": "DRAFT", "createdAt": "2025-11-02T07:45:00Z",
            "updatedAt": "2026-01-19T16:05:30Z"}
    assert _reasons(spark, "products", [json.dumps(prod), json.dumps({**prod, "title": 88}),
                                         json.dumps({**prod, "status": None})]) == [None, "title", "status"]
    cust = {"id": "buyer-8", "displayName": "Ravi Nair", "createdAt": "2025-08-30T11:20:00Z", "updatedAt": "2025-12-24T18:00:00Z"}
    assert _reasons(spark, "customers", [json.dumps(cust), json.dumps({k: v for k, v in cust.items()
                                                                       if k != "displayName"})]) == [None, "displayName"]


def test_unknown_entity_is_rejected(spark):
    got = validate_records(spark.createDataFrame(feed_rows("invoices", ['{"id": "x"}']), FEED)).first()
    assert got["reason_path"] == "unknown entity: invoices" and not got["valid"]


def test_gid_and_update_time_exposed(spark):
    got = validate_records(spark.createDataFrame(
        feed_rows("orders", [_order(updatedAt="2026-06-01T12:00:00+02:00")]), FEED)).first()
    assert got["gid"] == "gid://shopify/Order/9001"
    assert got["updated_at"].isoformat().startswith("2026-06-01T10:00:00")


def test_only_one_strict_json_object_counts(spark):
    good = _order()
    broken = ["{'id': 'x'}", good + good, good + " x}", good + "}", good[:-1] + ', "n": NaN}', good[:-1], "[" + good + "]", ""]
    assert _reasons(spark, "orders", [" " + good + "\n", *broken]) == [None] + ["$"] * len(broken)
