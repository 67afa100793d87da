"""A small furniture shop, made up for the tests: three products, two customers, four orders."""

from __future__ import annotations

import datetime as dt
import json

FEED = "entity string, record_no bigint, load_id bigint, extracted_at timestamp, payload string"
EXTRACTED = dt.datetime(2026, 5, 4, 6, 0, tzinfo=dt.timezone.utc)
CATALOGUE = {71: ("Walnut Desk", "DESK-71", "240.50"), 72: ("Reading Lamp", "LAMP-72", "18.20"),
             73: ("Cork Board", "CORK-73", "7.25")}
BUYERS = {501: "Noor Haddad", 502: "Ida Berg"}
# Order number, buyer (None: a guest), time, total, and the lines: line number, product, quantity.
SALES = [
    (9001, 502, "2026-03-03T08:15:00Z", "295.10", [(81, 71, 1), (82, 72, 3)]),
    (9002, None, "2026-03-28T19:00:00Z", "29.00", [(83, 73, 4)]),
    (9003, 501, "2026-04-02T06:30:00Z", "36.40", [(84, 72, 2)]),
    (9004, 502, "2026-04-20T12:00:00Z", "7.25", [(85, 73, 1)]),
]


def gid(kind: str, number: int) -> str:
    return f"gid://shopify/{kind}/{number}"


def money(amount: str) -> dict:
    return {"shopMoney": {"amount": amount}}


def order_records() -> list[dict]:
    records = []
    for number, buyer, at, total, lines in SALES:
        nodes = [{"node": {"id": gid("LineItem", line), "title": CATALOGUE[sold][0], "sku": CATALOGUE[sold][1],
                           "quantity": quantity, "product": {"id": gid("Product", sold)},
                           "originalUnitPriceSet": money(CATALOGUE[sold][2])}} for line, sold, quantity in lines]
        records.append(dict(
            id=gid("Order", number), name=f"F-{number}", currencyCode="GBP", createdAt=at, processedAt=at, updatedAt=at,
            customer=buyer and {"id": gid("Customer", buyer)}, totalPriceSet=money(total), subtotalPriceSet=money(total),
            lineItems={"edges": nodes}))
    return records


def feed_rows(entity: str, payloads: list[str], first: int = 1) -> list[tuple]:
    """Feed rows of one load, in arrival order from record number ``first``."""
    return [(entity, first + i, 1, EXTRACTED, text) for i, text in enumerate(payloads)]


def shop_feed(spark):
    """All records of the shop as one landed feed."""
    dates = {"createdAt": "2026-02-01T09:00:00Z", "updatedAt": "2026-02-11T09:00:00Z"}
    products = [{"id": gid("Product", n), "title": title, "status": "ACTIVE", "vendor": "Oak & Sons",
                 "productType": "Office"} | dates for n, (title, _, _) in CATALOGUE.items()]
    buyers = [{"id": gid("Customer", n), "displayName": name, "numberOfOrders": "1"} | dates for n, name in BUYERS.items()]
    rows = [row for entity, records, first in (("orders", order_records(), 1), ("products", products, 50),
                                               ("customers", buyers, 90))
            for row in feed_rows(entity, [json.dumps(r) for r in records], first)]
    return spark.createDataFrame(rows, FEED)
