"""Records that would stop a rebuild are set aside, and the rest is published; the faulty records are made up for the test."""

import copy
import json
from orderstar.operators.strict import broken_records
from orderstar.plans import loads
from tests.fixtures import  gid, money, order_records

RAW = "entity string, gid string, load_id bigint, payload string"


def _order(number: int, change=lambda order: None, line: int | None = None) -> dict:
    """A copy of the shop's first order under another number, with lines of its own unless ``line`` is given."""
    order = copy.deepcopy(order_records()[0]) | {"id": gid("Order", number), "name": f"F-{number}"}
    for i, edge in enumerate(order["lineItems"]["edges"]):
        edge["node"]["id"] = gid("LineItem", line if line and i == 0 else number * 10 + i)
    change(order)
    return order


def _node(field: str, value, at: int = 1):
    return lambda order: order["lineItems"]["edges"][at]["node"].update({field: value})


def test_each_rule_names_the_first_value_at_fault(spark):
    amount, line = "shopMoney.amount", "lineItems.edges.1.node"
    cases = [
        (lambda o: o.update(totalPriceSet=money("abc"), subtotalPriceSet=money("")), f"totalPriceSet.{amount}"),
        (lambda o: o.update(subtotalPriceSet=money("1e3")), f"subtotalPriceSet.{amount}"),
        (lambda o: o.update(totalPriceSet=money("9999999999.995")), f"totalPriceSet.{amount}"),  # too large once rounded
        (lambda o: o.update(totalPriceSet=money("9999999999.994")), None),
        (lambda o: o.update(lineItems={"edges": {"node": {}}}), "lineItems.edges"),
        (lambda o: o.update(lineItems={"edges": None}), None),
        (lambda o: o.pop("lineItems"), None),
        (lambda o: o.update(lineItems={"edges": [None]}), "lineItems.edges.0.node.id"),
        (_node("id", 7), f"{line}.id"),
        (_node("quantity", None), f"{line}.quantity"),
        (_node("quantity", "2.0"), f"{line}.quantity"),
        (_node("quantity", 2.0), f"{line}.quantity"),
        (_node("quantity", 2**31), f"{line}.quantity"),
        (_node("quantity", "-3"), None),
        (_node("originalUnitPriceSet", money(12.5)), None),
        (_node("originalUnitPriceSet", money(" 12.5")), f"{line}.originalUnitPriceSet.{amount}"),
        (_node("originalUnitPriceSet", {}), f"{line}.originalUnitPriceSet.{amount}"),
    ]
    rows = [("orders", str(i), i, json.dumps(_order(i + 1, change))) for i, (change, _) in enumerate(cases)]
    counts = [(5, None), ("12", None), (None, None), ("many", "numberOfOrders"), (1.5, "numberOfOrders")]
    rows += [("customers", str(i), i, json.dumps({"numberOfOrders": n})) for i, (n, _) in enumerate(counts)]
    rows += [("customers", "none", 9, "{}"), ("products", "p", 9, "{}")]
    got = {(r.entity, r.gid, r.load_id): r.reason for r in broken_records(spark.createDataFrame(rows, RAW)).collect()}
    want = {("orders", str(i), i): reason for i, (_, reason) in enumerate(cases) if reason}
    assert got == want | {("customers", str(i), i): reason for i, (_, reason) in enumerate(counts) if reason}
    assert broken_records(spark.createDataFrame([], RAW)).count() == 0
