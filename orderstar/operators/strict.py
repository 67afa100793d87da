"""Stricter rules for current records: everything that a rebuild must be able to cast.

Validation lets through amounts that are any text and does not look into line
items, so one such record stops every rebuild until it is replaced. These rules
name the record and the value at fault, so that it can be set aside instead.

An amount is text or a JSON number of an optional minus, digits, and optionally
a point and digits, and fits ``decimal(12,2)`` once rounded; a quantity or
count has no point and fits an ``int``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions import jsontypes as J
from orderstar.schemas import MONEY_TYPE

AMOUNT_PATTERN, COUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z", r"^-?[0-9]+\z"
READ_FIELDS = "totalPriceSet variant, subtotalPriceSet variant, lineItems variant, numberOfOrders variant"


def _at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "variant")


def _fits(value: Column, number_kinds: str, pattern: str, type_name: str) -> Column:
    """Whether a JSON value is a text or number of the given form; a missing one is not."""
    text = F.try_variant_get(value, "$", "string")
    good = F.schema_of_variant(value).rlike(f"^(STRING|{number_kinds})") & text.rlike(pattern) & text.try_cast(type_name).isNotNull()
    return F.coalesce(good, F.lit(False))


def _is_amount(value: Column) -> Column:
    return _fits(value, "BIGINT|DECIMAL", AMOUNT_PATTERN, MONEY_TYPE)


def _is_count(value: Column) -> Column:
    return _fits(value, "BIGINT", COUNT_PATTERN, "int")


def _is_absent(value: Column) -> Column:
    return value.isNull() | (F.schema_of_variant(value) == "VOID")


def _edge_failure(edge: Column, at: Column) -> Column:
    """The first value of a line item that breaks its rule, as a path from the record."""
    path = lambda field: F.concat(F.lit("lineItems.edges."), at.cast("string"), F.lit(f".node.{field}"))
    is_text = F.coalesce(F.schema_of_variant(_at(edge, "node.id")) == "STRING", F.lit(False))
    amount = "originalUnitPriceSet.shopMoney.amount"
    return (F.when(~is_text, path("id")).when(~_is_count(_at(edge, "node.quantity")), path("quantity"))
            .when(~_is_amount(_at(edge, f"node.{amount}")), path(amount)))


def broken_records(current: DataFrame) -> DataFrame:
    """Current orders and customers that a rebuild could not cast: ``entity``, ``gid``, ``load_id`` and ``reason``.

    ``reason`` is the path of the first value that breaks a rule, in the order
    total, subtotal, line items one by one (counted from 0). Products have no
    such values. An order without line items breaks no rule.
    """
    rows = current.filter(F.col("entity").isin("orders", "customers"))
    rows = J.with_json_object(rows, "payload", READ_FIELDS, "_r")
    amount, edges = "shopMoney.amount", _at(F.col("_r.lineItems"), "edges")
    edge_failures = F.transform(F.try_variant_get(edges, "$", "array<variant>"), _edge_failure)
    order = F.coalesce(
        F.when(~_is_amount(_at(F.col("_r.totalPriceSet"), amount)), F.lit(f"totalPriceSet.{amount}")),
        F.when(~_is_amount(_at(F.col("_r.subtotalPriceSet"), amount)), F.lit(f"subtotalPriceSet.{amount}")),
        F.when(~(_is_absent(edges) | F.schema_of_variant(edges).startswith("ARRAY")), F.lit("lineItems.edges")),
        F.get(F.filter(edge_failures, lambda failure: failure.isNotNull()), F.lit(0)))
    orders_count = F.col("_r.numberOfOrders")
    customer = F.when(~(_is_absent(orders_count) | _is_count(orders_count)), F.lit("numberOfOrders"))
    judged = rows.select("entity", "gid", "load_id", F.when(F.col("entity") == "orders", order).otherwise(customer).alias("reason"))
    return judged.filter(F.col("reason").isNotNull())
