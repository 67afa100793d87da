"""Signed order webhooks: authenticate, deduplicate, parse, normalize, validate.

Every delivery gets exactly one outcome, tested in this order:

``unauthorized``       the signature header is not the HMAC of the exact body;
``duplicate``          its non-empty event id was already recorded by an
                       earlier authorized delivery (forged deliveries use up no
                       id; rejected ones do, so a corrected resend is ignored);
``parse_reject``       the body (UTF-8, invalid bytes replaced) is not a JSON
                       object of the expected shape;
``validation_reject``  the normalized order breaks the order record rules;
``processed``          the normalized order is landed in the raw orders.

The webhook body is REST-shaped; it is normalized to the same canonical record
that batch extraction lands, so the rest of the warehouse treats both alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.calendar import year_month
from orderstar.functions.gids import build_gid
from orderstar.functions.jsontypes import with_json_object
from orderstar.functions.signatures import signature_matches
from orderstar.functions.timestamps import iso_instant, utc_date

WEBHOOK_LOAD_ID = 0
UNKNOWN_EVENT = "unknown"
OUTCOMES = ("unauthorized", "duplicate", "parse_reject", "validation_reject", "processed")

BODY_FIELDS = ", ".join(f"`{n}`: variant" for n in (
    "id", "admin_graphql_api_id", "name", "created_at", "processed_at", "updated_at",
    "currency", "total_price", "subtotal_price", "customer", "line_items"))

#: What ``normalize_orders`` gives for an order, and ``canonical_record`` writes.
ORDER_FIELDS = ("order_gid", "order_name", "created_at", "processed_at", "updated_at", "currency", "total_amount",
                "subtotal_amount", "customer_gid", "line_nodes")

LINE_FIELDS = ("id", "admin_graphql_api_id", "title", "quantity", "sku", "price", "product_id")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is(v: Column, name: str) -> Column:
    k = _kind(v)
    test = k.startswith(name) if name in ("OBJECT", "ARRAY") else (k == F.lit(name))
    return F.coalesce(test, F.lit(False))


def _absent_or_null(v: Column) -> Column:
    k = _kind(v)
    return k.isNull() | (k == F.lit("VOID"))


def _string(v: Column) -> Column:
    """Text of a JSON string, else NULL (numbers are never strings)."""
    return F.when(_is(v, "STRING"), F.try_variant_get(v, "$", "string"))


def _scalar_text(v: Column) -> Column:
    """Text of a JSON scalar (a number keeps its digits); NULL when absent or null.

    Line items are not validated, so their values travel as they came: a
    numeric price still reaches staging as its text.
    """
    return F.when(~_absent_or_null(v), F.try_variant_get(v, "$", "string"))


def _digits(v: Column) -> Column:
    """Exact digits of a JSON integer id (never via double); a string id is kept as is."""
    k = _kind(v)
    integral = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | k.rlike(r"^DECIMAL\(\d+,0\)$")
    return (F.when(integral, F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
            .when(k == F.lit("STRING"), F.try_variant_get(v, "$", "string")))


def _non_empty(s: Column) -> Column:
    return F.coalesce(F.length(s) > 0, F.lit(False))


def decode_body(body: Column) -> Column:
    """Body bytes as text, invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Decode and shape-check each body; adds ``raw_text``, ``parse_error`` and parsed fields.

    ``parse_error`` is NULL when the body is a JSON object whose ``line_items``
    is absent or an array of objects and whose ``customer`` is absent, null or
    an object.
    """
    text = decode_body(F.col("body"))
    parsed = with_json_object(deliveries.withColumn("raw_text", text), "raw_text", BODY_FIELDS, "_b")
    b = F.col("_b")
    not_object = b.isNull()
    items = b["line_items"]
    elements = F.try_variant_get(items, "$", "array<variant>")
    bad_element = F.exists(elements, lambda e: ~_is(e, "OBJECT"))
    customer = b["customer"]
    error = (F.when(not_object, F.lit("parse: body is not a JSON object"))
             .when(_kind(items).isNotNull() & ~_is(items, "ARRAY"), F.lit("parse: line_items is not an array"))
             .when(F.coalesce(bad_element, F.lit(False)), F.lit("parse: a line item is not an object"))
             .when(~_absent_or_null(customer) & ~_is(customer, "OBJECT"),
                   F.lit("parse: customer is not an object")))
    return parsed.withColumn("parse_error", error).withColumn("_items", elements)


def _line_node(e: Column) -> Column:
    product_id = F.try_variant_get(e, "$.product_id", "variant")
    product = F.when(_absent_or_null(product_id), F.lit(None).cast("struct<id:string>")).otherwise(
        F.struct(build_gid("Product", _digits(product_id)).alias("id")))
    supplied = _string(F.try_variant_get(e, "$.admin_graphql_api_id", "variant"))
    gid = F.when(_non_empty(supplied), supplied).otherwise(
        build_gid("LineItem", _digits(F.try_variant_get(e, "$.id", "variant"))))
    return F.struct(
        gid.alias("id"),
        _scalar_text(F.try_variant_get(e, "$.title", "variant")).alias("title"),
        F.try_variant_get(e, "$.quantity", "int").alias("quantity"),
        _scalar_text(F.try_variant_get(e, "$.sku", "variant")).alias("sku"),
        product.alias("product"),
        F.struct(F.struct(_scalar_text(F.try_variant_get(e, "$.price", "variant")).alias("amount"))
                 .alias("shopMoney")).alias("originalUnitPriceSet"),
    )


def normalize_orders(parsed: DataFrame) -> DataFrame:
    """Canonical order fields of each parsed delivery (rows with a parse error get NULLs).

    ``order_gid`` is the supplied GID when it is a non-empty string, else built
    from the numeric id; it is NULL without an id, so validation rejects it.
    A customer that is absent, null or ``{}`` is a guest; one without any id
    gets a GID ending in ``/None``.
    """
    b = F.col("_b")
    supplied = _string(b["admin_graphql_api_id"])
    id_digits = _digits(b["id"])
    order_gid = F.when(_non_empty(supplied), supplied).when(id_digits.isNotNull(), build_gid("Order", id_digits))
    customer = b["customer"]
    c_supplied = _string(F.try_variant_get(customer, "$.admin_graphql_api_id", "variant"))
    c_digits = _digits(F.try_variant_get(customer, "$.id", "variant"))
    is_guest = _absent_or_null(customer) | (_kind(customer) == F.lit("OBJECT<>"))
    customer_gid = F.when(is_guest, F.lit(None).cast("string")).when(_non_empty(c_supplied), c_supplied) \
        .otherwise(build_gid("Customer", c_digits))
    nodes = F.transform(F.coalesce(F.col("_items"), F.array().cast("array<variant>")), _line_node)
    ok = F.col("parse_error").isNull()
    return parsed.select(
        *[c for c in parsed.columns if not c.startswith("_")],
        F.when(ok, order_gid).alias("order_gid"),
        F.when(ok, _string(b["name"])).alias("order_name"),
        F.when(ok, _string(b["created_at"])).alias("created_at"),
        F.when(ok, _string(b["processed_at"])).alias("processed_at"),
        F.when(ok, _string(b["updated_at"])).alias("updated_at"),
        F.when(ok, _string(b["currency"])).alias("currency"),
        F.when(ok, _string(b["total_price"])).alias("total_amount"),
        F.when(ok, _string(b["subtotal_price"])).alias("subtotal_amount"),
        F.when(ok, customer_gid).alias("customer_gid"),
        F.when(ok, F.size(nodes)).cast("int").alias("line_count"),
        F.when(ok, nodes).alias("line_nodes"),
    )


def canonical_record(normalized: DataFrame) -> Column:
    """The normalized order as canonical JSON text (null fields written as null)."""
    def money(c: str) -> Column:
        return F.struct(F.struct(F.col(c).alias("amount")).alias("shopMoney"))

    record = F.struct(
        F.col("order_gid").alias("id"), F.col("order_name").alias("name"),
        F.col("created_at").alias("createdAt"), F.col("processed_at").alias("processedAt"),
        F.col("updated_at").alias("updatedAt"), F.col("currency").alias("currencyCode"),
        money("total_amount").alias("totalPriceSet"), money("subtotal_amount").alias("subtotalPriceSet"),
        F.when(F.col("customer_gid").isNotNull(), F.struct(F.col("customer_gid").alias("id"))).alias("customer"),
        F.struct(F.transform("line_nodes", lambda n: F.struct(n.alias("node"))).alias("edges")).alias("lineItems"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def order_rule_failure(normalized: DataFrame) -> Column:
    """First failing path of the order rules for a normalized order.

    Normalized fields are NULL exactly when the body's value is absent, null or
    not a string, so each rule reduces to a NULL or instant test.
    """
    def fail(c: str, path: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(path))

    def instant(c: str, path: str) -> Column:
        return F.when(iso_instant(F.col(c)).isNull(), F.lit(path))

    return F.coalesce(
        fail("order_gid", "id"), fail("order_name", "name"),
        instant("created_at", "createdAt"), instant("processed_at", "processedAt"),
        instant("updated_at", "updatedAt"), fail("currency", "currencyCode"),
        fail("total_amount", "totalPriceSet.shopMoney.amount"),
        fail("subtotal_amount", "subtotalPriceSet.shopMoney.amount"),
    )


def ledger_id(event_id: Column) -> Column:
    """The id an event is recorded under: the event id, or 'unknown' when empty."""
    return F.when(_non_empty(event_id), event_id).otherwise(F.lit(UNKNOWN_EVENT))


def delivery_outcomes(deliveries: DataFrame, secret: bytes, seen: DataFrame | None = None) -> DataFrame:
    """One outcome per delivery plus the parsed and normalized order.

    ``deliveries`` has headers filled (see ``with_headers_filled``). ``seen``
    optionally holds ledger ids recorded before these deliveries (a stream's
    earlier micro-batches). Within the input, a non-empty id is a duplicate when
    an authorized delivery with a lower ``seq`` has the same ledger id: the
    first ``seq`` per ledger id is an aggregate (combined map-side, so the
    'unknown' id of all id-less deliveries is never a hot group) joined back.
    """
    authorized = deliveries.withColumn("authorized", signature_matches(F.col("body"), F.col("signature"), secret))
    authorized = authorized.withColumn("ledger_id", ledger_id(F.col("event_id")))
    firsts = (authorized.filter("authorized").groupBy("ledger_id")
              .agg(F.min("seq").alias("_first_seq")))
    # Only deliveries with an id can be duplicates; the id-less ones (all under
    # 'unknown') skip the join, so they never form a hot key on its probe side.
    has_id = _non_empty(F.col("event_id"))
    with_id = authorized.filter(has_id).join(firsts, "ledger_id", "left")
    dup = F.col("authorized") & (F.col("seq") > F.col("_first_seq"))
    if seen is not None:
        prior = seen.select(F.col("ledger_id").alias("_seen_id")).distinct().withColumn("_seen", F.lit(True))
        with_id = with_id.join(prior, with_id["ledger_id"] == prior["_seen_id"], "left").drop("_seen_id")
        dup = dup | (F.col("authorized") & F.col("_seen").isNotNull())
    with_id = with_id.select(*authorized.columns, dup.alias("is_duplicate"))
    without_id = authorized.filter(~has_id).withColumn("is_duplicate", F.lit(False))
    marked = with_id.unionByName(without_id)
    normalized = normalize_orders(parse_deliveries(marked))
    reason = order_rule_failure(normalized)
    outcome = (F.when(~F.col("authorized"), F.lit("unauthorized"))
               .when(F.col("is_duplicate"), F.lit("duplicate"))
               .when(F.col("parse_error").isNotNull(), F.lit("parse_reject"))
               .when(reason.isNotNull(), F.lit("validation_reject"))
               .otherwise(F.lit("processed")))
    keep = [c for c in normalized.columns if not c.startswith("_")]
    return normalized.select(*keep, F.when(F.col("parse_error").isNull(), reason).alias("reason_path"),
                             outcome.alias("outcome"))


def handled(outcomes: DataFrame) -> DataFrame:
    """Deliveries that record their event: parse rejects, validation rejects, processed."""
    return outcomes.filter(F.col("outcome").isin("parse_reject", "validation_reject", "processed"))


def event_ledger(outcomes: DataFrame) -> DataFrame:
    """One ledger row per event id from its first handled delivery (first write wins)."""
    rows = handled(outcomes).select(
        "ledger_id", "seq",
        F.struct(
            F.col("topic"),
            F.when(F.col("outcome") == "parse_reject", F.lit(None).cast("string"))
             .otherwise(F.col("order_gid")).alias("shopify_gid"),
            F.when(F.col("outcome") == "processed", F.lit("processed")).otherwise(F.lit("rejected")).alias("status"),
        ).alias("_r"))
    first = rows.groupBy("ledger_id").agg(F.min_by("_r", "seq").alias("_r"), F.min("seq").alias("seq"))
    return first.select(F.col("ledger_id").alias("event_id"), F.col("_r.topic").alias("topic"),
                        F.col("_r.shopify_gid").alias("shopify_gid"), F.lit(True).alias("hmac_valid"),
                        F.col("_r.status").alias("status"), "seq")


def parse_rejects(outcomes: DataFrame) -> DataFrame:
    """Parse rejects as the reject sink stores them: raw text, reason, load id 0."""
    return outcomes.filter(F.col("outcome") == "parse_reject").select(
        "seq", "raw_text", F.col("parse_error").alias("reason"),
        F.lit(WEBHOOK_LOAD_ID).cast("long").alias("load_id"))


def webhook_rejects(outcomes: DataFrame) -> DataFrame:
    """All rejected deliveries: kind, validation path and order GID, load id 0."""
    rej = outcomes.filter(F.col("outcome").isin("parse_reject", "validation_reject"))
    is_parse = F.col("outcome") == "parse_reject"
    return rej.select(
        "seq", F.when(is_parse, F.lit("parse")).otherwise(F.lit("validation")).alias("kind"),
        F.when(is_parse, F.lit(None).cast("string")).otherwise(F.col("reason_path")).alias("reason_path"),
        F.when(is_parse, F.lit(None).cast("string")).otherwise(F.col("order_gid")).alias("order_gid"),
        F.lit(WEBHOOK_LOAD_ID).cast("long").alias("load_id"))


def reject_payloads(outcomes: DataFrame) -> DataFrame:
    """Dead-letter rows of rejected deliveries: entity, payload JSON, reason, load id 0.

    A parse reject's payload is ``{"raw": <text>}``; a validation reject's is
    the normalized record.
    """
    rej = outcomes.filter(F.col("outcome").isin("parse_reject", "validation_reject"))
    is_parse = F.col("outcome") == "parse_reject"
    return rej.select(
        "seq", F.lit("orders").alias("entity"),
        F.when(is_parse, F.to_json(F.struct(F.col("raw_text").alias("raw")))).otherwise(
            canonical_record(rej)).alias("payload"),
        F.when(is_parse, F.col("parse_error")).otherwise(F.col("reason_path")).alias("reason"),
        F.lit(WEBHOOK_LOAD_ID).cast("long").alias("load_id"))


def processed_orders(outcomes: DataFrame) -> DataFrame:
    """Raw order writes of processed deliveries: order GID, seq, canonical payload, load id 0."""
    done = outcomes.filter(F.col("outcome") == "processed")
    return done.select("order_gid", "seq", "received_at", canonical_record(done).alias("payload"),
                       iso_instant(F.col("updated_at")).alias("updated_at_ts"),
                       F.lit(WEBHOOK_LOAD_ID).cast("long").alias("load_id"))


def arrival_delays(outcomes: DataFrame) -> DataFrame:
    """Microseconds from an order's change to its delivery, for processed deliveries; negative if it came first."""
    delay = F.unix_micros("received_at") - F.unix_micros(iso_instant(F.col("updated_at")))
    return outcomes.filter(F.col("outcome") == "processed").select(
        "topic", year_month(utc_date(F.col("received_at"))).alias("year_month"), delay.alias("delay"))


def delay_summary(delays: DataFrame, percent: int = 95) -> DataFrame:
    """Deliveries and mean, ``percent``-th percentile and greatest delay in hours per topic and month.

    The percentile is exact: counts per second of delay show which second holds
    it, and only delays within that second are ranked, so no group is sorted
    whole. ``delays`` is read twice; pass a written table.
    """
    group = ["topic", "year_month"]
    delays = delays.withColumn("second", F.floor(F.col("delay") / 1_000_000))
    whole = Window.partitionBy(*group)
    counts = delays.groupBy(*group, "second").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.select(*group, "second", "n", F.sum("n").over(whole.orderBy("second")).alias("upto"),
                           F.ceil(F.sum("n").over(whole) * percent / F.lit(100)).alias("rank"))
    holding = ranked.filter((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank"))).select(
        *group, "second", (F.col("rank") - F.col("upto") + F.col("n")).alias("place"))
    within = delays.join(holding, [*group, "second"]).groupBy(*group, "place", "delay").agg(F.count(F.lit(1)).alias("n"))
    found = (within.withColumn("upto", F.sum("n").over(whole.orderBy("delay")))
             .filter(F.col("upto") >= F.col("place")).groupBy(*group).agg(F.min("delay").alias("percentile")))
    hours = F.lit(3_600_000_000)
    sums = delays.groupBy(*group).agg(F.count(F.lit(1)).alias("deliveries"), F.avg(F.col("delay") / hours).alias("avg_hours"),
                                      (F.max("delay") / hours).alias("max_hours"))
    return sums.join(found, group).select(*group, "deliveries", "avg_hours",
                                          (F.col("percentile") / hours).alias(f"p{percent}_hours"), "max_hours")
