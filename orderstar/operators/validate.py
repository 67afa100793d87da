"""Record rules per entity, compiled to Column expressions.

Each rule names a top-level field and what it must hold. Rules are checked in
order and the first failure names the record's reject reason as a dotted path
down to the first level that is absent, JSON null or of the wrong type; ``$``
means the line is not a JSON object at all. Extra keys are always allowed and
line items are not checked. Validation never fails a run: it only splits lines
into valid ones and rejects.

The document is parsed once, and the JSON type of every field a rule reads is
computed once into its own column; the verdict is then a CASE over those
columns. (Expressions repeated inside CASE branches would not be shared.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions import jsontypes as J
from orderstar.functions.timestamps import iso_instant

# Required fields of each entity, in the order their rules are checked.
# "string": a JSON string; "instant": ISO 8601 text naming a real instant;
# "money": {"shopMoney": {"amount": <string>}}; "optional_ref": absent, null
# or an object whose "id" is a string.
RECORD_RULES = {
    "orders": [
        ("id", "string"), ("name", "string"),
        ("createdAt", "instant"), ("processedAt", "instant"), ("updatedAt", "instant"),
        ("currencyCode", "string"),
        ("totalPriceSet", "money"), ("subtotalPriceSet", "money"),
        ("customer", "optional_ref"),
    ],
    "products": [
        ("id", "string"), ("title", "string"), ("status", "string"),
        ("createdAt", "instant"), ("updatedAt", "instant"),
    ],
    "customers": [
        ("id", "string"), ("displayName", "string"),
        ("createdAt", "instant"), ("updatedAt", "instant"),
    ],
}

VALIDATED_COLUMNS = ["gid", "updated_at", "reason_path", "valid"]


def _paths(kind: str, name: str) -> list[str]:
    if kind == "money":
        return [name, f"{name}.shopMoney", f"{name}.shopMoney.amount"]
    if kind == "optional_ref":
        return [name, f"{name}.id"]
    return [name]


def _col_name(prefix: str, path: str) -> str:
    return f"_{prefix}_" + path.replace(".", "_")


def _kind(path: str) -> Column:
    return F.col(_col_name("k", path))


def _text(path: str) -> Column:
    return F.col(_col_name("t", path))


def _is(path: str, type_name: str) -> Column:
    k = _kind(path)
    test = k.startswith(type_name) if type_name == "OBJECT" else (k == F.lit(type_name))
    return F.coalesce(test, F.lit(False))


def _rule_failure(name: str, kind: str) -> Column:
    """The failing path of one rule, NULL when the rule holds."""
    if kind == "string":
        return F.when(~_is(name, "STRING"), F.lit(name))
    if kind == "instant":
        return F.when(~_is(name, "STRING") | iso_instant(_text(name)).isNull(), F.lit(name))
    if kind == "money":
        return (F.when(~_is(name, "OBJECT"), F.lit(name))
                .when(~_is(f"{name}.shopMoney", "OBJECT"), F.lit(f"{name}.shopMoney"))
                .when(~_is(f"{name}.shopMoney.amount", "STRING"), F.lit(f"{name}.shopMoney.amount")))
    if kind == "optional_ref":
        k = _kind(name)
        return (F.when(k.isNull() | (k == F.lit("VOID")), F.lit(None).cast("string"))
                .when(~_is(name, "OBJECT"), F.lit(name))
                .when(~_is(f"{name}.id", "STRING"), F.lit(f"{name}.id")))
    raise ValueError(f"unknown rule kind: {kind}")


def reason_for(entity: str) -> Column:
    """First failing path of ``entity``'s rules (over the per-field columns)."""
    return F.coalesce(*[_rule_failure(n, k) for n, k in RECORD_RULES[entity]])


def _field_columns(entities) -> tuple[list[str], list[str]]:
    kinds, texts = ["id", "updatedAt"], ["id", "updatedAt"]
    for e in entities:
        for name, kind in RECORD_RULES[e]:
            for p in _paths(kind, name):
                if p not in kinds:
                    kinds.append(p)
            if kind == "instant" and name not in texts:
                texts.append(name)
    return kinds, texts


def _top_fields(entities) -> list[str]:
    names = ["id", "updatedAt"]
    for e in entities:
        for name, _ in RECORD_RULES[e]:
            if name not in names:
                names.append(name)
    return names


def _kind_of(path: str) -> Column:
    """JSON type of a (possibly nested) path, read from the parsed top-level fields."""
    top, _, rest = path.partition(".")
    value = F.col(f"_r.{top}")
    if rest:
        value = F.try_variant_get(value, f"$.{rest}", "variant")
    return F.schema_of_variant(value)


def validate_records(feed: DataFrame, entity_col: str = "entity", payload_col: str = "payload",
                     entities=None) -> DataFrame:
    """Judge every line of a (possibly mixed-entity) feed.

    Adds ``gid`` (the id when it is a string), ``updated_at`` (instant of
    ``updatedAt`` when it is ISO text), ``reason_path`` (first failing field,
    NULL when valid; ``unknown entity: <name>`` for an entity without rules)
    and ``valid``.

    The text is parsed once with ``from_json`` into VARIANT fields for just the
    fields the rules read; the rest of the document (line items, variants) is
    only tokenized. Text that is not exactly one JSON object is invalid.
    """
    entities = list(entities or RECORD_RULES)
    kinds, texts = _field_columns(entities)
    tops = _top_fields(entities)
    parsed = J.with_json_object(feed, payload_col, ", ".join(f"`{n}`: variant" for n in tops), "_r")
    is_obj = F.col("_r").isNotNull()
    fields = parsed.select(
        *feed.columns,
        is_obj.alias("_obj"),
        *[_kind_of(p).alias(_col_name("k", p)) for p in kinds],
        *[F.try_variant_get(F.col(f"_r.{p}"), "$", "string").alias(_col_name("t", p)) for p in texts],
    )
    entity = F.col(entity_col)
    reason = F.when(~F.col("_obj"), F.lit("$"))
    for name in entities:
        reason = reason.when(entity == F.lit(name), reason_for(name))
    reason = reason.otherwise(F.concat(F.lit("unknown entity: "), entity))
    obj = F.col("_obj")
    judged = fields.select(
        *feed.columns,
        F.when(obj & _is("id", "STRING"), _text("id")).alias("gid"),
        F.when(obj & _is("updatedAt", "STRING"), iso_instant(_text("updatedAt"))).alias("updated_at"),
        reason.alias("reason_path"),
    )
    return judged.withColumn("valid", F.col("reason_path").isNull())
