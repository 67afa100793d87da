"""DuckDB SQL stating record validation and current records over the landed feeds.

These statements restate, in plain SQL over views named after the landed
tables, what the Spark operators compute; tests compare the two. They are
checks, not an execution path.
"""

from __future__ import annotations

INSTANT_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"


def instant_sql(text: str) -> str:
    """UTC instant (naive TIMESTAMP) of ISO text, NULL when it is not one."""
    zoned = f"CASE WHEN regexp_matches({text}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {text} ELSE {text} || 'Z' END"
    return (f"CASE WHEN regexp_full_match({text}, '{INSTANT_PATTERN}') "
            f"THEN timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END")


def _type(path: str) -> str:
    return f"json_type(doc, '$.{path}')"


def _is(path: str, name: str) -> str:
    return f"coalesce({_type(path)} = '{name}', false)"


def _text(path: str) -> str:
    return f"CASE WHEN {_is(path, 'VARCHAR')} THEN doc->>'$.{path}' END"


RULES = {
    "orders": [("id", "string"), ("name", "string"), ("createdAt", "instant"), ("processedAt", "instant"),
               ("updatedAt", "instant"), ("currencyCode", "string"), ("totalPriceSet", "money"),
               ("subtotalPriceSet", "money"), ("customer", "optional_ref")],
    "products": [("id", "string"), ("title", "string"), ("status", "string"), ("createdAt", "instant"),
                 ("updatedAt", "instant")],
    "customers": [("id", "string"), ("displayName", "string"), ("createdAt", "instant"), ("updatedAt", "instant")],
}
TABLES = {"orders": "order_feed", "products": "product_feed", "customers": "customer_feed"}


def _failures(name: str, kind: str) -> list[str]:
    if kind == "string":
        return [f"WHEN NOT {_is(name, 'VARCHAR')} THEN '{name}'"]
    if kind == "instant":
        return [f"WHEN NOT {_is(name, 'VARCHAR')} OR {instant_sql(_text(name))} IS NULL THEN '{name}'"]
    if kind == "money":
        return [f"WHEN NOT {_is(name, 'OBJECT')} THEN '{name}'",
                f"WHEN NOT {_is(name + '.shopMoney', 'OBJECT')} THEN '{name}.shopMoney'",
                f"WHEN NOT {_is(name + '.shopMoney.amount', 'VARCHAR')} THEN '{name}.shopMoney.amount'"]
    return [f"WHEN {_type(name)} IS NULL OR {_type(name)} = 'NULL' THEN NULL",
            f"WHEN NOT {_is(name, 'OBJECT')} THEN '{name}'",
            f"WHEN NOT {_is(name + '.id', 'VARCHAR')} THEN '{name}.id'"]


def judged_sql(entity: str) -> str:
    """Every line of one feed with gid, updated_at and reason_path."""
    whens = "\n      ".join(w for n, k in RULES[entity] for w in _failures(n, k))
    obj = "coalesce(json_type(doc) = 'OBJECT', false)"
    return f"""
  SELECT '{entity}' AS entity, record_no, load_id, extracted_at, payload,
    CASE WHEN {obj} THEN {_text('id')} END AS gid,
    CASE WHEN {obj} THEN {instant_sql(_text('updatedAt'))} END AS updated_at,
    CASE WHEN NOT {obj} THEN '$'
      {whens}
    END AS reason_path
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM {TABLES[entity]})"""


def current_sql(entity: str) -> str:
    """The last valid line per GID by (load_id, record_no)."""
    return f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY gid ORDER BY load_id DESC, record_no DESC) AS rn
    FROM ({judged_sql(entity)}) WHERE reason_path IS NULL) WHERE rn = 1"""


def validate_sql(entity: str) -> str:
    return (f"SELECT record_no, gid, reason_path IS NULL AS valid, reason_path "
            f"FROM ({judged_sql(entity)})")


VALIDATE_ORDERS_SQL = validate_sql("orders")
VALIDATE_PRODUCTS_SQL = validate_sql("products")
VALIDATE_CUSTOMERS_SQL = validate_sql("customers")
ROUTE_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT entity, record_no, load_id, payload, reason_path FROM ({judged_sql(e)}) WHERE reason_path IS NOT NULL"
    for e in RULES)
ALL_JUDGED_SQL = " UNION ALL ".join(f"SELECT * FROM ({judged_sql(e)})" for e in RULES)
REJECT_SUMMARY_SQL = f"""
SELECT entity, load_id, reason_path, count(*) AS rejects
FROM ({ALL_JUDGED_SQL}) WHERE reason_path IS NOT NULL GROUP BY ALL"""
HIGH_WATERMARK_SQL = f"""
SELECT entity, load_id, max(updated_at) AS high_watermark
FROM ({ALL_JUDGED_SQL}) WHERE reason_path IS NULL GROUP BY ALL"""
DEDUP_KEEP_LAST_SQL = f"""
SELECT entity, load_id, gid, max(record_no) AS record_no
FROM ({ALL_JUDGED_SQL}) WHERE reason_path IS NULL GROUP BY ALL"""
LOAD_COUNTS_SQL = f"""
WITH per AS (
  SELECT load_id, entity, count(*) AS rows_extracted,
         count(*) FILTER (WHERE reason_path IS NOT NULL) AS rows_rejected,
         count(DISTINCT gid) FILTER (WHERE reason_path IS NULL) AS rows_loaded
  FROM ({ALL_JUDGED_SQL}) GROUP BY ALL),
both_ AS (
  SELECT * FROM per
  UNION ALL
  SELECT load_id, 'total', sum(rows_extracted), sum(rows_rejected), sum(rows_loaded) FROM per GROUP BY load_id)
SELECT load_id, entity, rows_extracted::BIGINT AS rows_extracted, rows_rejected::BIGINT AS rows_rejected,
       rows_loaded::BIGINT AS rows_loaded, (rows_extracted - rows_rejected - rows_loaded)::BIGINT AS duplicates
FROM both_"""
RAW_UPSERT_SQL = " UNION ALL ".join(
    f"SELECT entity, gid AS shopify_gid, payload, load_id, timezone('UTC', extracted_at) AS extracted_at "
    f"FROM ({current_sql(e)})" for e in RULES)

JSONL_SCAN_SQL = " UNION ALL ".join(
    f"SELECT entity, record_no, load_id, timezone('UTC', extracted_at) AS extracted_at, gid, updated_at, payload "
    f"FROM ({judged_sql(e)})" for e in RULES)

INCREMENTAL_INCLUSIVE_SQL = f"""
SELECT j.entity, j.record_no, j.load_id
FROM ({ALL_JUDGED_SQL}) j LEFT JOIN bookmarks b ON b.entity = j.entity
WHERE b.last_updated_at IS NULL OR j.updated_at IS NULL
   OR j.updated_at >= timezone('UTC', b.last_updated_at)"""

LATE_RECORDS_SQL = f"""
WITH v AS (SELECT * FROM ({ALL_JUDGED_SQL}) WHERE reason_path IS NULL),
per AS (SELECT entity, load_id, max(updated_at) AS m FROM v GROUP BY ALL),
prior AS (SELECT a.entity, a.load_id, max(b.m) AS prior_max FROM per a JOIN per b
          ON a.entity = b.entity AND b.load_id < a.load_id GROUP BY ALL)
SELECT v.entity, v.record_no, v.load_id, v.gid, v.updated_at, p.prior_max
FROM v JOIN prior p USING (entity, load_id) WHERE v.updated_at < p.prior_max"""

CHANGE_ORDER_SQL = " UNION ALL ".join(
    f"SELECT entity, gid, updated_at, row_number() OVER (ORDER BY updated_at, gid) AS change_rank "
    f"FROM ({current_sql(e)})" for e in RULES)
