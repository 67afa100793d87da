"""Fixed read schemas of landed records and the warehouse's table schemas.

Record schemas read every leaf as text so that staging decides the casts (a
JSON integer such as ``quantity`` is read as its digits, then cast).
"""

from __future__ import annotations

MONEY = "STRUCT<shopMoney: STRUCT<amount: STRING>>"
REF = "STRUCT<id: STRING>"

ORDER_RECORD = (
    "id STRING, name STRING, createdAt STRING, processedAt STRING, updatedAt STRING, "
    f"currencyCode STRING, totalPriceSet {MONEY}, subtotalPriceSet {MONEY}, customer {REF}, "
    "lineItems STRUCT<edges: ARRAY<STRUCT<node: STRUCT<id: STRING, title: STRING, "
    f"quantity: STRING, sku: STRING, product: {REF}, originalUnitPriceSet: {MONEY}>>>>"
)

PRODUCT_RECORD = (
    "id STRING, title STRING, status STRING, vendor STRING, productType STRING, "
    "createdAt STRING, updatedAt STRING, "
    "variants STRUCT<edges: ARRAY<STRUCT<node: STRUCT<id: STRING, sku: STRING, price: STRING>>>>"
)

CUSTOMER_RECORD = (
    "id STRING, displayName STRING, numberOfOrders STRING, createdAt STRING, updatedAt STRING"
)

RECORD_SCHEMAS = {"orders": ORDER_RECORD, "products": PRODUCT_RECORD, "customers": CUSTOMER_RECORD}

MONEY_TYPE = "decimal(12,2)"
SUM_TYPE = "decimal(22,2)"

# Output tables of the star schema rebuild.
STG_ORDERS = ("order_gid string, order_name string, created_at timestamp, processed_at timestamp, "
              "updated_at timestamp, currency string, total_amount decimal(12,2), "
              "subtotal_amount decimal(12,2), customer_gid string")
STG_ORDER_ITEMS = ("order_gid string, line_item_gid string, title string, quantity int, sku string, "
                   "product_gid string, unit_price decimal(12,2)")
STG_PRODUCTS = ("product_gid string, title string, status string, vendor string, product_type string, "
                "created_at timestamp, updated_at timestamp")
STG_CUSTOMERS = ("customer_gid string, display_name string, orders_count int, created_at timestamp, "
                 "updated_at timestamp")
RAW_RECORDS = ("entity string, gid string, load_id bigint, record_no bigint, extracted_at timestamp, "
               "updated_at timestamp, payload string")
ERP_COSTS = "sku string, unit_cost decimal(12,2), on_hand int, erp_updated_at timestamp"
