"""Parquet tables of one landing folder, read by name with their fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "record_no bigint, load_id bigint, extracted_at timestamp, payload string"
# Schemas of the landed tables; reading with them skips a schema-inference job per read.
DELIVERIES = "seq bigint, received_at timestamp, body binary, signature string, event_id string, topic string"
LANDED_SCHEMAS = {
    "order_feed": FEED_SCHEMA,
    "product_feed": FEED_SCHEMA,
    "customer_feed": FEED_SCHEMA,
    "api_pages": "run_id bigint, entity string, page_no bigint, fetched_at timestamp, body string",
    "deliveries": DELIVERIES,
    "late_deliveries": DELIVERIES,
    "cost_changes": "sku string, unit_cost decimal(12,2), on_hand int, updated_at timestamp_ntz",
    "bookmarks": "entity string, last_updated_at timestamp",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder`` (``<folder>/<name>.parquet``); a landed table that is missing is empty."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name not in LANDED_SCHEMAS:
        return spark.read.parquet(path)
    try:
        return spark.read.schema(LANDED_SCHEMAS[name]).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_SCHEMAS[name])
