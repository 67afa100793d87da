"""orderstar: a Spark-native order warehouse.

Landed shop records (orders, products, customers), signed order webhooks and an
ERP cost log are validated, deduplicated and merged into raw tables, rebuilt
into a star schema (four dimensions, two facts), gated by quality checks and
reported on, all with DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["session"]
