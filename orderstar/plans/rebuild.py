"""Writing the star schema in layers.

Dimensions are built from written staging tables, and facts from written
staging and dimensions. Each table is materialized once and read back, so the
JSON parse and deduplication of the raw records run once per rebuild instead
of once per table, and a lost executor re-reads a written table instead of
recomputing its lineage. A table is written as soon as those it needs are
there, beside all others that are ready: no layer waits for its slowest table.

A rebuild that follows another one parses only the records that changed since:
the other staged rows are taken over as they were written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators import dimensions, facts
from orderstar.plans.model import DEFAULT_AS_OF, StarModel
from orderstar.plans.warehouse import Warehouse

#: Staged tables of the model: their name in a build, the entity of their records, and the column with its GID.
STAGED = {"stg_orders": ("staging.orders", "orders", "order_gid"), "stg_order_items": ("staging.order_items", "orders", "order_gid"),
          "stg_products": ("staging.products", "products", "product_gid"), "stg_customers": ("staging.customers", "customers", "customer_gid")}


def write_star(model: StarModel, wh: Warehouse, build: str) -> dict[str, DataFrame]:
    """Write the ten tables of ``model``, each as soon as those it is built from are written; returns them read back, staging first."""
    tables: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]] = {
        "staging.orders": lambda of: model.stg_orders,
        "staging.order_items": lambda of: model.stg_order_items,
        "staging.products": lambda of: model.stg_products,
        "staging.customers": lambda of: model.stg_customers,
        "curated.dim_inventory": lambda of: model.dim_inventory,
        "curated.dim_date": lambda of: dimensions.dim_date(of("staging.orders"), model.as_of),
        "curated.dim_product": lambda of: dimensions.dim_product(of("staging.products"), model.ranges),
        "curated.dim_customer": lambda of: dimensions.dim_customer(of("staging.customers"), model.ranges),
        "curated.fact_orders": lambda of: facts.fact_orders(of("staging.orders"), of("curated.dim_customer"), model.ranges),
        "curated.fact_order_items": lambda of: facts.fact_order_items(
            of("staging.order_items"), of("curated.dim_product"), of("curated.dim_inventory"), written=True),
    }
    written: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:  # one each: a table may wait for others
        for name, make in tables.items():
            written[name] = pool.submit(lambda name, make: wh.write_build(build, {name: make(lambda other: written[other].result())})[name], name, make)
    return {name: table.result() for name, table in written.items()}


def take_over(model: StarModel, wh: Warehouse, earlier: str, changed: DataFrame) -> None:
    """Add to the model's staged rows those of the build ``earlier`` whose records are not among the ``changed`` ones."""
    for name, (table, entity, key) in STAGED.items():
        replaced = changed.filter(F.col("entity") == entity).select(F.col("gid").alias(key)).hint("shuffle_hash")
        rows = getattr(model, name)
        kept = wh.spark.read.schema(rows.schema).parquet(wh.build_path(earlier, table)).join(replaced, key, "left_anti")
        setattr(model, name, rows.unionByName(kept))


def rebuild_from(spark, wh: Warehouse, build: str, current: DataFrame | None = None,
                 folder: str | None = None, erp_costs: DataFrame | None = None,
                 as_of: dt.date = DEFAULT_AS_OF, earlier: str | None = None) -> dict[str, DataFrame]:
    """Rebuild from given current records (or a landing folder's feeds) and write the star.

    With the name of an ``earlier`` build, ``current`` holds only what changed since.
    """
    model = StarModel(spark, folder or wh.root, as_of=as_of, current=current, erp_costs=erp_costs)
    if earlier is not None:
        take_over(model, wh, earlier, current)
    return write_star(model, wh, build)
