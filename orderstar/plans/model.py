"""The warehouse's tables as lazy DataFrames over one landing folder.

``StarModel`` wires the operators together: feeds are judged, the current
record per GID is taken, staged, and built into the star schema. A table is
built when it is asked for, so a query only pays for the tables it uses, and
Catalyst prunes the columns it does not. Tables with keys or sequences write
their rows in order first (see ``operators.ordering``).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderstar.operators import costs, dimensions, facts, staging
from orderstar.operators.current import current_records
from orderstar.operators.validate import validate_records
from orderstar.plans.warehouse import written_table
from orderstar.session import ensure_session
from orderstar.sources import erp
from orderstar.sources.feeds import ENTITIES, read_feed, read_feeds

# Reporting date of the landed data: the calendar runs to 30 days after it.
DEFAULT_AS_OF = dt.date(2026, 6, 1)


class StarModel:
    """Raw, staging and curated tables derived from a landing folder."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                 ranges: int | None = None, feeds: DataFrame | None = None,
                 erp_costs: DataFrame | None = None, current: DataFrame | None = None):
        self.spark = ensure_session(spark)
        self.folder = folder
        self.as_of = as_of
        self.ranges = ranges  # of the numberings; None follows the data's size
        self._feeds = feeds
        self._erp_costs = erp_costs
        self._current = current

    # raw layer
    @cached_property
    def feeds(self) -> DataFrame:
        return self._feeds if self._feeds is not None else read_feeds(self.spark, self.folder)

    def feed(self, entity: str) -> DataFrame:
        if self._feeds is not None:
            return self._feeds.filter(self._feeds.entity == entity)
        return self._raw_feed(entity)

    def _raw_feed(self, entity: str) -> DataFrame:
        return read_feed(self.spark, self.folder, entity)

    def judged(self, entity: str) -> DataFrame:
        """One feed's lines judged by that entity's rules only (small plans, one parse)."""
        return validate_records(self.feed(entity), entities=[entity])

    @cached_property
    def validated(self) -> DataFrame:
        """All feeds judged, each by its own rules, as one DataFrame."""
        if self._feeds is not None:
            return validate_records(self.feeds)
        parts = [self.judged(e) for e in ENTITIES]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def current(self, entity: str) -> DataFrame:
        """Current raw records of an entity: given, or the last valid line per GID of its feed."""
        if self._current is not None:
            return self._current.filter(self._current.entity == entity)
        return current_records(self.judged(entity))

    @cached_property
    def erp_costs(self) -> DataFrame:
        if self._erp_costs is not None:
            return self._erp_costs
        return costs.erp_upsert(erp.as_instants(erp.read_cost_log(self.spark, self.folder)))

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.current("orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.current("orders"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.current("products"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.current("customers"))

    def staged(self, *names: str) -> StarModel:
        """Write the named staging tables (``stg_...``) at once; what is built from them reads them back."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            written = pool.map(lambda name: written_table(self.spark, name, getattr(self, name)), names)
            self.__dict__.update(zip(names, written, strict=True))
        return self

    # curated
    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.stg_orders, self.as_of)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.stg_products, self.ranges)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.stg_customers, self.ranges)

    @cached_property
    def dim_inventory(self) -> DataFrame:
        return dimensions.dim_inventory(self.erp_costs)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.stg_orders, self.dim_customer, self.ranges)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.stg_order_items, self.dim_product, self.dim_inventory)

    def tables(self) -> dict[str, DataFrame]:
        """The ten rebuilt tables by name, staging first."""
        return {
            "staging.orders": self.stg_orders,
            "staging.order_items": self.stg_order_items,
            "staging.products": self.stg_products,
            "staging.customers": self.stg_customers,
            "curated.dim_date": self.dim_date,
            "curated.dim_product": self.dim_product,
            "curated.dim_customer": self.dim_customer,
            "curated.dim_inventory": self.dim_inventory,
            "curated.fact_orders": self.fact_orders,
            "curated.fact_order_items": self.fact_order_items,
        }


ENTITY_NAMES = ENTITIES
