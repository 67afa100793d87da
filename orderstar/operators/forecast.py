"""Sales of the coming weeks per SKU, from its sales so far."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = dt.timedelta(days=28)
#: How many past periods the forecast may be the mean of; the shortest is the plain forecast.
WINDOWS = (3, 6, 12)
#: Past periods that each window is tried on.
TRIALS = 3


def units_by_period(sold_lines: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Units of each SKU sold before ``cut_off``, as an array by period, the latest one first.

    SKUs whose sales are all older than the array reaches have zeros.
    """
    age = F.unix_micros(F.lit(cut_off)) - F.unix_micros("processed_at")
    period = F.floor((age - 1) / (PERIOD // dt.timedelta(microseconds=1)))
    units = [F.coalesce(F.sum(F.when(period == i, F.col("quantity"))), F.lit(0)) for i in range(max(WINDOWS) + TRIALS)]
    return (sold_lines.filter(F.col("sku").isNotNull() & (F.col("processed_at") < F.lit(cut_off)))
            .groupBy("sku").agg(F.array(*units).alias("units")))


def _recent(window: int, before: int = 0) -> Column:
    """Units of the ``window`` periods that precede a trial period or, without one, the cut-off."""
    return reduce(Column.__add__, [F.get("units", F.lit(i)) for i in range(before, before + window)])


def demand_forecast(units: DataFrame, stock: DataFrame) -> DataFrame:
    """``units_forecast`` of the next period per SKU, never negative, beside the ``on_hand`` of ``stock``.

    The forecast is a mean of past periods. How many is decided for all SKUs
    together: the window that would have forecast the last periods best, with
    exact sums, so that every run decides alike. ``units`` are read twice.
    """
    errors = []
    for window in WINDOWS:
        misses = [(_recent(window, i + 1) - window * F.get("units", F.lit(i))).cast("decimal(18,0)") for i in range(TRIALS)]
        squares = F.sum(reduce(Column.__add__, [miss * miss for miss in misses]))
        errors.append(F.struct((squares.cast("double") / window ** 2).alias("error"), F.lit(window).alias("window")))
    best = units.agg(F.array_min(F.array(*errors))["window"]).scalar()
    means = F.create_map(*[part for window in WINDOWS for part in (F.lit(window), _recent(window) / F.lit(float(window)))])
    forecast = units.select("sku", F.greatest(F.element_at(means, best), F.lit(0.0)).alias("units_forecast"))
    return forecast.join(stock.select("sku", "on_hand"), "sku", "left")


def stock_at(cost_changes: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """``on_hand`` of each SKU by its latest change before ``cut_off``."""
    latest = F.max_by(F.struct("on_hand"), "updated_at").alias("latest")
    return cost_changes.filter(F.col("updated_at") < F.lit(cut_off)).groupBy("sku").agg(latest).select("sku", "latest.on_hand")
