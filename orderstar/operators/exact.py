"""Exact decimal rounding for ratios of sums.

Decimal division in Spark rounds once at its own result scale; rounding that
result again to cents can round twice (8.2449999 -> 8.245000 -> 8.25). These
helpers work in integer units and round half away from zero exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def round_half_up_div(numerator: Column, denominator: Column) -> Column:
    """``round(numerator / denominator)`` to an integer, half away from zero (integers in)."""
    n = numerator.cast(WIDE)
    d = denominator.cast(WIDE)
    magnitude = F.call_function("div", F.abs(n) * 2 + d, F.when(d != 0, d * 2))
    return F.when(d != 0, F.signum(n).cast(WIDE) * magnitude.cast(WIDE))


def scaled_ratio(total: Column, total_scale: int, count: Column, ratio: Decimal | int,
                 out_scale: int, out_type: str) -> Column:
    """``round(total * ratio / count, out_scale)`` computed exactly.

    ``total`` is a decimal with ``total_scale`` places (e.g. a sum of money).
    """
    ratio = Decimal(ratio)
    sign, digits, exponent = ratio.as_tuple()
    r_num = int("".join(map(str, digits)) or "0") * (-1 if sign else 1)
    r_scale = -exponent if exponent < 0 else 0
    if exponent > 0:
        r_num *= 10 ** exponent
    units = (total * F.lit(10 ** total_scale)).cast(WIDE)
    num = units * F.lit(r_num) * F.lit(10 ** out_scale)
    den = count.cast(WIDE) * F.lit(10 ** (total_scale + r_scale))
    return (round_half_up_div(num, den) / F.lit(10 ** out_scale)).cast(out_type)
