"""Money and ratio expressions with explicit rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(x, precision: int = 18, scale: int = 2, half_even: bool = False) -> Column:
    """Round to ``scale`` places and cast to ``decimal(precision, scale)``.

    ``round`` rounds half away from zero (as SQL databases do for numerics);
    ``half_even=True`` uses banker's rounding, as Python's ``Decimal.quantize``.
    """
    c = F.col(x) if isinstance(x, str) else x
    r = F.bround(c, scale) if half_even else F.round(c, scale)
    return r.cast(f"decimal({precision},{scale})")


def exact_mean(x) -> Column:
    """Mean computed in decimal(28,12), so a later round is not preceded by a coarser one."""
    c = F.col(x) if isinstance(x, str) else x
    return F.avg(c.cast("decimal(28,12)"))
