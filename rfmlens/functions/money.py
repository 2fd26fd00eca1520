"""Exact money arithmetic.

Amounts are decimals and are rounded once, at the end, half away from zero.  Spark's
decimal ``avg`` and a plain division of a ``decimal(38, 2)`` sum keep only six places,
which can move a half-cent tie, so the operands are narrowed to ``decimal(28, 2)``
first; the quotient then keeps twelve places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
"""Type of a single receipt amount."""

MONEY_WIDE = "decimal(28,2)"
"""Type of a customer's total and of every reported money figure."""


def exact_mean(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` computed exactly and rounded once to ``places``.

    ``total`` is a sum of integers or of two-place decimals.  NULL when the count is 0.
    """
    quotient = F.try_divide(total.cast(MONEY_WIDE), count.cast("decimal(20,0)"))
    return F.round(quotient, places).cast(f"decimal(28,{places})")


def exact_share_pct(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` exactly, rounded once; NULL when ``whole`` is 0 or NULL."""
    scaled = (part.cast(MONEY_WIDE) * F.lit(100)).cast(MONEY_WIDE)
    quotient = F.try_divide(scaled, whole.cast(MONEY_WIDE))
    return F.when(whole != 0, F.round(quotient, places)).cast(f"decimal(28,{places})")


def round_half_up_to_step(value: Column, step: float) -> Column:
    """Round to the nearest multiple of ``step``, halves upward (towards +infinity)."""
    s = F.lit(step).cast("decimal(28,6)")
    v = value.cast("decimal(28,6)")
    return (F.floor(v / s + F.lit(0.5)) * s).cast(MONEY_WIDE)
