"""Elapsed time in whole 24-hour periods.

Recency, purchase span, gaps between purchases and load delays all count completed
24-hour periods, so 23:00 to 01:00 the next day is 0 days.  Calendar-date differences
(``datediff``) would give 1 there.  The arithmetic runs on zone-less timestamps, so the
answer does not depend on the session time zone or daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(
    later: Column | str, earlier: Column | str, non_negative: bool = False
) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down (floor).

    Negative spans round towards minus infinity, so one second before is -1.
    NULL when either side is NULL.  With ``non_negative`` the caller guarantees
    ``later >= earlier`` and each side is referenced once, which keeps an expensive
    operand (such as a scalar subquery) from being repeated in the plan.
    """
    later, earlier = _col(later), _col(earlier)
    if non_negative:
        return F.extract(F.lit("DAY"), later - earlier).cast("bigint")
    ahead = later - earlier
    behind = earlier - later
    back_days = F.extract(F.lit("DAY"), behind)
    back_whole = (
        (F.extract(F.lit("HOUR"), behind) == 0)
        & (F.extract(F.lit("MINUTE"), behind) == 0)
        & (F.extract(F.lit("SECOND"), behind) == 0)
    )
    return (
        F.when(later >= earlier, F.extract(F.lit("DAY"), ahead))
        .otherwise(-back_days - F.when(back_whole, F.lit(0)).otherwise(F.lit(1)))
        .cast("bigint")
    )
