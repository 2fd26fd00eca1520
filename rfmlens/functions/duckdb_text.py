"""Snippets of DuckDB SQL used by the reference queries that check the operators.

DuckDB divides decimals in floating point, which can move a half-cent tie, so exact
means and percentages are written in integer arithmetic on cents.
"""

from __future__ import annotations


def _step(places: int) -> str:
    return f"CAST({10 ** -places!r} AS DECIMAL(18,{places}))" if places else "CAST(1 AS DECIMAL(18,0))"


def _half_away(num: str, den: str) -> str:
    return f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"


def sql_exact_mean(total: str, count: str, places: int = 2) -> str:
    """``total / count`` rounded once to ``places``, halves away from zero.
    ``total`` holds at most two decimals."""
    num = f"(CAST(({total}) * 100 AS HUGEINT) * {10 ** places})"
    den = f"(CAST(({count}) AS HUGEINT) * 100)"
    q = _half_away(num, den)
    return (
        f"CASE WHEN ({count}) > 0 THEN CAST(CAST({q} AS DECIMAL(36,0)) * {_step(places)} "
        f"AS DECIMAL(28,{places})) END"
    )


def sql_exact_pct(part: str, total: str, places: int = 2) -> str:
    """``part * 100 / total`` rounded once; NULL when either is NULL or total is 0."""
    num = f"(CAST(({part}) * 100 AS HUGEINT) * {100 * 10 ** places})"
    den = f"CAST(({total}) * 100 AS HUGEINT)"
    q = _half_away(num, den)
    return (
        f"CASE WHEN ({total}) <> 0 AND ({part}) IS NOT NULL THEN "
        f"CAST(CAST({q} AS DECIMAL(36,0)) * {_step(places)} AS DECIMAL(28,{places})) END"
    )
