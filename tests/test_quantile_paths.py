"""The window path and the distributed-sort path of exact quantiles give the same values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rfmlens.operators import ranking
from rfmlens.operators.stats import metrics_long
from rfmlens.plans.inputs import profile as load_profile


def _quantiles(counts, probs):
    return sorted(
        (r["g"], r["p"], r["value"]) for r in ranking.quantiles_from_counts(counts, ["g"], probs).collect()
    )


@pytest.mark.parametrize("limit", [0, 10**9])
def test_paths_agree_on_small_groups(spark, monkeypatch, limit):
    # Made-up value counts: a single value, ties, repeats and a long group.
    rows = [("a", 5.0, 1), ("b", 1.0, 3), ("b", 2.0, 1), ("b", 9.5, 2), ("c", 7.0, 4)]
    rows += [("d", float(v), 1 + v % 3) for v in range(40)]
    counts = spark.createDataFrame(rows, "g string, value double, _cnt long")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    monkeypatch.setattr(ranking, "WINDOW_GROUP_LIMIT", limit)
    got = _quantiles(counts, probs)

    def brute(values, p):
        values = sorted(values)
        k = p * (len(values) - 1)
        lo, hi = values[int(k // 1)], values[-int(-k // 1)]
        return lo + (hi - lo) * (k - k // 1)

    expanded: dict[str, list[float]] = {}
    for g, v, c in rows:
        expanded.setdefault(g, []).extend([v] * c)
    want = sorted((g, p, brute(vs, p)) for g, vs in expanded.items() for p in probs)
    assert [(g, p) for g, p, _ in got] == [(g, p) for g, p, _ in want]
    for (_, _, a), (_, _, b) in zip(got, want):
        assert a == pytest.approx(b, rel=0, abs=1e-9)


def test_paths_agree_on_the_odd_profile(spark, monkeypatch, odd_tables):
    counts = ranking.value_counts(metrics_long(load_profile(spark, odd_tables)), ["metric"])
    probs = [0.1, 0.5, 0.9]
    by_window = sorted(tuple(r) for r in ranking.quantiles_from_counts(counts, ["metric"], probs).collect())
    monkeypatch.setattr(ranking, "WINDOW_GROUP_LIMIT", 0)
    by_sort = sorted(tuple(r) for r in ranking.quantiles_from_counts(counts, ["metric"], probs).collect())
    assert by_window == by_sort
    assert len(by_window) == 9
    assert counts.where(F.col("value").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tile_paths_agree(spark, monkeypatch, data_root, folder):
    from rfmlens.operators.stats import profile_tiles

    profile = load_profile(spark, f"{data_root}/{folder}")
    by_window = sorted(profile_tiles(profile).collect(), key=lambda r: (r.customer_id is None, r.customer_id))
    monkeypatch.setattr(ranking, "WINDOW_GROUP_LIMIT", 0)
    by_sort = sorted(profile_tiles(profile).collect(), key=lambda r: (r.customer_id is None, r.customer_id))
    assert by_window == by_sort
    assert len(by_window) == profile.count()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_previous_purchase_paths_agree(spark, monkeypatch, data_root, folder):
    from rfmlens.operators.baskets import purchase_cadence
    from rfmlens.plans import inputs

    tables = f"{data_root}/{folder}"
    receipts, scored = inputs.receipts(spark, tables), inputs.scored(spark, tables)
    by_window = sorted(map(tuple, purchase_cadence(receipts, scored).collect()), key=str)
    monkeypatch.setattr(ranking, "WINDOW_GROUP_LIMIT", 0)
    by_sort = sorted(map(tuple, purchase_cadence(receipts, scored).collect()), key=str)
    assert by_window == by_sort
    assert len(by_window) > 0
