"""Properties the reports must keep whatever the data layout: bands add up, results do
not depend on partitioning, time zone or row order, and the plans stay on the JVM."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rfmlens.operators import bands, distributions, scoring, stats
from rfmlens.operators.cohorts import one_time_buyers
from rfmlens.operators.profile import customer_profile
from rfmlens.plans import reports
from rfmlens.sources.receipts import ReceiptSchemaError, load_receipts, read_receipts
from rfmlens.sources.tables import read_table
from tests.sqlcheck import _key, _norm


def _rows(df):
    return sorted([tuple(_norm(x) for x in r) for r in df.collect()], key=_key)


@pytest.fixture(scope="module")
def profile(spark, odd_tables):
    return customer_profile(load_receipts(read_table(spark, odd_tables, "cheques"))).cache()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=st.lists(st.integers(min_value=-50, max_value=3000), min_size=1, max_size=5, unique=True))
def test_recency_bands_add_up_to_customers_with_a_value(profile, edges):
    edges = sorted(edges)
    out = bands.band_summary(profile, "recency", edges).collect()
    assert len(out) == len(edges) + 1
    assert sum(r.n_customers for r in out) == profile.where(F.col("recency").isNotNull()).count()


def test_results_do_not_depend_on_partitioning(spark, odd_tables):
    cheques = read_table(spark, odd_tables, "cheques")
    results = []
    for parts in (1, 7):
        prof = customer_profile(load_receipts(cheques.repartition(parts)))
        results.append(
            [
                _rows(stats.metric_summary(prof)),
                _rows(stats.trimmed_summary(prof)),
                _rows(stats.metric_quantiles(prof)),
                _rows(stats.metric_dispersion(prof)),
                _rows(scoring.score_customers(prof)),
            ]
        )
    assert results[0] == results[1]


def test_results_do_not_depend_on_session_time_zone(spark, odd_tables):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got.append(_rows(reports.customer_profile(spark, odd_tables)))
        assert got[0] == got[1] == got[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_trimmed_range_lies_inside_the_whole_range(profile):
    rows = {(r.population, r.metric): r for r in stats.trimmed_summary(profile).collect()}
    for m in stats.METRICS:
        whole, trimmed = rows[("all", m)], rows[("trimmed", m)]
        assert trimmed.n_customers <= whole.n_customers
        if trimmed.min is not None:
            assert whole.min <= trimmed.min <= trimmed.max <= whole.max


def test_chart_data_agrees_with_the_summary(profile):
    summary = {r.metric: r for r in stats.metric_summary(profile).collect()}
    for r in distributions.metric_histogram(profile).collect():
        assert r.median == summary[r.metric].median
        assert float(r.mean) == float(summary[r.metric].mean)
    for r in distributions.metric_boxplot(profile).collect():
        assert r.median == summary[r.metric].median


def test_one_time_buyers_are_ordered_by_spend(profile):
    rows = one_time_buyers(profile).collect()
    spend = [r.monetary for r in rows if r.monetary is not None]
    assert spend == sorted(spend, reverse=True)


def test_scored_customers_are_ordered_by_segment_then_card(profile):
    rows = scoring.score_customers(profile).collect()
    keys = [((r.segment is None, r.segment or ""), (r.customer_id is None, r.customer_id or "")) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "job",
    [reports.customer_profile, reports.metric_summary, reports.trimmed_summary, reports.score_customers,
     reports.segment_matrix, reports.metric_boxplot, reports.approx_customer_count],
)
def test_plans_have_no_python_or_cartesian_steps(spark, small_tables, job):
    plan = job(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert step not in plan


def test_load_checks_required_columns(spark):
    # Made-up receipts without an amount column.
    df = spark.createDataFrame([("R1", "c1")], "receipt_id string, card string")
    with pytest.raises(ReceiptSchemaError):
        load_receipts(df)


def test_csv_receipts_load_into_the_analysis_schema(spark, small_tables):
    cheques = read_table(spark, small_tables, "cheques")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "cheques")
    text = {"header": "true", "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    cheques.write.options(**text).csv(folder)
    loaded = read_receipts(spark, folder, "csv", **text)
    assert _rows(customer_profile(loaded)) == _rows(customer_profile(load_receipts(cheques)))
