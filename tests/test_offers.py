"""Offers, trends and the return model: the same rows as reference SQL, and small made-up
tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import hmac
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmlens.operators import customer_offers, customer_trends, customer_worth, likelihood, offers_sql, product_pairs, pseudonyms, shared_cards
from rfmlens.operators.profile import customer_profile
from rfmlens.plans import baskets, offers
from tests.sqlcheck import assert_same_rows


def _drivers_to_four_places(spark, tables_dir):
    """Sums of doubles differ in their last digits with the order of rows."""
    found = offers.revenue_change_drivers(spark, tables_dir)
    return found.withColumn("visits", F.round("visits", 4)).withColumn("receipt_value", F.round("receipt_value", 4))


CASES = [
    (offers.segment_receipt_value, offers_sql.SEGMENT_RECEIPT_VALUE_SQL),
    (offers.first_purchase_retention, offers_sql.FIRST_PURCHASE_RETENTION_SQL),
    (offers.basket_product_pairs, offers_sql.BASKET_PRODUCT_PAIRS_SQL),
    (offers.category_season_index, offers_sql.CATEGORY_SEASON_INDEX_SQL),
    (offers.basket_offer_list, offers_sql.BASKET_OFFER_LIST_SQL),
    (offers.replenishment_due_dates, offers_sql.REPLENISHMENT_DUE_DATES_SQL),
    (offers.product_winback_list, offers_sql.PRODUCT_WINBACK_LIST_SQL),
    (offers.personal_mailing_run, offers_sql.PERSONAL_MAILING_RUN_SQL),
    (offers.first_basket_outcome, offers_sql.FIRST_BASKET_OUTCOME_SQL),
    (offers.wholesale_candidates, offers_sql.WHOLESALE_CANDIDATES_SQL),
    (offers.bonus_points_balance, offers_sql.BONUS_POINTS_BALANCE_SQL),
    (offers.shared_cards, shared_cards.SHARED_CARDS_SQL),
    (_drivers_to_four_places, offers_sql.REVENUE_CHANGE_DRIVERS_SQL),
]


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_as_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), folder, sql)


ITEMS = "customer_id string, receipt_id string, product_id bigint, quantity int, amount int, ts timestamp_ntz"


def _items(spark, rows):
    """Made-up receipt lines: customer, receipt, product, packs, day in 2025."""
    start = dt.datetime(2025, 1, 1, 12)
    return spark.createDataFrame([(c, r, p, q, 10 * q, start + dt.timedelta(d)) for c, r, p, q, d in rows], ITEMS)


def test_pairs_count_baskets_once_and_know_what_chance_gives(spark):
    rows = [("a", "R1", 1, 1, 0), ("a", "R1", 1, 2, 0), ("a", "R1", 2, 1, 0), ("b", "R2", 2, 1, 0), ("b", "R2", 1, 3, 0),
            (None, "R3", 1, 1, 0), ("b", "R4", 3, 1, 0), ("b", "R4", 2, -1, 0), ("b", "R4", 1, 1, 0)]
    found = product_pairs.basket_product_pairs(_items(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, 4, 2, 2 * 4 / (4 * 2))]
    assert product_pairs.basket_product_pairs(_items(spark, rows[:0]), 1).count() == 0


def test_offers_leave_out_what_the_card_has(spark):
    pairs = spark.createDataFrame(
        [(1, 2, 8, 10, 8, 1.0), (1, 3, 5, 10, 5, 1.0), (2, 3, 4, 8, 5, 1.0), (1, 4, 5, 10, 9, 1.0)],
        "product_a bigint, product_b bigint, n_receipts bigint, n_a bigint, n_b bigint, lift double",
    )
    items = _items(spark, [("a", "R1", 1, 1, 0), ("a", "R2", 2, 1, 1), ("b", "R3", 3, 1, 0), ("c", "R4", 1, 1, 0)])
    found = product_pairs.basket_offers(items, spark.createDataFrame([("a",), ("b",)], "customer_id string"), pairs, k=1)
    # Products 3 and 4 go equally often with product 1; product 2 leads to 3 no more often.
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1, 3, 0.5, 1), ("b", 1, 1, 1.0, 3)]


def test_due_dates_follow_the_median_gap(spark):
    rows = [("a", "R1", 1, 1, 0), ("a", "R2", 1, 1, 0), ("a", "R3", 1, 2, 10), ("a", "R4", 1, 1, 15), ("b", "R5", 1, 1, 0), ("b", "R6", 1, 1, 9)]
    (row,) = customer_offers.replenishment_due_dates(_items(spark, rows), F.lit(dt.date(2025, 2, 1))).collect()
    assert (row.customer_id, row.n_purchases, row.gap_days) == ("a", 3, 7.5)
    assert (row.last_bought_on, row.due_on, row.overdue_days) == (dt.date(2025, 1, 16), dt.date(2025, 1, 24), 8)


def test_returned_products_bring_nobody_back(spark):
    rows = [("a", "R1", 1, 2, 0), ("a", "R1", 2, 1, 0), ("a", "R2", 1, -1, 5), ("b", "R3", 1, 1, 0), ("b", "R4", 1, -1, 1), ("c", "R5", 9, 1, 0)]
    cards = spark.createDataFrame([("a",), ("b",), ("c",)], "customer_id string")
    promoted = spark.createDataFrame([(1,), (2,)], "product_id bigint")
    (row,) = customer_offers.product_winback_list(_items(spark, rows), cards, promoted).collect()
    assert tuple(row) == ("a", 2, 1, Decimal("20.00"), dt.datetime(2025, 1, 1, 12), 1)


def test_retention_has_a_row_for_months_without_returns(spark):
    rows = [("a", "R1", dt.datetime(2025, 1, 31, 23), 5), ("a", "R2", dt.datetime(2025, 3, 1), 7), ("b", "R3", dt.datetime(2025, 1, 2), 1)]
    receipts = spark.createDataFrame(rows, "customer_id string, receipt_id string, ts timestamp_ntz, amount int")
    found = [(r.month_no, r.n_active, r.retention_pct, r.revenue) for r in customer_trends.first_purchase_retention(receipts).collect()]
    assert found == [(0, 2, 100, 6), (1, 0, 0, 0), (2, 1, 50, 7)]


def test_season_weighs_months_by_the_days_they_cover(spark):
    items = _items(spark, [("a", "R1", 1, 1, 29), ("a", "R2", 1, 3, 31), ("a", "R3", 2, 1, 30)])
    products = spark.createDataFrame([(1, "teas")], "product_id bigint, category string")
    found = [(r.category, r.month.month, r.revenue, r.n_days, r.index_pct) for r in customer_trends.category_season_index(items, products).collect()]
    # The items span 30 January to 1 February.
    assert found == [("teas", 1, 10, 2, 37.5), ("teas", 2, 30, 1, 225.0), ("unknown", 1, 10, 2, 150.0), ("unknown", 2, 0, 1, 0.0)]


CUSTOMERS = "recency int, frequency int, monetary int, returned int"


def test_return_model_is_at_the_least_loss_however_rows_are_spread(spark):
    chance = np.random.default_rng(4)
    rows = [(int(chance.integers(0, 300)), int(chance.integers(1, 20)), int(chance.integers(-50, 9000))) for _ in range(400)]
    rows = [(*r, int(chance.random() < 1 / (1 + math.exp(r[0] / 60 - r[1] / 5)))) for r in rows]
    customers = spark.createDataFrame(rows, CUSTOMERS)
    model = likelihood.fit_return_model(customers.repartition(1))
    inputs = np.log1p(np.maximum(np.array(rows)[:, :3].astype(float), 0))
    inputs = (inputs - inputs.mean(0)) / inputs.std(0)
    missing = 1 / (1 + np.exp(-model.intercept - inputs @ np.array(model.weights))) - np.array(rows)[:, 3]
    slope = [missing.mean(), *(inputs.T @ missing / len(rows) + 0.01 * np.array(model.weights))]
    assert np.abs(slope).max() < 1e-9
    spread = likelihood.fit_return_model(customers.repartition(7))
    assert np.allclose(spread.weights, model.weights, atol=1e-10) and abs(spread.intercept - model.intercept) < 1e-10


def test_return_model_without_choice(spark):
    def probability(rows):
        customers = spark.createDataFrame(rows, CUSTOMERS)
        profile = spark.createDataFrame([("a", 1, 1, 1)], "customer_id string, recency int, frequency int, monetary int")
        return likelihood.return_likelihood(profile, likelihood.fit_return_model(customers)).first().return_probability

    assert probability([]) is None
    assert probability([(1, 1, 1, 1), (2, 1, 1, 1)]) == 1.0
    assert probability([(1, 1, 1, 0)]) == 0.0
    assert probability([(1, 1, 1, 0), (1, 1, 1, 1)]) == 0.5


def test_return_likelihood_covers_every_known_customer(spark, small_tables):
    found = offers.return_likelihood(spark, small_tables)
    sums = found.agg(F.count("*"), F.count_distinct("customer_id"), F.min("return_probability"), F.max("return_probability")).first()
    assert sums[0] == sums[1] > 0 and 0 < sums[2] < sums[3] < 1


def test_drivers_add_up_to_the_change(spark, small_tables):
    for row in offers.revenue_change_drivers(spark, small_tables).collect():
        parts = float(row.lost + row.gained) + row.visits + row.receipt_value
        assert abs(parts - float(row.revenue_after - row.revenue_before)) < 1e-6


def test_oldest_points_are_spent_first(spark):
    rows = [("a", "R1", 1, 10, 0), ("a", "R2", 1, 5, 12), ("a", "R3", 200, 4, 0), ("b", "R4", 3, 1, 2), ("c", "R5", 300, None, None)]
    receipts = spark.createDataFrame(
        [(c, r, dt.datetime(2024, 1, 1) + dt.timedelta(d), e, s) for c, r, d, e, s in rows],
        "customer_id string, receipt_id string, ts timestamp_ntz, bonus_earned int, bonus_spent int",
    )
    found = {r.customer_id: tuple(r)[3:] for r in customer_worth.bonus_points_balance(receipts).collect()}
    # Card a spent 12 of the 15 points of its first day; 3 of them and 4 later ones are left.
    assert found == {"a": (7, dt.datetime(2024, 1, 2), 3), "b": (-1, None, 0), "c": (0, None, 0)}


def test_both_mailing_orders_cover_all_cards_in_even_tenths(spark, small_tables):
    found = offers.mailing_order_backtest(spark, small_tables).collect()
    totals = {}
    for name in ("playbook", "likelihood"):
        tenths = [r for r in found if r.ranking == name]
        sizes = [r.n_customers for r in tenths]
        assert len(tenths) == 10 and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
        totals[name] = [sum(c) for c in zip(*[tuple(r)[2:] for r in tenths], strict=True)]
    assert totals["playbook"] == totals["likelihood"]


def test_only_other_pharmacies_close_in_time_clash(spark):
    def at(minute, second=0):
        return dt.datetime(2025, 1, 1, 12, minute, second)

    rows = [("a", "s1", at(9)), ("a", "s1", at(9)), ("a", "s2", at(19)), ("b", "s1", at(9)), ("b", "s2", at(19, 1)), ("c", "s1", at(1)), ("c", "S1 ", at(2)),
            ("d", "s1", at(18)), ("d", "s2", at(5)), ("d", "s1", at(19)), ("d", "s1", at(20)), ("d", "s3", at(29))]
    receipts = spark.createDataFrame([(*r, 1) for r in rows], "customer_id string, shop string, ts timestamp_ntz, amount int")
    found = {r.customer_id: tuple(r)[1:4] for r in shared_cards.shared_cards(receipts).collect()}
    assert found == {"a": (3, 2, 3), "d": (5, 3, 3)}


def test_research_data_hide_numbers_and_keep_the_profile(spark, small_tables):
    made_up_secret = "made up for this test"
    value = spark.createDataFrame([("card:7",)], "v string").select(pseudonyms.keyed_digest(F.col("v"), made_up_secret)).first()[0]
    assert value == hmac.new(made_up_secret.encode(), b"card:7", "sha256").hexdigest()
    found = offers.research_dataset_export(spark, small_tables, made_up_secret)
    again = offers.research_dataset_export(spark, small_tables, made_up_secret)
    assert found.exceptAll(again).count() == again.exceptAll(found).count() == 0
    metrics = ["recency", "frequency", "monetary", "span_days"]
    expected = baskets.customer_profile_clean(spark, small_tables).select(metrics)
    assert customer_profile(found).select(metrics).exceptAll(expected).count() == 0 and found.count() == found.select("receipt_id").distinct().count()
