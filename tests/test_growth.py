"""Steps whose cost must not grow faster than their input."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmlens.functions.text import normalise_card
from rfmlens.operators import customer_worth, product_pairs, snapshots, store
from rfmlens.plans.offers import Shop
from rfmlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_more_snapshots_do_not_widen_the_rows_of_a_card(spark):
    receipts = spark.createDataFrame([], "customer_id string, receipt_id string, ts timestamp_ntz, amount decimal(18,2)")
    few, many = (snapshots.profile_snapshots(receipts, snapshots.month_starts("2024-01-01", last), True) for last in ("2024-02-01", "2024-12-01"))
    widths = [max(len(line) for line in df._jdf.queryExecution().analyzed().toString().splitlines() if "Aggregate [customer_id" in line) for df in (few, many)]
    assert widths[0] > 0 and widths[1] - widths[0] < 20


def test_snapshots_keep_only_the_first_bucket_per_receipt(spark):
    receipts = spark.createDataFrame([], "customer_id string, receipt_id string, ts timestamp_ntz, amount decimal(18,2)")
    plan = _plan(snapshots.profile_snapshots(receipts.repartition(2), snapshots.month_starts("2024-01-01", "2024-12-01"), True))
    per_receipt = [line for line in plan.splitlines() if "Aggregate [customer_id" in line and "receipt_id" in line.split("]")[0]]
    assert len(per_receipt) == 1 and "sum(" not in per_receipt[0] and "max(" not in per_receipt[0]


def test_store_versions_hold_each_value_once(spark):
    rows = [("r", dt.datetime(2025, 1, 1), "s", "c", 1, 1, 5, a, dt.datetime(2025, 1, d), src) for a, d, src in ((1, 1, "cheques"), (2, 1, "cheques"), (9, 3, "export"))]
    schema = "receipt_id string, ts timestamp_ntz, shop string, card string, bonus_earned int, bonus_spent int, gross_amount int, amount int, loaded_at timestamp_ntz, source string"
    found = store.latest_versions(spark.createDataFrame(rows, schema))
    assert [(r.amount, r.source) for r in found.collect()] == [(2, "cheques")]
    assert "max_by" not in _plan(found)


def test_offers_are_chosen_where_the_card_is(spark):
    pairs = spark.createDataFrame(
        [(1, 2, 8, 10, 8), (1, 3, 5, 10, 5), (1, 4, 4, 10, 9), (2, 4, 6, 8, 9)], "product_a bigint, product_b bigint, n_receipts bigint, n_a bigint, n_b bigint"
    )
    items = spark.createDataFrame([("a", "R1", 1, 1), ("a", "R2", 2, 1)], "customer_id string, receipt_id string, product_id bigint, quantity int")
    offers = product_pairs.basket_offers(items, items.select("customer_id").distinct(), pairs, k=2)
    assert sorted(tuple(r) for r in offers.collect()) == [("a", 1, 4, 0.75, 2), ("a", 2, 3, 0.5, 1)]
    plan = offers._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "product_id" in line]
    assert not moved


def test_only_lines_of_first_receipts_are_made_distinct(spark):
    at = dt.datetime(2025, 1, 1)
    receipts = spark.createDataFrame(
        [("a", "R1", at, 5), ("a", "R2", at + dt.timedelta(9), 7), ("b", "R3", at + dt.timedelta(200), 1)], "customer_id string, receipt_id string, ts timestamp_ntz, amount int"
    )
    items = spark.createDataFrame([("R1", 1, 1), ("R1", 1, 2), ("R2", 2, 1), ("R3", 1, 1)], "receipt_id string, product_id bigint, quantity int")
    found = customer_worth.first_basket_outcome(receipts, items)
    assert [tuple(r)[:3] for r in found.collect()] == [(1, 1, 1)]
    assert "Aggregate [receipt_id" not in "\n".join(line for line in _plan(found).splitlines() if "customer_id" not in line)


@pytest.mark.parametrize("text,card", [(" \t77A\r\n", "77a"), ("7 7", "7 7"), (" \x0b\f", None), (None, None)])
def test_cards_are_trimmed_without_patterns(spark, text, card):
    found = spark.createDataFrame([(text,)], "card string").select(normalise_card("card").alias("card"))
    assert found.first().card == card
    assert "regexp" not in found._jdf.queryExecution().analyzed().toString()


def test_lines_meet_their_receipts_once(spark, small_tables):
    at, late = dt.datetime(2025, 1, 1), dt.datetime(2031, 1, 1)
    heads = [("R1", at, " A1 ", 5), ("R2", at, None, 5), ("R3", at, "9000000000000", 5), ("R4", late, "b", 5), ("R5", at, "b", None), ("R6", None, "b", 5), ("R7", at, "b", 5)]
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    rows = {
        "cheques": spark.createDataFrame(heads, "receipt_id string, ts timestamp_ntz, card string, amount int").withColumn("loaded_at", F.lit(at)),
        "cheque_lines": spark.createDataFrame([(r, 1, 7, 1) for r, *_ in heads], "receipt_id string, line_no int, product_id int, quantity int"),
        "cheque_export": spark.createDataFrame([], "receipt_id string"),
        "products": spark.createDataFrame([(7,)], "product_id int"),
    }
    for name, table in rows.items():
        fields = read_table(spark, small_tables, name).schema
        table.select(*[(F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]).write.parquet(f"{folder}/{name}.parquet")
    items = Shop(spark, folder).items()
    assert sorted((r.customer_id, r.receipt_id) for r in items.collect()) == [("a1", "R1"), ("b", "R7")]
    assert "Join" not in _plan(items)
