"""What customers are worth and why that changes: loyalty points left, drivers of revenue,
outcomes of first baskets, wholesale buyers, and a test of two mailing orders on past data.

``receipts`` are those of known customers: ``customer_id``, ``receipt_id``, ``ts`` and
``amount``; ``items`` are their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY_WIDE, exact_share_pct
from rfmlens.functions.time import whole_days
from rfmlens.operators.ranking import checkpointed, ntile_of, quantiles_from_counts, value_counts, with_positions


def _sum(condition: Column, value: str = "amount") -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast(MONEY_WIDE)


def revenue_change_drivers(receipts: DataFrame, earlier_segments: DataFrame, middle: str, days: int) -> DataFrame:
    """Why revenue changed from the ``days`` before ``middle`` to those from it on, by segment.

    ``earlier_segments`` has the segment of each customer from before both periods; others are
    ``new``.  Customers in one period only were lost or gained.  For the rest, the change is
    split exactly between the number of receipts and their mean value.
    """
    at = F.lit(middle).cast("timestamp_ntz")
    length = F.make_dt_interval(F.lit(days))
    before, after = (F.col("ts") >= at - length) & (F.col("ts") < at), (F.col("ts") >= at) & (F.col("ts") < at + length)
    cards = receipts.where(before | after).groupBy("customer_id").agg(
        _sum(before).alias("x"), _sum(after).alias("y"), F.count_if(before).alias("n"), F.count_if(after).alias("m")
    )
    x, y, n, m = (F.col(c).cast("double") for c in "xynm")
    stayed = (F.col("n") > 0) & (F.col("m") > 0)
    zero = F.lit(0.0)
    return (
        cards.join(earlier_segments, "customer_id", "left")
        .groupBy(F.coalesce("segment", F.lit("new")).alias("segment"))
        .agg(
            F.sum("x").cast(MONEY_WIDE).alias("revenue_before"),
            F.sum("y").cast(MONEY_WIDE).alias("revenue_after"),
            (-_sum(F.col("m") == 0, "x")).cast(MONEY_WIDE).alias("lost"),
            _sum(F.col("n") == 0, "y").alias("gained"),
            F.sum(F.when(stayed, (m - n) * (x / n + y / m) / 2).otherwise(zero)).alias("visits"),
            F.sum(F.when(stayed, (y / m - x / n) * (n + m) / 2).otherwise(zero)).alias("receipt_value"),
        )
        .orderBy("segment")
    )


def first_basket_outcome(receipts: DataFrame, items: DataFrame, days: int = 90) -> DataFrame:
    """For each product in customers' first receipts, how many of them came back within ``days``
    and what they spent then.  Customers too new to have had that time are left out."""
    anchor = receipts.agg(F.max("ts")).scalar()
    first = receipts.groupBy("customer_id").agg(F.min(F.struct("ts", "receipt_id")).alias("first"))
    old_enough = first.withColumn("latest", anchor).where(F.col("first.ts") + F.make_dt_interval(F.lit(days)) <= F.col("latest"))
    later = (F.col("receipt_id") != F.col("first.receipt_id")) & (F.col("ts") <= F.col("first.ts") + F.make_dt_interval(F.lit(days)))
    outcome = (
        receipts.join(old_enough.drop("latest"), "customer_id")
        .groupBy("customer_id", F.col("first.receipt_id").alias("receipt_id"))
        .agg(F.max(later.cast("int")).alias("returned"), _sum(later).alias("revenue"))
    )
    # Only lines of first receipts are told apart by product, not those of all receipts.
    products = items.where(F.col("quantity") > 0).select("receipt_id", "product_id")
    return (
        products.join(outcome, "receipt_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count("*").alias("n_customers"), F.sum("returned").alias("n_returned"), F.sum("revenue").cast(MONEY_WIDE).alias("later_revenue"))
        .select("product_id", "n_customers", "n_returned", exact_share_pct(F.col("n_returned"), F.col("n_customers")).alias("return_pct"), "later_revenue")
    )


def wholesale_candidates(items: DataFrame, cards: DataFrame, factor: int = 5) -> DataFrame:
    """Which of ``cards`` buy at least ``factor`` times as many packs of a product as its
    typical buyer does, the median over all buyers."""
    bought = checkpointed(
        items.groupBy("customer_id", "product_id")
        .agg(
            F.sum("quantity").cast("decimal(28,3)").alias("packs"),
            F.count_distinct(F.when(F.col("quantity") > 0, F.col("receipt_id"))).alias("n_receipts"),
            F.sum("amount").cast(MONEY_WIDE).alias("revenue"),
        )
        .where(F.col("packs") > 0)
    )
    # In thousandths of a pack, medians are exact.
    counts = value_counts(bought.select("product_id", (F.col("packs") * 1000).cast("bigint").alias("value")), ["product_id"])
    typical = quantiles_from_counts(counts, ["product_id"], [0.5]).select("product_id", F.col("value").alias("thousandths"))
    return (
        bought.join(cards.select("customer_id"), "customer_id", "left_semi")
        .join(typical, "product_id")
        .where((F.col("packs") * 1000).cast("double") >= factor * F.col("thousandths"))
        .select("customer_id", "product_id", "packs", (F.col("thousandths") / 1000).alias("typical_packs"), "n_receipts", "revenue")
    )


def bonus_points_balance(receipts: DataFrame, old_days: int = 180) -> DataFrame:
    """Loyalty points that each card has left, when the oldest of them were earned, and how many
    are older than ``old_days``.  Spending uses up the oldest points first.

    ``receipts`` also have ``bonus_earned`` and ``bonus_spent``.  Points are first added up
    within each day and then over a card's days, so no task sorts all receipts of one card.
    """
    anchor = receipts.agg(F.max("ts")).scalar()
    earned, spent = (F.coalesce(c, F.lit(0)).cast(MONEY_WIDE) for c in ("bonus_earned", "bonus_spent"))
    rows = receipts.select("customer_id", "receipt_id", "ts", F.to_date("ts").alias("day"), earned.alias("earned"), spent.alias("spent"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("ts", "receipt_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("in_day", F.sum("earned").over(in_day))
    of_card = Window.partitionBy("customer_id")
    earlier = of_card.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("customer_id", "day").agg(F.sum("earned").alias("earned"), F.sum("spent").alias("spent"), F.max("in_day").alias("most"))
    first_day = (
        days.withColumn("missing", F.sum("spent").over(of_card) - F.coalesce(F.sum("earned").over(earlier), F.lit(0)))
        .where(F.col("most") > F.col("missing"))
        .groupBy("customer_id")
        .agg(F.min(F.struct("day", "missing")).alias("first"))
        .select("customer_id", "first.day", "first.missing")
    )
    oldest = rows.join(first_day, ["customer_id", "day"]).where(F.col("in_day") > F.col("missing")).groupBy("customer_id").agg(F.min("ts").alias("oldest"))
    old = whole_days(F.col("latest"), F.col("ts"), non_negative=True) >= old_days
    cards = rows.withColumn("latest", anchor).groupBy("customer_id").agg(
        F.sum("earned").cast(MONEY_WIDE).alias("earned"), F.sum("spent").cast(MONEY_WIDE).alias("spent"), _sum(old, "earned").alias("earned_long_ago")
    )
    balance = (F.col("earned") - F.col("spent")).cast(MONEY_WIDE)
    left = balance > 0
    aged = F.least(balance, F.greatest(F.col("earned_long_ago") - F.col("spent"), F.lit(0)))
    return cards.join(oldest, "customer_id", "left").select(
        "customer_id", "earned", "spent", balance.alias("balance"), F.when(left, F.col("oldest")).alias("oldest_unspent_at"),
        F.when(left, aged).otherwise(F.lit(0)).cast(MONEY_WIDE).alias("old_points"),
    )


def mailing_order_backtest(cards: DataFrame) -> DataFrame:
    """Returning customers and revenue in each tenth of two mailing orders.

    ``cards`` have ``priority``, ``recency``, ``monetary`` and ``return_probability`` as known
    at a past date, and ``returned`` and ``revenue`` from what happened then.  ``playbook``
    orders by priority, ``likelihood`` by the model's chance of a return.
    """
    cards = checkpointed(cards)
    n = F.lit(cards.count())
    orders = {
        "playbook": [F.asc_nulls_last("priority"), F.asc("recency"), F.desc("monetary"), F.asc("customer_id")],
        "likelihood": [F.desc(F.round("return_probability", 6)), F.asc("customer_id")],
    }
    ranked = []
    for name, order in orders.items():
        rows, _ = with_positions(cards, order)
        ranked.append(rows.select(F.lit(name).alias("ranking"), ntile_of(F.col("_before") + 1, n, 10).alias("tenth"), "returned", "revenue"))
    return (
        ranked[0].unionByName(ranked[1]).groupBy("ranking", "tenth")
        .agg(F.count("*").alias("n_customers"), F.sum("returned").cast("bigint").alias("n_returned"), F.sum("revenue").cast(MONEY_WIDE).alias("revenue"))
        .orderBy("ranking", "tenth")
    )
