"""Lists of customers and products for personal messages: reminders when a product runs out,
win-back offers for promoted products, and the mailing that joins them.

``items`` are receipt lines of known customers: ``customer_id``, ``receipt_id``,
``product_id``, ``quantity``, ``amount`` and ``ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY_WIDE
from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.operators.ranking import with_positions


def replenishment_due_dates(items: DataFrame, latest: Column, min_purchases: int = 3) -> DataFrame:
    """When each customer should need each product again that they buy regularly.

    The rhythm is the median number of days between purchase days.  ``latest`` is the date
    from which ``overdue_days`` counts.  A customer's purchase days of a product are gathered
    into one list, which the calendar bounds.
    """
    days = (
        items.where(F.col("quantity") > 0)
        .groupBy("customer_id", "product_id")
        .agg(F.array_sort(F.collect_set(F.to_date("ts"))).alias("days"))
        .withColumn("n", F.size("days"))
        .where(F.col("n") >= min_purchases)
    )
    gaps = F.array_sort(
        F.transform(F.sequence(F.lit(1), F.col("n") - 1), lambda i: F.date_diff(F.get("days", i), F.get("days", i - 1)))
    )
    middle = (F.get("gaps", F.floor((F.col("n") - 2) / 2).cast("int")) + F.get("gaps", F.floor((F.col("n") - 1) / 2).cast("int"))) / 2
    due_on = F.date_add("last_bought_on", F.ceil("gap_days").cast("int"))
    return (
        days.withColumn("gaps", gaps)
        .select(
            "customer_id", "product_id", F.col("n").cast("bigint").alias("n_purchases"),
            F.element_at("days", -1).alias("last_bought_on"), middle.cast("double").alias("gap_days"),
        )
        .withColumn("due_on", due_on)
        .withColumn("overdue_days", F.date_diff(latest, F.col("due_on")).cast("bigint"))
    )


def promoted_products(products: DataFrame, categories: Sequence[str], product_ids: Sequence[int] = ()) -> DataFrame:
    """Ids of the products on offer, named by category or by id."""
    listed = products.where(F.col("category").isin(list(categories))).select("product_id")
    extra = products.sparkSession.createDataFrame([(int(i),) for i in product_ids], "product_id bigint")
    return listed.unionByName(extra).distinct()


def product_winback_list(items: DataFrame, cards: DataFrame, promoted: DataFrame) -> DataFrame:
    """What each of ``cards`` bought of the ``promoted`` products, one row per card that did.

    A product counts if more of it was bought than returned.  Money includes returns; receipts
    and times are those of purchases.
    """
    ours = items.join(bounded_broadcast(promoted), "product_id", "left_semi").join(cards.select("customer_id"), "customer_id", "left_semi")
    bought = F.col("packs") > 0
    per_receipt = ours.groupBy("customer_id", "product_id", "receipt_id").agg(
        F.sum("quantity").alias("packs"),
        F.sum("amount").alias("revenue"),
        F.max(F.when(F.col("quantity") > 0, F.col("ts"))).alias("bought_at"),
    )
    per_product = (
        per_receipt.groupBy("customer_id", "product_id")
        .agg(
            F.sum("packs").alias("packs"),
            F.sum("revenue").alias("revenue"),
            F.max("bought_at").alias("bought_at"),
            F.collect_set(F.when(F.col("bought_at").isNotNull(), F.col("receipt_id"))).alias("receipts"),
        )
        .where(bought)
    )
    # A receipt may hold several promoted products, so distinct receipts are counted again.
    n_receipts = (
        per_product.select("customer_id", F.explode("receipts").alias("receipt_id")).groupBy("customer_id").agg(F.count_distinct("receipt_id").alias("n_receipts"))
    )
    return (
        per_product.groupBy("customer_id")
        .agg(
            F.count("*").alias("n_products"),
            F.sum("revenue").cast(MONEY_WIDE).alias("revenue"),
            F.max("bought_at").alias("last_bought_at"),
            F.max_by("product_id", F.struct("revenue", -F.col("product_id"))).alias("top_product_id"),
        )
        .join(n_receipts, "customer_id")
        .select("customer_id", "n_products", "n_receipts", "revenue", "last_bought_at", "top_product_id")
    )


def personal_mailing(assigned: DataFrame, winback: DataFrame, due: DataFrame, offers: DataFrame) -> DataFrame:
    """One ranked mailing of scored cards with their campaign and a product to offer.

    Cards of the win-back campaign are offered what they bought most of among the promoted
    products, and get no mail if they bought none.  Cards of the basket campaign are reminded
    of their most overdue product, or else offered what goes with their baskets.  The best
    cards come first: by campaign priority, recency, spend and card.  Ranks run over the whole
    list without a gap and come from a distributed sort, not from one task.
    """
    overdue = due.where(F.col("overdue_days") >= 0).groupBy("customer_id").agg(
        F.max_by("product_id", F.struct("overdue_days", -F.col("product_id"))).alias("due_product")
    )
    chosen = (
        assigned.where(F.col("priority").isNotNull())
        .join(winback.select("customer_id", "top_product_id"), "customer_id", "left")
        .join(overdue, "customer_id", "left")
        .join(offers.where(F.col("rank") == 1).select("customer_id", F.col("product_id").alias("basket_product")), "customer_id", "left")
        .where((F.col("campaign") != "product_winback") | F.col("top_product_id").isNotNull())
    )
    product = F.when(F.col("campaign") == "product_winback", F.col("top_product_id")).when(
        F.col("campaign") == "basket_retention", F.coalesce("due_product", "basket_product")
    )
    mailing = chosen.select("customer_id", "campaign", "priority", "segment", product.alias("offer_product_id"), "recency", "monetary")
    ranked, _ = with_positions(mailing, [F.asc("priority"), F.asc("recency"), F.desc("monetary"), F.asc("customer_id")])
    return ranked.select("customer_id", (F.col("_before") + 1).alias("rank"), "campaign", "priority", "segment", "offer_product_id")
