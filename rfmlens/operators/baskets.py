"""What segments buy: line items per card, top products, category mix, purchase
cadence and pharmacy mix.

A receipt belongs to one card, so distinct-receipt counts add up across cards.  Every
report therefore first aggregates to one row per card and product (or category, shop,
gap length) and only then joins the per-card segment.  A shared card with a large share
of all lines is reduced to a few thousand rows before that join, so no task holds it.
Segments are joined on the card with NULL matching the NULL-card profile row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY_WIDE, exact_share_pct
from rfmlens.functions.text import normalise_shop
from rfmlens.functions.time import whole_days
from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.operators.ranking import previous_in_group, quantiles_from_counts
from rfmlens.operators.topk import top_k_per_group

ITEM_COLUMNS = ("customer_id", "receipt_id", "line_no", "product_id", "quantity", "amount", "ts")


def receipt_items(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct receipt lines with a product, attached to their store receipt's card and
    time; lines of unknown receipts are left out."""
    heads = store.select("receipt_id", F.col("card").alias("customer_id"), "ts")
    # Dealt by receipt first, lines are made distinct where they then meet their receipt.
    distinct_lines = lines.where(F.col("product_id").isNotNull()).repartition("receipt_id").distinct()
    return distinct_lines.join(heads, "receipt_id").select(*ITEM_COLUMNS)


def _segments(scored: DataFrame) -> DataFrame:
    return scored.select(F.col("customer_id").alias("_cid"), "segment")


def _join_segment(per_card: DataFrame, scored: DataFrame) -> DataFrame:
    seg = _segments(scored)
    return per_card.join(seg, per_card["customer_id"].eqNullSafe(seg["_cid"])).drop("_cid")


def segment_top_products(
    items: DataFrame, scored: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Each segment's ``k`` products with the highest line revenue (ties by product id)."""
    per_card = items.groupBy("customer_id", "product_id").agg(
        F.count_distinct("receipt_id").alias("n_receipts"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("revenue"),
    )
    per_segment = (
        _join_segment(per_card, scored)
        .groupBy("segment", "product_id")
        .agg(
            F.sum("n_receipts").cast("bigint").alias("n_receipts"),
            F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
            F.sum("revenue").cast(MONEY_WIDE).alias("revenue"),
        )
    )
    order = [F.desc_nulls_last("revenue"), F.asc("product_id")]
    top = top_k_per_group(per_segment, ["segment"], order, k, salt_key=["product_id"])
    catalogue = bounded_broadcast(products.select("product_id", "name", "category"))
    return (
        top.join(catalogue, "product_id", "left")
        .select(
            "segment", F.col("rank").cast("int"), "product_id", "name", "category",
            "n_receipts", "quantity", "revenue",
        )
        .orderBy(F.asc_nulls_last("segment"), "rank")
    )


def segment_category_mix(items: DataFrame, scored: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue and receipts of each segment per product category, with the
    category's share of the segment's line revenue."""
    catalogue = bounded_broadcast(products.select("product_id", F.col("category").alias("_cat")))
    with_cat = items.join(catalogue, "product_id", "left").withColumn(
        "category", F.coalesce(F.col("_cat"), F.lit("unknown"))
    )
    per_card = with_cat.groupBy("customer_id", "category").agg(
        F.count_distinct("receipt_id").alias("n_receipts"), F.sum("amount").alias("revenue")
    )
    per_segment = (
        _join_segment(per_card, scored)
        .groupBy("segment", "category")
        .agg(
            F.sum("n_receipts").cast("bigint").alias("n_receipts"),
            F.sum("revenue").cast(MONEY_WIDE).alias("revenue"),
        )
    )
    totals = per_segment.groupBy(F.col("segment").alias("_seg")).agg(
        F.sum("revenue").cast(MONEY_WIDE).alias("_total")
    )
    return (
        per_segment.join(totals, F.col("segment").eqNullSafe(F.col("_seg")))
        .select(
            "segment",
            "category",
            "n_receipts",
            "revenue",
            exact_share_pct(F.col("revenue"), F.col("_total")).alias("share_pct"),
        )
        .orderBy(F.asc_nulls_last("segment"), "category")
    )


def purchase_cadence(receipts: DataFrame, scored: DataFrame) -> DataFrame:
    """Whole days between each card's consecutive purchases, summarised per segment.

    A purchase is a distinct (card, receipt) timed by its earliest time.  The previous
    purchase of the same card comes from ``previous_in_group``: a window per card while
    the busiest card's purchases are within the checked bound, a global sort otherwise.
    """
    purchases = (
        receipts.where(F.col("customer_id").isNotNull() & F.col("receipt_id").isNotNull())
        .groupBy("customer_id", "receipt_id")
        .agg(F.min("ts").alias("t"))
        .where(F.col("t").isNotNull())
    )
    paired = previous_in_group(purchases, "customer_id", [F.asc("t"), F.asc("receipt_id")], ["t"])
    gaps = paired.where(F.col("_prev_t").isNotNull()).select(
        "customer_id", whole_days(F.col("t"), F.col("_prev_t"), non_negative=True).alias("gap")
    )
    per_card = gaps.groupBy("customer_id", "gap").agg(F.count(F.lit(1)).alias("_cnt"))
    by_segment = _join_segment(per_card, scored)
    counts = by_segment.groupBy("segment", F.col("gap").alias("value")).agg(
        F.sum("_cnt").cast("bigint").alias("_cnt")
    )
    summary = by_segment.groupBy("segment").agg(
        F.count_distinct("customer_id").cast("bigint").alias("n_customers"),
        F.sum("_cnt").cast("bigint").alias("n_gaps"),
        F.sum(F.col("gap") * F.col("_cnt")).alias("_sum"),
    )
    medians = quantiles_from_counts(counts, ["segment"], [0.5]).select(
        F.col("segment").alias("_seg"), F.col("value").alias("median_gap_days")
    )
    return (
        summary.join(medians, summary["segment"].eqNullSafe(medians["_seg"]), "left")
        .select(
            "segment",
            "n_customers",
            "n_gaps",
            (F.col("_sum").cast("double") / F.col("n_gaps").cast("double")).alias("avg_gap_days"),
            "median_gap_days",
        )
        .orderBy(F.asc_nulls_last("segment"))
    )


def shop_segment_mix(cheques: DataFrame, pharmacies: DataFrame, scored: DataFrame) -> DataFrame:
    """Cards of each segment per pharmacy code and their spend there."""
    rows = cheques.select(normalise_shop("shop").alias("shop_id"), F.col("card").alias("customer_id"), "amount")
    per_card = (
        rows.where(F.col("shop_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("shop_id", "customer_id")
        .agg(F.sum("amount").alias("_spend"))
    )
    per_shop = (
        _join_segment(per_card, scored)
        .groupBy("shop_id", "segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_customers"),
            F.sum("_spend").cast(MONEY_WIDE).alias("revenue"),
        )
    )
    cities = bounded_broadcast(pharmacies.select("shop_id", "city"))
    return (
        per_shop.join(cities, "shop_id", "left")
        .select("shop_id", "city", "segment", "n_customers", "revenue")
        .orderBy("shop_id", F.asc_nulls_last("segment"))
    )
