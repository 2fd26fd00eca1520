"""Products bought together, and what to offer a customer because of it.

A basket is the set of products on one receipt.  It holds at most as many products as the
catalogue, so each basket is gathered into one sorted list and its pairs are written out and
counted where it stands; only counts of pairs are shuffled.  Products on fewer receipts than a
pair must have are dropped first, which changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.operators.ranking import checkpointed
from rfmlens.operators.topk import top_k_per_group

# Each takes 16 bytes of a list.
MAX_BROADCAST_PARTNERS = 6_000_000


def basket_product_pairs(items: DataFrame, min_receipts: int = 2) -> DataFrame:
    """Pairs of products found together on at least ``min_receipts`` receipts.

    ``items`` are receipt lines; returned lines (quantity 0 or less) are left out.  ``lift`` is
    how many times more often the pair occurs than if both were bought independently.
    """
    baskets = checkpointed(
        items.where(F.col("quantity") > 0).groupBy("receipt_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    )
    n_baskets = baskets.count()
    single = checkpointed(
        baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_receipts)
    )
    frequent_a = bounded_broadcast(single.select(F.col("product_id").alias("product_a")))
    frequent_b = bounded_broadcast(single.select(F.col("product_id").alias("product_b")))
    pairs = (
        baskets.select(F.posexplode("products").alias("place", "product_a"), "products")
        .join(frequent_a, "product_a", "left_semi")
        .select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
        .join(frequent_b, "product_b", "left_semi")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("n_receipts"))
        .where(F.col("n_receipts") >= min_receipts)
    )
    n_a = bounded_broadcast(single.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")))
    n_b = bounded_broadcast(single.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")))
    joint, a, b = (F.col(c).cast("double") for c in ("n_receipts", "n_a", "n_b"))
    return (
        pairs.join(n_a, "product_a").join(n_b, "product_b")
        .select("product_a", "product_b", "n_receipts", "n_a", "n_b", (joint * F.lit(float(n_baskets)) / (a * b)).alias("lift"))
    )


def without_categories(items: DataFrame, products: DataFrame, left_out: Sequence[str]) -> DataFrame:
    """Rows whose ``product_id`` is not of a left-out category; unknown products stay."""
    gone = products.where(F.col("category").isin(list(left_out))).select("product_id").distinct()
    return items.join(bounded_broadcast(gone), "product_id", "left_anti")


def basket_offers(items: DataFrame, cards: DataFrame, pairs: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` products for each of ``cards`` (``customer_id``) that it has not bought.

    A candidate's ``score`` is the highest share of a bought product's receipts that also hold
    the candidate; ``because_product_id`` is that product.  ``items`` and ``pairs`` hold the
    products that may count.

    Of the partners of one bought product, ranked by score, only the first ``k`` that the card
    does not have can matter: whatever ranks behind them is beaten by ``k`` products.  Each
    product's partners are therefore kept as one ranked list, which the catalogue bounds, and a
    card takes up to ``k`` products from the list of each product it bought.
    """
    bought = items.where(F.col("quantity") > 0).join(cards.select("customer_id"), "customer_id", "left_semi")
    owned = checkpointed(bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("owned")))
    longest = owned.agg(F.max(F.size("owned"))).first()[0] or 0

    def partners(product: str, other: str, n: str) -> DataFrame:
        score = F.col("n_receipts").cast("double") / F.col(n).cast("double")
        return pairs.select(F.col(product).alias("because_product_id"), F.col(other).alias("product_id"), score.alias("score"))

    best_first = Window.partitionBy("because_product_id").orderBy(F.desc("score"), F.asc("product_id"))
    ranked = partners("product_a", "product_b", "n_a").unionByName(partners("product_b", "product_a", "n_b"))
    ranked = ranked.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= k + longest)
    in_order = F.array_sort(F.collect_list(F.struct("place", "product_id", "score")))
    lists = checkpointed(
        ranked.groupBy("because_product_id").agg(in_order.alias("p")).select(
            "because_product_id", F.col("p.product_id").alias("partners"), F.col("p.score").alias("scores")
        )
    )
    n_partners = lists.agg(F.sum(F.size("partners"))).first()[0] or 0
    not_owned = F.slice(F.array_except(F.slice("partners", 1, F.size("owned") + k), "owned"), 1, k)
    offered = F.transform(not_owned, lambda p: F.struct(p.alias("product_id"), F.get("scores", (F.array_position("partners", p) - 1).cast("int")).alias("score")))
    candidates = (
        owned.repartition("customer_id").select("customer_id", "owned", F.explode("owned").alias("because_product_id"))
        .join(F.broadcast(lists) if n_partners <= MAX_BROADCAST_PARTNERS else lists, "because_product_id")
        .select("customer_id", "because_product_id", F.inline(offered))
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.struct("score", (-F.col("because_product_id")).alias("because"))).alias("best"))
        .select("customer_id", "product_id", "best.score", (-F.col("best.because")).alias("because_product_id"))
    )
    order = [F.desc("score"), F.asc("product_id")]
    return top_k_per_group(candidates, ["customer_id"], order, k, salt_key=["product_id"], salts=1).select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score", "because_product_id"
    )
