"""Cards that several people or tills use, found by purchases too close in time to be one
customer's.

Two receipts of a card clash if they come from different pharmacies within a few minutes.
Time is cut into slots of just that length.  Receipts in one slot are close enough, so there
it suffices to count pharmacies; for the slots before and after, the latest or earliest time
of any other pharmacy decides.  Both are small sums by card and slot, so a card with a large
share of all receipts is never compared with itself pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY_WIDE
from rfmlens.functions.text import normalise_shop
from rfmlens.operators.store import RECEIPT_STORE_UPSERT_SQL


def shared_cards(receipts: DataFrame, minutes: int = 10) -> DataFrame:
    """Cards with receipts at different pharmacies at most ``minutes`` apart.

    ``receipts`` have ``customer_id``, ``shop``, ``ts`` and ``amount``.  Receipts without a
    pharmacy are left out.
    """
    length = minutes * 60_000_000
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    rows = receipts.select("customer_id", normalise_shop("shop").alias("shop"), "amount", micros.alias("at")).where("shop is not null")
    rows = rows.withColumn("slot", F.floor(F.col("at") / length))

    by_shop = rows.groupBy("customer_id", "slot", "shop").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    # The two pharmacies that sold last and the two that sold first: one of each pair is another one.
    slots = by_shop.groupBy("customer_id", "slot").agg(
        F.count("*").alias("n_shops"), F.max(F.struct("last", "shop")).alias("latest"), F.min(F.struct("first", "shop")).alias("earliest")
    )
    others = (
        by_shop.join(slots, ["customer_id", "slot"])
        .groupBy("customer_id", "slot")
        .agg(
            F.first("n_shops").alias("n_shops"), F.first("latest").alias("latest"), F.first("earliest").alias("earliest"),
            F.max(F.when(F.col("shop") != F.col("latest.shop"), F.col("last"))).alias("next_latest"),
            F.min(F.when(F.col("shop") != F.col("earliest.shop"), F.col("first"))).alias("next_earliest"),
        )
    )

    def neighbour(step: int, name: str) -> DataFrame:
        return others.select("customer_id", (F.col("slot") + step).alias("slot"), F.struct("latest", "earliest", "next_latest", "next_earliest").alias(name))

    def other(best: Column, field: str, second: Column) -> Column:
        return F.when(best["shop"] != F.col("shop"), best[field]).otherwise(second)

    around = (
        rows.join(others.select("customer_id", "slot", "n_shops"), ["customer_id", "slot"])
        .join(neighbour(1, "before"), ["customer_id", "slot"], "left")
        .join(neighbour(-1, "after"), ["customer_id", "slot"], "left")
    )
    clashes = (
        (F.col("n_shops") > 1)
        | F.coalesce(F.col("at") - other(F.col("before.latest"), "last", F.col("before.next_latest")) <= length, F.lit(False))
        | F.coalesce(other(F.col("after.earliest"), "first", F.col("after.next_earliest")) - F.col("at") <= length, F.lit(False))
    )
    return (
        around.groupBy("customer_id")
        .agg(
            F.count("*").alias("n_receipts"), F.count_distinct("shop").alias("n_shops"),
            F.count_if(clashes).alias("n_clashing"), F.sum("amount").cast(MONEY_WIDE).alias("revenue"),
        )
        .where("n_clashing > 0")
    )


# Reference SQL for DuckDB: receipts of a card near in time are compared pair by pair.
SHARED_CARDS_SQL = f"""
WITH store AS MATERIALIZED ({RECEIPT_STORE_UPSERT_SQL}),
r AS MATERIALIZED (SELECT nullif(lower(regexp_replace(card, '^\\s+|\\s+$', '', 'g')), '') AS customer_id, nullif(upper(trim(shop)), '') AS shop, ts, amount, receipt_id
  FROM store WHERE ts >= TIMESTAMP '2000-01-01' AND ts < TIMESTAMP '2030-01-01' AND amount IS NOT NULL),
k AS MATERIALIZED (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS slot FROM r WHERE customer_id IS NOT NULL AND shop IS NOT NULL),
near AS (SELECT k.*, unnest([slot - INTERVAL 10 MINUTE, slot, slot + INTERVAL 10 MINUTE]) AS met FROM k),
c AS (SELECT DISTINCT a.receipt_id FROM near a JOIN k b ON a.customer_id = b.customer_id AND a.met = b.slot AND a.shop <> b.shop
      AND b.ts BETWEEN a.ts - INTERVAL 10 MINUTE AND a.ts + INTERVAL 10 MINUTE)
SELECT customer_id, count(*) AS n_receipts, count(DISTINCT shop) AS n_shops, count(c.receipt_id) AS n_clashing, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM k LEFT JOIN c USING (receipt_id) GROUP BY customer_id HAVING count(c.receipt_id) > 0
"""
