"""Jobs on cleaned receipts: who will come back, what to offer whom, and how customers develop.

All of them start from the receipts of known customers (``clean_receipts``).  A job that needs
those rows more than once writes them to the session's checkpoint folder first, so the receipt
store is merged a single time.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.operators import baskets, campaigns, customer_offers, customer_trends, customer_worth, likelihood, product_pairs
from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.operators.profile import clean_receipts, customer_profile, known_customer, profile_columns
from rfmlens.operators.pseudonyms import research_dataset
from rfmlens.operators.ranking import checkpointed
from rfmlens.operators.scoring import with_scores
from rfmlens.operators.shared_cards import shared_cards as find_shared_cards
from rfmlens.plans.baskets import items as all_items
from rfmlens.plans.intake import build_receipt_store
from rfmlens.plans.storage import dataset_tag, output_path, publish
from rfmlens.sources.tables import read_table

BAGS = ("packaging",)


class Shop:
    """The tables of one folder, cleaned, each worked out once for all reports of a job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.tables_dir = spark, tables_dir
        self.store = checkpointed(build_receipt_store(spark, tables_dir))
        self.receipts = clean_receipts(self.store)
        self.products = read_table(spark, tables_dir, "products")
        self._scored: DataFrame | None = None
        self._lines: DataFrame | None = None

    @property
    def scored(self) -> DataFrame:
        """Every known customer's profile and segment."""
        if self._scored is None:
            self._scored = checkpointed(with_scores(customer_profile(self.receipts)))
        return self._scored

    @property
    def lines(self) -> DataFrame:
        """Receipt lines with their known customer, NULL on the receipts of others."""
        if self._lines is None:
            heads = self.store.withColumn("card", known_customer())
            self._lines = checkpointed(baskets.receipt_items(read_table(self.spark, self.tables_dir, "cheque_lines"), heads))
        return self._lines

    def items(self, left_out_categories: Sequence[str] = ()) -> DataFrame:
        """Lines on receipts of known customers, but for products of some categories."""
        rows = self.lines.where(F.col("customer_id").isNotNull())
        return product_pairs.without_categories(rows, self.products, left_out_categories) if left_out_categories else rows

    def cards(self, segments: Sequence[str]) -> DataFrame:
        return self.scored.where(F.col("segment").isin(list(segments))).select("customer_id")

    def due_dates(self, left_out_categories: Sequence[str] = BAGS, min_purchases: int = 3) -> DataFrame:
        latest = F.to_date(F.lit(self.receipts.agg(F.max("ts")).first()[0]).cast("timestamp_ntz"))
        return customer_offers.replenishment_due_dates(self.items(left_out_categories), latest, min_purchases)

    def basket_offers(self, segments: Sequence[str] = ("222", "122"), k: int = 3, left_out_categories: Sequence[str] = BAGS) -> DataFrame:
        pairs = checkpointed(product_pairs.basket_product_pairs(self.lines))
        for side in ("product_a", "product_b"):
            renamed = product_pairs.without_categories(pairs.withColumnRenamed(side, "product_id"), self.products, left_out_categories)
            pairs = renamed.withColumnRenamed("product_id", side)
        return product_pairs.basket_offers(self.items(left_out_categories), self.cards(segments), pairs, k)

    def winback(self, segments: Sequence[str] = ("322",), categories: Sequence[str] = ("cold_and_flu",), product_ids: Sequence[int] = ()) -> DataFrame:
        promoted = customer_offers.promoted_products(self.products, categories, product_ids)
        return customer_offers.product_winback_list(self.items(), self.cards(segments), promoted)

    def publish(self, table: DataFrame, job: str, name: str) -> DataFrame:
        return publish(table, output_path(self.spark, job, dataset_tag(self.tables_dir), name))


def segment_receipt_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and median receipt of each segment."""
    shop = Shop(spark, tables_dir)
    return customer_trends.segment_receipt_value(shop.receipts, shop.scored)


def first_purchase_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first month buy again in every later one."""
    return customer_trends.first_purchase_retention(clean_receipts(build_receipt_store(spark, tables_dir)))


def return_likelihood(
    spark: SparkSession, tables_dir: str, as_of: str = "2025-04-01 00:00:00", horizon_days: int = 90, penalty: float = 0.005
) -> DataFrame:
    """Every known customer's chance of buying again within the horizon."""
    shop = Shop(spark, tables_dir)
    model = likelihood.fit_return_model(likelihood.outcomes(shop.receipts, as_of, horizon_days), penalty)
    return likelihood.return_likelihood(shop.scored, model)


def basket_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together, over all receipts."""
    return product_pairs.basket_product_pairs(all_items(spark, tables_dir))


def category_season_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product categories are in season, month by month."""
    return customer_trends.category_season_index(all_items(spark, tables_dir), read_table(spark, tables_dir, "products"))


def basket_offer_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish offers for valuable customers who may leave, from what others buy together."""
    shop = Shop(spark, tables_dir)
    return shop.publish(shop.basket_offers(), "basket_offer_list", "offers")


def replenishment_due_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When customers are due to buy their regular products again."""
    return Shop(spark, tables_dir).due_dates()


def product_winback_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the lapsed customers who used to buy what is now on offer."""
    shop = Shop(spark, tables_dir)
    return shop.publish(shop.winback(), "product_winback_list", "cards")


def personal_mailing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the ranked mailing with each card's campaign and offer; a rerun replaces it."""
    shop = Shop(spark, tables_dir)
    assigned = campaigns.assign_campaigns(shop.scored, read_table(spark, tables_dir, "playbook"))
    mailing = customer_offers.personal_mailing(assigned, shop.winback(), shop.due_dates(), shop.basket_offers())
    return shop.publish(mailing, "personal_mailing_run", "mailing")


def revenue_change_drivers(spark: SparkSession, tables_dir: str, middle: str = "2025-04-01 00:00:00", days: int = 90) -> DataFrame:
    """Why revenue rose or fell between two periods, by the segment customers had before both."""
    receipts = Shop(spark, tables_dir).receipts
    start = F.lit(middle).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    metrics = profile_columns(receipts.where(F.col("ts") < start), start)
    return customer_worth.revenue_change_drivers(receipts, with_scores(metrics).select("customer_id", "segment"), middle, days)


def first_basket_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products in a first receipt are followed by a return."""
    shop = Shop(spark, tables_dir)
    return customer_worth.first_basket_outcome(shop.receipts, shop.items())


def wholesale_candidates(spark: SparkSession, tables_dir: str, segments: Sequence[str] = ("111", "112"), factor: int = 5) -> DataFrame:
    """Best customers who buy a product in far larger amounts than others do."""
    shop = Shop(spark, tables_dir)
    return customer_worth.wholesale_candidates(shop.items(BAGS), shop.cards(segments), factor)


def bonus_points_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty points each card has left, and how old they are."""
    return customer_worth.bonus_points_balance(Shop(spark, tables_dir).receipts)


def mailing_order_backtest(spark: SparkSession, tables_dir: str, as_of: str = "2025-04-01 00:00:00", horizon_days: int = 90) -> DataFrame:
    """Which mailing order would have reached more returning customers in the latest quarter.

    The model is trained one horizon earlier, so it knows nothing of the period it is tested on.
    """
    shop = Shop(spark, tables_dir)
    trained_at = (dt.datetime.fromisoformat(as_of) - dt.timedelta(days=horizon_days)).isoformat(" ")
    model = likelihood.fit_return_model(likelihood.outcomes(shop.receipts, trained_at, horizon_days))
    cards = with_scores(likelihood.outcomes(shop.receipts, as_of, horizon_days)).withColumn("return_probability", model.probability())
    playbook = read_table(spark, tables_dir, "playbook").select("segment", "priority")
    return customer_worth.mailing_order_backtest(cards.join(bounded_broadcast(playbook), "segment", "left"))


def shared_cards(spark: SparkSession, tables_dir: str, minutes: int = 10) -> DataFrame:
    """Cards used at different pharmacies at nearly the same time, the walk-in card included."""
    return find_shared_cards(clean_receipts(build_receipt_store(spark, tables_dir), excluded_cards=()), minutes)


def research_dataset_export(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Publish the receipts without real card and receipt numbers; a rerun replaces them.

    Pass the same ``secret`` again if later files are to be joined.  Without one, a random key
    is used once and forgotten.
    """
    receipts = clean_receipts(build_receipt_store(spark, tables_dir))
    path = output_path(spark, "research_dataset_export", dataset_tag(tables_dir), "receipts")
    return publish(research_dataset(receipts, secret or secrets.token_hex(32)), path)
