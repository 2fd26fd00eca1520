"""Column expressions shared by the operators: time spans, exact money arithmetic,
text normalisation and band lookups."""

from rfmlens.functions.money import (
    MONEY,
    MONEY_WIDE,
    exact_mean,
    exact_share_pct,
    round_half_up_to_step,
)
from rfmlens.functions.text import normalise_card, normalise_shop
from rfmlens.functions.time import whole_days

__all__ = [
    "MONEY",
    "MONEY_WIDE",
    "exact_mean",
    "exact_share_pct",
    "round_half_up_to_step",
    "normalise_card",
    "normalise_shop",
    "whole_days",
]
