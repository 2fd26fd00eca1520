"""Normalisation of the free-text codes typed at the tills."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\x0b\f\r"


def normalise_shop(shop: Column | str) -> Column:
    """Pharmacy code trimmed and upper-cased; NULL when blank."""
    c = F.col(shop) if isinstance(shop, str) else shop
    t = F.upper(F.trim(c))
    return F.when(t != "", t)


def normalise_card(card: Column | str) -> Column:
    """Loyalty card trimmed of white space and lower-cased; NULL when blank.

    Upper-case UUID text and its lower-case form become the same customer.
    """
    c = F.col(card) if isinstance(card, str) else card
    t = F.lower(F.trim(c, F.lit(_WHITE_SPACE)))
    return F.when(t != "", t)
