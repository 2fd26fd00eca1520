"""Receipts for research, with card and receipt numbers replaced by keyed digests.

A plain digest of a 13-digit card number can be undone by trying every number.  Here each
value is an HMAC-SHA-256 with a secret key: equal numbers get equal values, and without the
key nobody can tell which value a known number has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.text import normalise_shop

_BLOCK = 64


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text column in lower-case hexadecimal digits."""
    import hashlib

    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def research_dataset(receipts: DataFrame, secret: str) -> DataFrame:
    """The study's eight columns, in the order of the new receipt numbers, which says nothing
    about the original ones.  Cards and receipts never share a value."""
    if not secret:
        raise ValueError("the secret must not be empty")
    return receipts.select(
        keyed_digest(F.concat(F.lit("receipt:"), "receipt_id"), secret).alias("receipt_id"),
        "ts",
        normalise_shop("shop").alias("shop"),
        keyed_digest(F.concat(F.lit("card:"), "customer_id"), secret).alias("customer_id"),
        "bonus_earned", "bonus_spent", "gross_amount", "amount",
    ).orderBy("receipt_id")
