"""A table of bits by hash, of limited size, that tells tasks which rows may matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 27
#: Bits for every one that is set, while the table has not reached its full size.
SPARSE = 64


def bit_table(hashes: DataFrame) -> np.ndarray:
    """At most 16 MB with a set bit for every value of the long column ``hash``.

    Spark builds it in parts of 4 KB, so however many rows there are, no more than the
    table's size reaches the driver.  Different values may share a bit.  The table is halved
    while few of its bits are set, as every task that uses it gets a copy.
    """
    parts = (
        hashes.select((F.pmod("hash", F.lit(SLOTS)) + 1).alias("slot"))  # bitmap functions count from 1
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(SLOTS // 8, np.uint8)
    for bucket, part in zip(parts["bucket"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        bits[(bucket - 1) * 4096 :][: len(part)] = np.frombuffer(part, np.uint8)
    n_set = max(1, int(np.bitwise_count(bits).sum(dtype=np.int64)))
    while len(bits) * 8 >= 2 * SPARSE * n_set:
        bits = np.bitwise_or(*np.split(bits, 2))
    return bits


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    slot = (hashes.astype(np.uint64) & np.uint64(len(bits) * 8 - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
