"""Readers that bring receipt data into the analysis schema."""

from rfmlens.sources.export import parse_export, parse_money_text, parse_time_text
from rfmlens.sources.receipts import (
    RECEIPT_COLUMNS,
    ReceiptSchemaError,
    load_receipts,
)
from rfmlens.sources.tables import read_table

__all__ = [
    "RECEIPT_COLUMNS",
    "ReceiptSchemaError",
    "load_receipts",
    "parse_export",
    "parse_money_text",
    "parse_time_text",
    "read_table",
]
