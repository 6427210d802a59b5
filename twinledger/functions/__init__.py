"""Column expressions shared by every operator (JVM-side, codegen friendly)."""

from twinledger.functions.text import blank, clean_text, not_blank, null_to_empty, trim_edges
from twinledger.functions.amounts import amount_value, format_amount, parse_decimal_text
from twinledger.functions.tokens import hash_token, sequence_token

__all__ = [
    "amount_value",
    "blank",
    "clean_text",
    "format_amount",
    "hash_token",
    "not_blank",
    "null_to_empty",
    "parse_decimal_text",
    "sequence_token",
    "trim_edges",
]
