"""Reusable column expressions."""

from feeledger.functions.numbers import (
    hex_word_to_bigint,
    hex_word_to_decimal,
    integer_or_null,
    is_integer,
    scale_to_double,
)

__all__ = ["hex_word_to_bigint", "hex_word_to_decimal", "integer_or_null", "is_integer",
           "scale_to_double"]
