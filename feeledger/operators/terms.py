"""Paid publications and their fee terms.

A publication is paid when its collect module is one of four addresses (compared
exactly). Its hex payload holds the price list as 64-digit words whose layout depends
on the module; the decoding is one projection of built-in functions.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeledger.constants import FEE_LAYOUTS, FEE_MODULES, WORD_HEX_DIGITS
from feeledger.functions.numbers import hex_word_to_bigint, hex_word_to_decimal


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def fee_type_of(module: Column) -> Column:
    """Fee scheme 1 to 4 of a collect module address, or null for a free module."""
    return F.try_element_at(_literal_map(FEE_MODULES), module)


def is_paid(module: Column) -> Column:
    """True when the module is one of the four paid modules; never null."""
    return F.coalesce(module.isin(*FEE_MODULES), F.lit(False))


def _word_index(field: str) -> dict[int, int]:
    return {fee: layout.index(field) for fee, layout in FEE_LAYOUTS.items() if field in layout}


def normalized_payload(payload: Column) -> Column:
    """The payload lower-cased with all white space removed."""
    return F.regexp_replace(F.lower(payload), r"\s", "")


def payload_well_formed(normalized: Column, fee_type: Column) -> Column:
    """'0x' followed by exactly 64 hex digits per word of the scheme's layout."""
    lengths = {fee: WORD_HEX_DIGITS * len(layout) for fee, layout in FEE_LAYOUTS.items()}
    expected = F.try_element_at(_literal_map(lengths), fee_type)
    return F.coalesce(
        normalized.rlike(r"^0x[0-9a-f]*$") & (F.length(normalized) == expected + 2),
        F.lit(False))


def word(normalized: Column, fee_type: Column, field: str) -> Column:
    """The 64-digit word holding ``field`` for the publication's scheme; null if that has none."""
    index = F.try_element_at(_literal_map(_word_index(field)), fee_type)
    return normalized.substr(index * WORD_HEX_DIGITS + 3, F.lit(WORD_HEX_DIGITS))


def fee_terms_columns(normalized: Column, fee_type: Column) -> dict[str, Column]:
    """amount_raw, currency, recipient and referral_fee decoded from a valid payload."""
    return {
        "amount_raw": hex_word_to_decimal(word(normalized, fee_type, "amount")),
        "currency": F.concat(F.lit("0x"), F.substring(word(normalized, fee_type, "currency"),
                                                      WORD_HEX_DIGITS - 39, 40)),
        "recipient": F.concat(F.lit("0x"), F.substring(word(normalized, fee_type, "recipient"),
                                                       WORD_HEX_DIGITS - 39, 40)),
        "referral_fee": hex_word_to_bigint(word(normalized, fee_type, "referralFee")),
    }
