"""Column functions for numbers that arrive as text.

Everything here is a built-in Spark expression, so it runs inside the JVM and inside
whole-stage code generation where Spark allows it; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A-?[0-9]+\z"
HEX_WORD = r"\A[0-9a-f]{64}\z"


def integer_or_null(text: Column, kind: str = "int") -> Column:
    """The integer value of decimal text, or null.

    Leading zeros are allowed ('007' is 7); signs other than a leading minus, white
    space, fractions, exponents and hex ('12a', '0x1f', '1.0') give null, and so does a
    value that does not fit ``kind`` ('int' or 'bigint').
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))


def is_integer(text: Column, kind: str = "int") -> Column:
    """True when ``text`` holds a decimal integer that fits ``kind``; never null."""
    return F.coalesce(integer_or_null(text, kind).isNotNull(), F.lit(False))


def hex_word_to_decimal(word: Column) -> Column:
    """Decimal text, without leading zeros, of a 64-digit lower-case hex word.

    The word is read as an unsigned 256-bit integer and converted exactly: its eight
    32-bit chunks are folded, most significant first, into nine base-10^9 limbs
    (least significant first) with ``limb * 2^32 + carry``; every intermediate value
    stays below 2^63. ``conv`` alone stops at 64 bits and decimals at 38 digits.
    """
    chunks = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.conv(word.substr(i * 8 + 1, F.lit(8)), 16, 10).cast("bigint"),
    )
    zero_limbs = F.array_repeat(F.lit(0).cast("bigint"), 9)

    def shift_in(limbs: Column, chunk: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("out"), chunk.alias("carry"))

        def step(state: Column, limb: Column) -> Column:
            total = limb * F.lit(4294967296) + state["carry"]
            rest = F.pmod(total, F.lit(1000000000))
            # (total - rest) is an exact multiple of 10^9, so the quotient is an integer
            # below 2^33 and rounding the double division recovers it exactly.
            return F.struct(
                F.concat(state["out"], F.array(rest)).alias("out"),
                F.round((total - rest) / F.lit(1000000000)).cast("bigint").alias("carry"),
            )

        return F.aggregate(limbs, start, step, lambda state: state["out"])

    limbs = F.aggregate(chunks, zero_limbs, shift_in)
    padded = F.array_join(
        F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 9, "0")), "")
    stripped = F.regexp_replace(padded, r"^0+", "")
    return F.when(word.isNotNull(), F.when(stripped == "", F.lit("0")).otherwise(stripped))


def hex_word_to_bigint(word: Column) -> Column:
    """The value of a 64-digit hex word as a bigint, or null above 2^63 - 1."""
    significant = F.regexp_replace(word, r"^0+", "")
    fits = (F.length(significant) < 16) | (
        (F.length(significant) == 16) & (F.substring(significant, 1, 1) < F.lit("8")))
    return F.when(word.isNotNull() & fits,
                  F.when(significant == "", F.lit(0).cast("bigint"))
                  .otherwise(F.conv(significant, 16, 10).cast("bigint")))


def scale_to_double(amount_raw: Column, decimals: Column) -> Column:
    """amount_raw / 10^decimals rounded once to the nearest double.

    The text ``<amount_raw>E-<decimals>`` is parsed as one decimal literal, which rounds
    exactly once; dividing a double by a power of ten would round twice. Null when
    decimals is negative or either input is null.
    """
    text = F.concat(amount_raw, F.lit("E-"), decimals.cast("string"))
    return F.when(decimals >= 0, text.try_cast("double"))


def utc_date(seconds: Column) -> Column:
    """The UTC date of a number of seconds since 1970, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
