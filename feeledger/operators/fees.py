"""Money arithmetic: scaling base units to tokens and splitting a payment three ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.numbers import scale_to_double

BPS = 10000.0


def scale_amount(facts: DataFrame, raw: str = "amount_raw", decimals: str = "decimals",
                 out: str = "amount") -> DataFrame:
    """amount = raw / 10^decimals, rounded once to a double; null for negative decimals."""
    return facts.withColumn(out, scale_to_double(F.col(raw), F.col(decimals)))


def split_fees(facts: DataFrame, amount: str = "amount", rate: str = "pform_rate",
               referral_fee: str = "referral_fee",
               recipient_type: str = "recipient_type") -> DataFrame:
    """Platform, re-poster and author shares, in doubles and in this order.

    plt_amount = (amount * rate) / 10000; mirr_amount = (amount * referral_fee) / 10000
    for mirror collects (recipient_type 1), else 0.0; origin_amount = (amount -
    plt_amount) - mirr_amount. Both shares come from the gross amount; nothing is
    rounded or clamped, so the author's share can be negative.
    """
    amt = F.col(amount)
    plt = (amt * F.col(rate).cast("double")) / F.lit(BPS)
    mirr = F.when(F.col(recipient_type) == 1,
                  (amt * F.col(referral_fee).cast("double")) / F.lit(BPS)).otherwise(F.lit(0.0))
    return (facts.withColumn("plt_amount", plt)
            .withColumn("mirr_amount", mirr)
            .withColumn("origin_amount", (amt - F.col("plt_amount")) - F.col("mirr_amount")))
