"""Audits of what the ledger takes for granted: the terms of a sale.

The ledger prices a collect by the first version of its publication's terms, ignores limits
and end times, and ranks platform changes by their time. These jobs show where that matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.constants import CURRENCY, FEE_LAYOUTS, PUBLICATION, TREASURY, TREASURY_FEE
from feeledger.functions.numbers import hex_word_to_bigint, hex_word_to_decimal, scale_to_double
from feeledger.operators.envelopes import OK, parse_events
from feeledger.operators.fees import BPS
from feeledger.operators.joins import asof_lookup, maybe_broadcast
from feeledger.operators.ranks import rows_before
from feeledger.operators.terms import word
from feeledger.plans.ledger import latest_currency, run_ledger
from feeledger.plans.staging import stage
from feeledger.sources.ordering import ARRIVAL_COLUMNS, arrival_key
from feeledger.sources.tables import read_table

RESENDS = "publication_resends"
TERMS = ("fee_type", "amount_raw", "currency", "recipient", "referral_fee")
_LIMIT, _END = "collectLimit", "endTimestamp"


def terms_breaches(ledger: DataFrame, publications: DataFrame) -> DataFrame:
    """Ledger rows beyond their publication's collect limit or after its end time.

    ``publications`` has profile_id, pub_id, fee_type and the normalised payload. The terms
    are unsigned 256-bit numbers; those above 2^63 - 1 can't be exceeded.
    """
    bound = [fee for fee, layout in FEE_LAYOUTS.items() if _LIMIT in layout or _END in layout]
    sales = ledger.where(F.col("fee_type").isin(bound)).select(
        "pro_id", "hash", "log_idx", "root_pro_id", "root_pub_id", "fee_type", "blk_num", "idx", "timestamp")
    counted = rows_before(sales, ["root_pro_id", "root_pub_id"], ["blk_num", "idx", "log_idx"], "n_before")
    terms = publications.where(F.col("fee_type").isin(bound)).select(
        F.col("profile_id").alias("root_pro_id"), F.col("pub_id").alias("root_pub_id"),
        word(F.col("payload"), F.col("fee_type"), _LIMIT).alias("_limit"),
        word(F.col("payload"), F.col("fee_type"), _END).alias("_end"))

    def beyond(passed: Column) -> Column:
        return F.coalesce(passed, F.lit(False))

    return (counted.join(terms, ["root_pro_id", "root_pub_id"])
            .withColumn("over_limit", beyond(F.col("n_before") >= hex_word_to_bigint(F.col("_limit"))))
            .withColumn("after_end", beyond(F.col("timestamp") > hex_word_to_bigint(F.col("_end"))))
            .where("over_limit OR after_end")
            .select("pro_id", "hash", "log_idx", "root_pro_id", "root_pub_id", "fee_type", "n_before",
                    hex_word_to_decimal(F.col("_limit")).alias("collect_limit"), "over_limit",
                    hex_word_to_decimal(F.col("_end")).alias("end_time"), "after_end"))


def collect_terms_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Collects that their publication's own terms would have refused."""
    run = run_ledger(spark, folder)
    return terms_breaches(run.ledger(spark), run.staged.events_of(spark, PUBLICATION))


def resent_publications(resends: DataFrame) -> DataFrame:
    """Paid publications with valid terms among re-sent events (resend_id, sent_ts, value).

    They arrive after the whole topic, in the order in which they were sent.
    """
    arrived = resends.select("value", F.col("value").alias("record"), F.lit(2).alias("arr_src"),
                             F.col("sent_ts").alias("arr_ts"), F.lit(0).alias("arr_part"),
                             F.col("resend_id").cast("bigint").alias("arr_off"))
    return parse_events(arrived).where((F.col("status") == OK) & (F.col("event_type") == PUBLICATION))


def terms_versions(occurrences: DataFrame) -> DataFrame:
    """Every different version of a publication's terms, numbered by its first occurrence.

    ``occurrences`` holds profile_id, pub_id, the terms and the arrival columns of all
    occurrences. The ledger uses version 1, unless that was only re-sent.
    """
    key = ("profile_id", "pub_id")
    first = F.min(F.struct(arrival_key().alias("at"), F.when(F.col("arr_src") > 0, F.col("arr_ts")).alias("sent")))
    versions = (occurrences.groupBy(*key, *TERMS).agg(F.count(F.lit(1)).alias("n_sent"), first.alias("first"))
                .select(*key, *TERMS, "n_sent", F.col("first.sent").alias("first_sent"), F.col("first.at").alias("_at")))
    return (rows_before(versions, key, ["_at"], "_earlier")
            .withColumn("version", (F.col("_earlier") + 1).cast("int"))
            .withColumn("used", (F.col("version") == 1) & (F.col("_at.src") < 2)).drop("_earlier", "_at"))


def fee_terms_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The terms every publication was ever sent with, and how often the ledger used them."""
    run = run_ledger(spark, folder)
    columns = ("profile_id", "pub_id", *TERMS, *ARRIVAL_COLUMNS)
    landed = run.staged.parsed(spark).where((F.col("status") == OK) & (F.col("event_type") == PUBLICATION))
    resent = resent_publications(read_table(spark, folder, RESENDS))
    versions = terms_versions(landed.select(*columns).unionByName(resent.select(*columns)))
    sales = (run.ledger(spark).groupBy(F.col("root_pro_id").alias("profile_id"), F.col("root_pub_id").alias("pub_id"))
             .agg(F.count(F.lit(1)).alias("_sales")))
    decimals = latest_currency(run.staged.events_of(spark, CURRENCY))
    return (versions.join(sales, ["profile_id", "pub_id"], "left").join(maybe_broadcast(decimals), "currency", "left")
            .select("profile_id", "pub_id", "version", "fee_type", "amount_raw",
                    scale_to_double(F.col("amount_raw"), F.col("decimals")).alias("price"), "currency", "recipient",
                    "referral_fee", "n_sent", "first_sent", "used",
                    F.when(F.col("used"), F.coalesce("_sales", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
                    .alias("n_collects")))


def misbookings(ledger: DataFrame, treasuries: DataFrame, rates: DataFrame) -> DataFrame:
    """Ledger rows whose platform address or rate the chain had already replaced.

    The ledger takes the newest change by time; due is the last one on the chain up to the
    collect, by block, transaction and log index.
    """
    last = F.struct(*[(-F.col(c)).alias(c) for c in ("block_number", "tx_index", "log_index")],
                    arrival_key().alias("arrival"))
    sales = ledger.select("pro_id", "hash", "log_idx", "currency", "blk_num", "idx", "amount",
                          F.col("pform_addr").alias("booked_addr"), F.col("pform_rate").alias("booked_rate"),
                          F.col("plt_amount").alias("booked_amount"))
    for log, value, due in ((treasuries, "new_treasury", "due_addr"), (rates, "new_treasury_fee", "due_rate")):
        sales = asof_lookup(sales, log.withColumnRenamed(value, due), "blk_num", "idx", "block_number", "tx_index",
                            last, [due])
    same = (F.lower("booked_addr").eqNullSafe(F.lower("due_addr"))
            & F.col("booked_rate").eqNullSafe(F.col("due_rate")))
    return sales.where(~same).select(
        "pro_id", "hash", "log_idx", "currency", "booked_addr", "due_addr", "booked_rate", "due_rate", "booked_amount",
        ((F.col("amount") * F.col("due_rate").cast("double")) / F.lit(BPS)).alias("due_amount"))


def treasury_misbookings(spark: SparkSession, folder: str) -> DataFrame:
    """Collects booked to an outdated platform address or rate, with the share due instead."""
    staged = stage(spark, folder)
    return misbookings(run_ledger(spark, folder).ledger(spark), staged.events_of(spark, TREASURY),
                       staged.events_of(spark, TREASURY_FEE))
