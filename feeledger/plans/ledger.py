"""The batch fee ledger: from staged events to one row per paid collect.

Steps after staging: type the collects, attach the terms of their root publication
(skew-salted join), look up the currency's newest decimals, the platform address and
rate in force at the collect's chain position, scale the price and split it. Each
failed lookup becomes a reject reason instead of a dropped row.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.constants import (
    BAD_AMOUNT,
    COLLECT,
    CURRENCY,
    LEDGER_NAMES,
    NO_CURRENCY,
    NO_FEE,
    NO_TREASURY_LOG,
    PUBLICATION,
    TREASURY,
    TOPIC_TABLE,
    TREASURY_FEE,
)
from feeledger.operators.fees import scale_amount, split_fees
from feeledger.operators.joins import (
    DEFAULT_BROADCAST_LIMIT,
    LogSpan,
    asof_lookup,
    heavy_keys,
    latest_per_key,
    maybe_broadcast,
    salted_join,
    span_of,
)
from feeledger.operators.envelopes import REJECTED
from feeledger.plans.staging import Staged, stage
from feeledger.session import new_run_dir
from feeledger.sources.ordering import ARRIVAL_COLUMNS, newest_first_rank
from feeledger.sources.tables import folder_version, read_table

FACT_CARRY = ("topic_partition", "topic_offset", "kafka_ts", *ARRIVAL_COLUMNS)
JOINED_COLUMNS = ("pro_id", "hash", "log_idx", "root_pro_id", "root_pub_id", "pub_type",
                  "amount_raw", "currency", "referral_fee", "fee_type", "origin_addr")


@dataclass
class LedgerOptions:
    """Tuning of the ledger joins; the defaults suit large inputs."""

    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
    heavy_min_rows: int = 100_000
    salts: int = 32


def classify_collects(collects: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed collects: ids, chain position, time in seconds, original or mirror.

    ``carry`` names further input columns to keep.
    """
    rt = F.when((F.col("profile_id") == F.col("root_profile_id"))
                & (F.col("pub_id") == F.col("root_pub_id")), F.lit(0)).otherwise(F.lit(1))
    return collects.select(
        "collector",
        F.col("profile_id").alias("pro_id"),
        F.col("pub_id"),
        F.col("root_profile_id").alias("root_pro_id"),
        F.col("root_pub_id"),
        rt.alias("recipient_type"),
        F.col("block_number").alias("blk_num"),
        "hash",
        F.col("log_index").alias("log_idx"),
        F.col("tx_index").alias("idx"),
        F.when(rt == 1, F.col("referral")).alias("mirr_addr"),
        F.col("ts").alias("timestamp"),
        *FACT_CARRY,
        *carry,
    )


def publication_terms(pubs: DataFrame) -> DataFrame:
    """Fee terms and scheme of each paid publication, keyed by (profile_id, pub_id)."""
    return pubs.select("profile_id", "pub_id", "pub_type", "collect_module", "amount_raw",
                       "currency", "recipient", "referral_fee", "fee_type", "origin",
                       *ARRIVAL_COLUMNS)


def join_root_publication(spark: SparkSession, collects: DataFrame, terms: DataFrame,
                          options: LedgerOptions) -> DataFrame:
    """Inner many-to-one join of collects to the terms of their root publication."""
    heavy = heavy_keys(spark, collects, ["root_pro_id", "root_pub_id"],
                       options.heavy_min_rows)
    heavy = heavy if heavy.take(1) else None
    dim = terms.select(
        F.col("profile_id").alias("_pk"), F.col("pub_id").alias("_pu"), "pub_type",
        "amount_raw", "currency", "referral_fee", "fee_type",
        F.col("recipient").alias("origin_addr"))
    return salted_join(collects, dim, ["root_pro_id", "root_pub_id"], ["_pk", "_pu"], heavy,
                       options.salts, salt_source=["hash", "log_idx"]).drop("_pk", "_pu")


def latest_currency(currencies: DataFrame) -> DataFrame:
    """Decimals of each currency from its newest registration (not as-of)."""
    return latest_per_key(currencies, ["currency"], ["decimals"],
                          newest_first_rank(F.col("ts")))


def log_spans(logs: DataFrame) -> dict[str, LogSpan]:
    """Size of each change log (currency, treasury, treasury fee) in one small job."""
    spans = {r["event_type"]: LogSpan(*r["s"]) for r in
             logs.groupBy("event_type").agg(span_of("block_number").alias("s")).collect()}
    return {t: spans.get(t, LogSpan()) for t in (CURRENCY, TREASURY, TREASURY_FEE)}


def enrich(facts: DataFrame, currencies: DataFrame, treasury: DataFrame,
           fees: DataFrame, options: LedgerOptions, spans: dict[str, LogSpan]) -> DataFrame:
    """Add decimals, pform_addr, pform_rate, amount, the three shares and reject_reason.

    ``currencies``, ``treasury`` and ``fees`` are change logs with the staged event
    columns (currency/decimals, block_number/tx_index/new_treasury, new_treasury_fee)
    plus ``ts`` and the arrival columns. ``spans`` holds their sizes, see ``log_spans``.
    """
    limit = options.broadcast_limit
    latest = latest_currency(currencies).withColumn("_cur_found", F.lit(True))
    side = F.broadcast(latest) if spans[CURRENCY].rows <= limit else latest
    out = facts.join(side, "currency", "left")
    treasury_empty = spans[TREASURY].rows == 0
    out = asof_lookup(out, treasury.withColumnRenamed("new_treasury", "pform_addr"),
                      "blk_num", "idx", "block_number", "tx_index",
                      newest_first_rank(F.col("ts")), ["pform_addr"], limit, spans[TREASURY])
    out = asof_lookup(out, fees.withColumnRenamed("new_treasury_fee", "pform_rate"),
                      "blk_num", "idx", "block_number", "tx_index",
                      newest_first_rank(F.col("ts")), ["pform_rate"], limit, spans[TREASURY_FEE])
    reason = (F.when(F.col("_cur_found").isNull(), F.lit(NO_CURRENCY))
              .when(F.lit(treasury_empty), F.lit(NO_TREASURY_LOG))
              .when(F.col("pform_rate").isNull(), F.lit(NO_FEE))
              .when(F.col("decimals") < 0, F.lit(BAD_AMOUNT)))
    out = out.withColumn("reject_reason", reason).drop("_cur_found")
    out = scale_amount(out)
    out = split_fees(out)
    return out


def to_ledger(enriched: DataFrame) -> DataFrame:
    """The 24 sink columns of facts that passed every lookup."""
    return (enriched.where(F.col("reject_reason").isNull())
            .withColumnRenamed("referral_fee", "referralFee")
            .select(*LEDGER_NAMES))


@dataclass(frozen=True)
class LedgerRun:
    """Staged inputs of one folder and the tables written for it: ``enriched`` facts, the
    ``ledger``, and its ``rejects`` once they were asked for."""

    staged: Staged
    run_dir: str

    def enriched(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.run_dir}/enriched")

    def ledger(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.run_dir}/ledger")

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Every record kept out of the ledger for a fault; written on first use."""
        path = f"{self.run_dir}/rejects"
        with _LOCK:
            if path not in _WRITTEN:
                early = (self.staged.parsed(spark).where(F.col("status") == REJECTED)
                         .select("reject_reason", "record", "source", "topic_partition", "topic_offset"))
                late = lookup_rejects(spark, self.staged.folder, self.enriched(spark))
                early.unionByName(late).write.parquet(path)
                _WRITTEN.add(path)
        return spark.read.parquet(path)


_LOCK = threading.Lock()
_RUNS: dict[tuple[str, str, int], LedgerRun] = {}
_WRITTEN: set[str] = set()


def build_enriched(spark: SparkSession, staged: Staged, options: LedgerOptions) -> DataFrame:
    """Joined and enriched collects (ledger rows and lookup rejects) from staged events."""
    collects = classify_collects(staged.events_of(spark, COLLECT))
    terms = publication_terms(staged.events_of(spark, PUBLICATION))
    joined = join_root_publication(spark, collects, terms, options)
    logs = staged.events(spark).where(F.col("event_type").isin(CURRENCY, TREASURY,
                                                               TREASURY_FEE))
    return enrich(joined, staged.events_of(spark, CURRENCY),
                  staged.events_of(spark, TREASURY), staged.events_of(spark, TREASURY_FEE),
                  options, log_spans(logs))


def run_ledger(spark: SparkSession, folder: str, options: LedgerOptions | None = None
               ) -> LedgerRun:
    """Stage ``folder`` and write the enriched facts and the ledger (once per application and state of the folder)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), folder_version(spark, folder))
    with _LOCK:
        if options is None and key in _RUNS:
            return _RUNS[key]
    staged = stage(spark, folder)
    run = LedgerRun(staged, new_run_dir(spark, "ledger"))
    build_enriched(spark, staged, options or LedgerOptions()).write.parquet(f"{run.run_dir}/enriched")
    to_ledger(run.enriched(spark)).write.parquet(f"{run.run_dir}/ledger")
    if options is None:
        with _LOCK:
            _RUNS[key] = run
    return run


def fee_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The fee ledger of the snapshot and the whole topic in ``folder``."""
    return run_ledger(spark, folder).ledger(spark)


def lookup_rejects(spark: SparkSession, folder: str, enriched: DataFrame,
                   options: LedgerOptions | None = None) -> DataFrame:
    """Rejects of joined collects whose lookups failed, with the raw record text.

    The record text is fetched from the topic by (partition, offset); the rejected keys
    are broadcast when their count is within the limit, so the topic is only scanned.
    """
    limit = (options or LedgerOptions()).broadcast_limit
    keys = enriched.where(F.col("reject_reason").isNotNull()).select(
        "reject_reason", "topic_partition", "topic_offset")
    topic = read_table(spark, folder, TOPIC_TABLE).select(
        F.col("topic_partition").cast("int").alias("topic_partition"),
        F.col("topic_offset").cast("bigint").alias("topic_offset"),
        F.col("value").alias("record"))
    found = topic.join(maybe_broadcast(keys, limit), ["topic_partition", "topic_offset"])
    return (found.dropDuplicates(["topic_partition", "topic_offset"])
            .select("reject_reason", "record", F.lit(TOPIC_TABLE).alias("source"),
                    "topic_partition", "topic_offset"))


def fee_ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every record kept out of the ledger for a fault, with the first reason."""
    return run_ledger(spark, folder).rejects(spark)


__all__ = ["LedgerOptions", "classify_collects", "publication_terms", "join_root_publication",
           "latest_currency", "log_spans", "enrich", "to_ledger", "run_ledger", "fee_ledger",
           "fee_ledger_rejects", "lookup_rejects"]
