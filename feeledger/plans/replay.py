"""Replaying collects that failed a lookup because a change-log row came too late.

A streamed collect can only use change-log rows that arrived before it. Those rejected
then for a missing currency, treasury or rate are priced again once the logs are
complete; the ones that now pass produce the ledger rows they earn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.constants import (
    CURRENCY,
    NO_CURRENCY,
    NO_FEE,
    NO_TREASURY_LOG,
    TREASURY,
    TREASURY_FEE,
)
from feeledger.plans.ledger import LedgerOptions, run_ledger, to_ledger
from feeledger.streaming.visibility import enrich_visible

REPLAYABLE = (NO_CURRENCY, NO_TREASURY_LOG, NO_FEE)
LAST_PARTITION = 2**15 - 1  # after every partition of a topic


def arrived_by_own_time() -> F.Column:
    """Arrival bound of a collect: every change-log row whose broker time is at most the
    collect's (snapshot rows always qualify)."""
    return F.struct(F.lit(1).alias("src"),
                    F.unix_micros(F.col("kafka_ts")).alias("ts"),
                    F.lit(LAST_PARTITION).alias("part"),
                    F.lit(0).cast("bigint").alias("off"))


def reject_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of collects rejected under arrival-bounded lookups that now pass."""
    run = run_ledger(spark, folder)
    logs = run.staged.events(spark).where(
        F.col("event_type").isin(CURRENCY, TREASURY, TREASURY_FEE))
    full = run.enriched(spark)
    bounded = enrich_visible(full.withColumn("_bound", arrived_by_own_time()), logs,
                             "_bound", LedgerOptions().broadcast_limit)
    replayable = bounded.where(F.col("reject_reason").isin(*REPLAYABLE)).select(
        "pro_id", "hash", "log_idx")
    ledger = to_ledger(full)
    return ledger.join(replayable, ["pro_id", "hash", "log_idx"], "left_semi").select(
        *ledger.columns)
