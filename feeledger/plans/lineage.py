"""Which source records stand behind every ledger row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.constants import CURRENCY, PUBLICATION, TREASURY, TREASURY_FEE
from feeledger.operators.joins import asof_lookup, latest_per_key, maybe_broadcast
from feeledger.plans.ledger import run_ledger
from feeledger.sources.ordering import newest_first_rank


def lineage(facts: DataFrame, publications: DataFrame, currencies: DataFrame, treasuries: DataFrame,
            rates: DataFrame) -> DataFrame:
    """The records of collect, publication, currency, platform address and rate per ledger row.

    The lookups are those of the ledger, with the record's place as their value: changes rank
    by time, then by arrival, which no two records share.
    """
    newest = newest_first_rank(F.col("ts"))
    rows = facts.select("pro_id", "hash", "log_idx", "root_pro_id", "root_pub_id", "currency", "blk_num", "idx",
                        F.col("topic_partition").alias("collect_partition"), F.col("topic_offset").alias("collect_offset"))
    publication = publications.select(
        F.col("profile_id").alias("root_pro_id"), F.col("pub_id").alias("root_pub_id"), F.col("origin").alias("pub_origin"),
        F.col("topic_partition").alias("pub_partition"), F.col("topic_offset").alias("pub_offset"))
    currency = latest_per_key(currencies, ["currency"], ["hash", "log_index"], newest).withColumnsRenamed(
        {"hash": "currency_hash", "log_index": "currency_log_idx"})
    rows = rows.join(publication, ["root_pro_id", "root_pub_id"]).join(maybe_broadcast(currency), "currency")
    for name, log in (("treasury", treasuries), ("fee", rates)):
        places = {"hash": f"{name}_hash", "log_index": f"{name}_log_idx"}
        rows = asof_lookup(rows, log.withColumnsRenamed(places), "blk_num", "idx", "block_number", "tx_index", newest,
                           list(places.values()))
    return rows.select("pro_id", "hash", "log_idx", "collect_partition", "collect_offset", "pub_origin", "pub_partition",
                       "pub_offset", "currency_hash", "currency_log_idx", "treasury_hash", "treasury_log_idx", "fee_hash",
                       "fee_log_idx")


def ledger_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Audit trail of the ledger, one row per ledger row."""
    run = run_ledger(spark, folder)
    booked = run.enriched(spark).where(F.col("reject_reason").isNull())
    return lineage(booked, *[run.staged.events_of(spark, t) for t in (PUBLICATION, CURRENCY, TREASURY, TREASURY_FEE)])
