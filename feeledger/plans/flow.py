"""The ledger's intermediate tables, each as its own query.

These expose what every step of the flow produces (parsed envelopes, rejects, identities,
dedup survivors, fee terms, joins and lookups) so each step can be inspected and tested
on its own. All read the staged tables of ``plans.staging`` or the enriched facts of
``plans.ledger``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.constants import (
    BAD_ENVELOPE,
    COLLECT,
    CURRENCY,
    PUBLICATION,
    TREASURY,
    TREASURY_FEE,
)
from feeledger.operators.envelopes import FREE, OK, REJECTED, data_json, parse_events
from feeledger.operators.joins import DEFAULT_BROADCAST_LIMIT
from feeledger.plans.ledger import classify_collects, run_ledger
from feeledger.plans.staging import Staged, stage
from feeledger.session import new_run_dir
from feeledger.sources.history import read_history_live, with_arrival_seq
from feeledger.sources.ordering import arrival_key
from feeledger.sources.snapshot import snapshot_scan as read_snapshot_publications
from feeledger.sources.snapshot import snapshot_to_events as read_snapshot_envelopes
from feeledger.sources.topic import event_source as read_event_source
from feeledger.streaming.visibility import number_seen

REJECT_COLUMNS = ("reject_reason", "record", "source", "topic_partition", "topic_offset")
LOG_NAMES = {CURRENCY: "currency", TREASURY: "treasury", TREASURY_FEE: "treasury_fee"}


def event_source(spark: SparkSession, folder: str, start) -> DataFrame:
    """The landed topic read from a start position, which must be given."""
    return read_event_source(spark, folder, start)


def whole_event_source(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic read from its earliest row."""
    return event_source(spark, folder, start=-1)


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Paid publications of the snapshot (the change logs are read whole elsewhere)."""
    return read_snapshot_publications(spark, folder)


def snapshot_to_events(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows as topic-style envelopes (type, value)."""
    return read_snapshot_envelopes(spark, folder).select("type", "value")


def union_history_live(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot envelopes and topic rows in one table, with a gap-free arrival_seq."""
    merged = with_arrival_seq(read_history_live(spark, folder))
    return merged.select("origin", "topic_partition", "topic_offset", "value", "arrival_seq")


def parse_events_view(spark: SparkSession, folder: str) -> DataFrame:
    """Valid envelopes: lower-cased type, timestamp in ms and the data object as JSON."""
    merged = with_arrival_seq(read_history_live(spark, folder))
    parsed = parse_events(merged)
    valid = parsed.where(F.coalesce(F.col("reject_reason") != BAD_ENVELOPE, F.lit(True)))
    return valid.select(F.col("event_type").alias("type"), "ts_ms",
                        data_json(F.col("value")).alias("data"), "origin", "topic_partition",
                        "topic_offset", "arrival_seq")


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records rejected before any join, with the first failing check."""
    parsed = stage(spark, folder).parsed(spark)
    return parsed.where(F.col("status") == REJECTED).select(*REJECT_COLUMNS)


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid currency events and paid publications with their normalised fields."""
    staged = stage(spark, folder)
    rows = staged.sequenced(spark).where(
        (F.col("status") == OK) & F.col("event_type").isin(CURRENCY, PUBLICATION))
    is_cur = F.col("event_type") == CURRENCY
    return rows.select(
        "event_type",
        F.when(is_cur, F.col("hash")).alias("transactionHash"),
        F.when(is_cur, F.col("log_index")).alias("logIndex"),
        F.when(~is_cur, F.col("profile_id")).alias("profileId"),
        F.when(~is_cur, F.col("pub_id")).alias("pubId"),
        F.when(is_cur, F.col("currency")).alias("currency"),
        F.when(~is_cur, F.col("pub_type")).alias("pub_type"),
        "arrival_seq")


def event_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Identity of every event that passes validation, free publications included."""
    staged = stage(spark, folder)
    rows = staged.sequenced(spark).where(
        (F.col("status") == OK)
        | ((F.col("status") == FREE) & F.col("profile_id").isNotNull()
           & F.col("pub_id").isNotNull()))
    is_pub = F.col("event_type") == PUBLICATION
    return rows.select(
        "event_type",
        F.when(is_pub, F.col("profile_id")).alias("profile_id"),
        F.when(is_pub, F.col("pub_id")).alias("pub_id"),
        F.when(~is_pub, F.col("hash")).alias("transaction_hash"),
        F.when(~is_pub, F.col("log_index")).alias("log_index"),
        "arrival_seq")


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first occurrence of every identity, with the number of occurrences seen."""
    events = stage(spark, folder).events(spark)
    return events.select(
        "event_type",
        F.col("id_profile_id").alias("profile_id"), F.col("id_pub_id").alias("pub_id"),
        F.col("id_hash").alias("transaction_hash"), F.col("id_log_index").alias("log_index"),
        "origin", "topic_partition", "topic_offset", "n_seen")


#: The columns of each typed table, besides where a row came from.
ROUTED = {
    COLLECT: ("collect", ("profile_id", "pub_id", "root_profile_id", "root_pub_id", "collector", "referral", "hash",
                          "log_index", "tx_index", "block_number", "ts")),
    PUBLICATION: ("publication", ("profile_id", "pub_id", "pub_type", "collect_module", "amount_raw", "currency",
                                  "recipient", "referral_fee", "fee_type", "pointed_profile_id", "pointed_pub_id")),
    CURRENCY: ("currency", ("hash", "log_index", "currency", "decimals", "ts")),
    TREASURY: ("treasury", ("hash", "log_index", "block_number", "tx_index", "new_treasury", "ts")),
    TREASURY_FEE: ("treasury_fee", ("hash", "log_index", "block_number", "tx_index", "new_treasury_fee", "ts")),
}


def write_routed(spark: SparkSession, staged: Staged, path: str) -> dict[str, str]:
    """Write one table per event type, each with the columns of its type only; their paths by name.

    The staged events are stored by type, so that each table reads its own rows.
    """
    found = {}
    for event_type, (name, columns) in ROUTED.items():
        found[name] = f"{path}/{name}"
        (staged.events_of(spark, event_type).select(*columns, "origin", "topic_partition", "topic_offset", "kafka_ts")
         .write.parquet(found[name]))
    return found


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed tables and count their rows; empty tables appear with n = 0."""
    tables = write_routed(spark, stage(spark, folder), new_run_dir(spark, "routed"))
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("routed_type"), "n")
              for name, path in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def arrival_ranks(changes: DataFrame, everything: DataFrame) -> DataFrame:
    """``changes`` with ``arrival_seq``, their place among the rows of ``everything``.

    Every row finds how many changes had arrived by then, without a shuffle; rows are counted
    per such number, and the sums up to a change are its place.
    """
    key = arrival_key()
    with_own = F.struct(key["ts"].alias("ts"), key["part"].alias("part"), (key["off"] + 1).alias("off"))
    placed, numbered = number_seen(everything.select(with_own.alias("until")), changes, "until", DEFAULT_BROADCAST_LIMIT)
    upto = Window.orderBy("_seen")
    sums = placed.groupBy("_seen").count().select("_seen", F.sum("count").over(upto).alias("arrival_seq"))
    # Nothing comes before the first change if no row has the number 0.
    before = sums.select((F.col("_seen") + 1).alias("_number"), "arrival_seq")
    return (numbered.join(before, "_number", "left").withColumn("arrival_seq", F.coalesce("arrival_seq", F.lit(0)))
            .drop("_number", "_ts", "_place"))


def dimension_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change logs of currency decimals, platform address and platform rate."""
    staged = stage(spark, folder)
    logs = staged.events(spark).where(F.col("event_type").isin(*LOG_NAMES))
    name = F.create_map(*[F.lit(x) for kv in LOG_NAMES.items() for x in kv])
    return arrival_ranks(logs, staged.parsed(spark)).select(
        F.try_element_at(name, F.col("event_type")).alias("log"),
        F.col("hash").alias("transaction_hash"), F.col("log_index"),
        "currency", "decimals", "block_number",
        F.col("tx_index").alias("transaction_index"), "new_treasury", "new_treasury_fee",
        F.col("ts").alias("timestamp"), "arrival_seq")


def paid_publications(spark: SparkSession, folder: str) -> DataFrame:
    """First valid occurrence of every paid publication."""
    pubs = stage(spark, folder).events_of(spark, PUBLICATION)
    return pubs.select("profile_id", "pub_id", "pub_type", "collect_module", "origin")


def fee_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded price terms of every paid publication."""
    pubs = stage(spark, folder).events_of(spark, PUBLICATION)
    return pubs.select("profile_id", "pub_id", "amount_raw", "currency", "recipient",
                       "referral_fee")


def fee_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fee scheme of every paid publication."""
    pubs = stage(spark, folder).events_of(spark, PUBLICATION)
    return pubs.select("profile_id", "pub_id", "fee_type")


def classify_collects_view(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated collects with typed ids, original or mirror, and mirror address."""
    collects = classify_collects(stage(spark, folder).events_of(spark, COLLECT))
    return collects.select("collector", "pro_id", "pub_id", "root_pro_id", "root_pub_id",
                           "recipient_type", "blk_num", "hash", "log_idx", "idx", "mirr_addr",
                           "timestamp")


def join_root_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Collects with the terms of their paid root publication."""
    facts = run_ledger(spark, folder).enriched(spark)
    return facts.select("pro_id", "hash", "log_idx", "root_pro_id", "root_pub_id", "pub_type",
                        "amount_raw", "currency", "referral_fee", "fee_type", "origin_addr")


def join_latest_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Joined collects whose currency is registered, with its newest decimals."""
    facts = run_ledger(spark, folder).enriched(spark)
    return facts.where(F.col("decimals").isNotNull()).select(
        "pro_id", "hash", "log_idx", "currency", "decimals")


def asof_treasury(spark: SparkSession, folder: str) -> DataFrame:
    """Platform address in force at each joined collect (null before the first change)."""
    run = run_ledger(spark, folder)
    if not run.staged.events_of(spark, TREASURY).take(1):
        facts = run.enriched(spark).where(F.lit(False))
    else:
        facts = run.enriched(spark)
    return facts.select("pro_id", "hash", "log_idx", "pform_addr")


def asof_treasury_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Platform rate in force at each joined collect; collects before any rate fail."""
    facts = run_ledger(spark, folder).enriched(spark)
    return facts.where(F.col("pform_rate").isNotNull()).select(
        "pro_id", "hash", "log_idx", "pform_rate")


def scale_amount_view(spark: SparkSession, folder: str) -> DataFrame:
    """Prices of joined collects in tokens (negative decimals are rejected)."""
    facts = run_ledger(spark, folder).enriched(spark)
    return facts.where(F.col("amount").isNotNull()).select(
        "pro_id", "hash", "log_idx", "amount_raw", "decimals", "amount")


def split_fees_view(spark: SparkSession, folder: str) -> DataFrame:
    """Platform, re-poster and author shares of every priced collect with a rate."""
    facts = run_ledger(spark, folder).enriched(spark)
    return facts.where(F.col("amount").isNotNull() & F.col("pform_rate").isNotNull()).select(
        "pro_id", "hash", "log_idx", "plt_amount", "mirr_amount", "origin_amount")
