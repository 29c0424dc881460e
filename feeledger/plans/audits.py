"""Data-quality and operational views of the ledger's inputs and outputs.

Duplicates with conflicting content, history/live overlap, topic health, late rows,
the waiting join state, accounting of every collect record, change-log periods, the
currency registry, skew on the join key, and checks of the sink against a fresh run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.constants import (
    BAD_ENVELOPE,
    COLLECT,
    CURRENCY,
    LEDGER_KEY,
    LEDGER_NAMES,
    LEDGER_TARGET,
    PUBLICATION,
    PUBLICATION_SNAPSHOT,
    TREASURY,
    TREASURY_FEE,
)
from feeledger.functions.numbers import scale_to_double
from feeledger.operators.envelopes import FREE, OK, REJECTED
from feeledger.functions.numbers import utc_date
from feeledger.operators.joins import (
    BlockRanges,
    LogSpan,
    change_periods,
    heavy_keys,
    maybe_broadcast,
    salted_join,
    span_of,
)
from feeledger.operators.terms import is_paid
from feeledger.plans.ledger import (
    LedgerOptions,
    classify_collects,
    latest_currency,
    run_ledger,
)
from feeledger.plans.staging import stage
from feeledger.sources.ordering import arrival_key, newest_first_rank
from feeledger.sources.tables import read_table

IDENTITY_OUT = ("event_type", "profile_id", "pub_id", "transaction_hash", "log_index")


def _content(event_type: Column) -> Column:
    """The typed values the ledger uses from an event, per event type."""
    mirror = ~((F.col("profile_id") == F.col("root_profile_id"))
               & (F.col("pub_id") == F.col("root_pub_id")))
    # As classified: the referral only counts for mirror collects.
    collect = F.struct("collector", "profile_id", "pub_id", "root_profile_id", "root_pub_id",
                       "block_number", "hash", "log_index", "tx_index",
                       F.when(mirror, F.col("referral")).alias("mirr_addr"), "ts")
    publication = F.struct("collect_module", "payload")
    log = F.struct("currency", "decimals", "block_number", "tx_index", "new_treasury",
                   "new_treasury_fee", "ts")
    as_text = {COLLECT: F.to_json(collect), PUBLICATION: F.to_json(publication)}
    return (F.when(event_type == COLLECT, as_text[COLLECT])
            .when(event_type == PUBLICATION, as_text[PUBLICATION])
            .otherwise(F.to_json(log)))


def _passing(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences that pass validation, free publications with a valid key included."""
    parsed = stage(spark, folder).parsed(spark)
    ok = (F.col("status") == OK) | ((F.col("status") == FREE) & F.col("profile_id").isNotNull()
                                    & F.col("pub_id").isNotNull())
    is_pub = F.col("event_type") == PUBLICATION
    return (parsed.where(ok)
            .withColumn("_content", _content(F.col("event_type")))
            .withColumn("_id_profile", F.when(is_pub, F.col("profile_id")))
            .withColumn("_id_pub", F.when(is_pub, F.col("pub_id")))
            .withColumn("_id_hash", F.when(~is_pub, F.col("hash")))
            .withColumn("_id_log", F.when(~is_pub, F.col("log_index"))))


def _identity_select(df: DataFrame) -> list[Column]:
    return [F.col("event_type"), F.col("_id_profile").alias("profile_id"),
            F.col("_id_pub").alias("pub_id"), F.col("_id_hash").alias("transaction_hash"),
            F.col("_id_log").alias("log_index")]


ID_KEYS = ["event_type", "_id_profile", "_id_pub", "_id_hash", "_id_log"]


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Identities sent more than once with different content."""
    rows = _passing(spark, folder)
    agg = rows.groupBy(*ID_KEYS).agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_distinct("_content").alias("n_variants"))
    return agg.where(F.col("n_variants") >= 2).select(
        *_identity_select(agg), "n_occurrences", "n_variants",
        F.lit(True).alias("first_is_kept"))


def snapshot_topic_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Identities present in both snapshot and topic, and whether the contents agree."""
    rows = _passing(spark, folder)
    snap = F.col("origin") == "snapshot"
    topic = F.col("origin") == "topic"
    agg = rows.groupBy(*ID_KEYS).agg(
        F.count(F.when(snap, 1)).alias("_n_snap"),
        F.count(F.when(topic, 1)).alias("n_topic"),
        F.min_by(F.col("_content"), F.when(snap, arrival_key())).alias("_snap_first"),
        F.min(F.when(topic, F.col("_content"))).alias("_topic_min"),
        F.max(F.when(topic, F.col("_content"))).alias("_topic_max"))
    both = agg.where((F.col("_n_snap") > 0) & (F.col("n_topic") > 0))
    agree = (F.col("_topic_min") == F.col("_topic_max")) & (F.col("_topic_min") == F.col("_snap_first"))
    return both.select(*_identity_select(both), "n_topic",
                       F.coalesce(agree, F.lit(False)).alias("agree"))


def topic_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per UTC day and event type (or bad_envelope) on the topic."""
    parsed = stage(spark, folder).parsed(spark).where(F.col("origin") == "topic")
    kind = F.when(F.col("reject_reason") == BAD_ENVELOPE, F.lit(BAD_ENVELOPE)).otherwise(
        F.col("event_type"))
    return (parsed.select(utc_date(F.unix_seconds("kafka_ts")).alias("day"), kind.alias("kind"),
                          "topic_partition", "topic_offset")
            .groupBy("day", "kind").agg(
                F.count(F.lit(1)).alias("n"),
                F.count_distinct("topic_partition", "topic_offset").alias("n_distinct")))


def late_arrivals(spark: SparkSession, folder: str, lag_seconds: int = 3600) -> DataFrame:
    """First occurrences of collects that reached the topic more than L seconds late."""
    collects = stage(spark, folder).events_of(spark, COLLECT)
    lag_us = F.unix_micros(F.col("kafka_ts")) - F.col("ts") * F.lit(1000000)
    return (collects.where(lag_us > F.lit(lag_seconds * 1000000))
            .select(F.col("hash"), F.col("log_index").alias("log_idx"),
                    F.col("ts").alias("timestamp"), "kafka_ts",
                    (lag_us / F.lit(1000000)).cast("bigint").alias("lag_s")))


def waiting_collects(spark: SparkSession, folder: str,
                     options: LedgerOptions | None = None) -> DataFrame:
    """Valid, deduplicated collects whose root has no paid publication; they wait forever.

    root_state tells why: 'free' (a valid occurrence exists but is not paid), 'rejected'
    (occurrences exist but all were rejected) or 'absent'.
    """
    options = options or LedgerOptions()
    staged = stage(spark, folder)
    collects = classify_collects(staged.events_of(spark, COLLECT))
    paid = staged.events_of(spark, PUBLICATION).select(
        F.col("profile_id").alias("_pk"), F.col("pub_id").alias("_pu"))
    heavy = heavy_keys(spark, collects, ["root_pro_id", "root_pub_id"],
                       options.heavy_min_rows)
    heavy = heavy if heavy.take(1) else None
    waiting = salted_join(collects, paid, ["root_pro_id", "root_pub_id"], ["_pk", "_pu"],
                          heavy, options.salts, ["hash", "log_idx"], how="left_anti")
    parsed = staged.parsed(spark).where(
        (F.col("event_type") == PUBLICATION) & F.col("profile_id").isNotNull()
        & F.col("pub_id").isNotNull())
    snapshot_free = read_table(spark, folder, PUBLICATION_SNAPSHOT).where(
        ~is_paid(F.col("collectModule"))).select(
        F.col("profileId").try_cast("int").alias("profile_id"), F.col("pubId").alias("pub_id"),
        F.lit(FREE).alias("status"))
    states = (parsed.select("profile_id", "pub_id", "status").unionByName(snapshot_free)
              .groupBy(F.col("profile_id").alias("root_pro_id"),
                       F.col("pub_id").alias("root_pub_id"))
              .agg(F.max(F.when(F.col("status") == FREE, 1).otherwise(0)).alias("_free"),
                   F.max(F.when(F.col("status") == REJECTED, 1).otherwise(0)).alias("_rej")))
    out = waiting.join(states, ["root_pro_id", "root_pub_id"], "left")
    state = (F.when(F.col("_free") == 1, F.lit("free"))
             .when(F.col("_rej") == 1, F.lit("rejected")).otherwise(F.lit("absent")))
    return out.select("hash", "log_idx", "pro_id", "pub_id", "root_pro_id", "root_pub_id",
                      "timestamp", state.alias("root_state"))


def free_root_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting collects per free or missing root publication."""
    waiting = waiting_collects(spark, folder)
    return waiting.groupBy("root_pro_id", "root_pub_id").agg(
        F.first("root_state").alias("root_state"),
        F.count(F.lit(1)).alias("n_waiting"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def row_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Every collect record of the topic in exactly one outcome, with counts."""
    run = run_ledger(spark, folder)
    parsed = run.staged.parsed(spark).where(
        (F.col("origin") == "topic") & (F.col("raw_type") == COLLECT))
    counts = parsed.agg(
        F.count(F.when(F.col("status") == REJECTED, 1)).alias("rejected_before_dedup"),
        F.count(F.when(F.col("status") == OK, 1)).alias("_valid"))
    kept = run.staged.events_of(spark, COLLECT).agg(F.count(F.lit(1)).alias("_kept"))
    enriched = run.enriched(spark).agg(
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected_after_join"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("ledger"),
        F.count(F.lit(1)).alias("_joined"))
    row = counts.crossJoin(kept).crossJoin(enriched)
    row = (row.withColumn("duplicate", F.col("_valid") - F.col("_kept"))
           .withColumn("waiting", F.col("_kept") - F.col("_joined")))
    outcomes = ["rejected_before_dedup", "duplicate", "waiting", "rejected_after_join", "ledger"]
    stacked = F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"),
                                           F.col(o).cast("bigint").alias("n"))
                                  for o in outcomes]))
    return row.select(stacked.alias("_o")).select("_o.outcome", "_o.n")


def root_collect_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Collects per root publication and its share of all collects (join-key skew)."""
    collects = classify_collects(stage(spark, folder).events_of(spark, COLLECT))
    per_root = collects.groupBy("root_pro_id", "root_pub_id").agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.count(F.when(F.col("recipient_type") == 1, 1)).alias("n_mirror"))
    total = collects.agg(F.count(F.lit(1)).alias("_total"))
    return (per_root.crossJoin(F.broadcast(total))
            .select("root_pro_id", "root_pub_id", "n_collects", "n_mirror",
                    (F.col("n_collects") / F.col("_total")).alias("share")))


def heavy_hitter_roots(spark: SparkSession, folder: str, k: int = 20,
                       max_items_tracked: int = 10000) -> DataFrame:
    """Approximate top-k root publications by collect count, in bounded memory.

    Uses the frequent-items sketch behind ``approx_top_k``: every task keeps at most
    ``max_items_tracked`` counters, and sketches merge map-side, so memory does not grow
    with the number of publications. Keys are packed into one bigint.
    """
    collects = stage(spark, folder).events_of(spark, COLLECT)
    packed = collects.select(
        (F.col("root_profile_id").cast("bigint") * F.lit(4294967296)
         + F.col("root_pub_id").cast("bigint")).alias("_key"))
    top = packed.agg(F.expr(f"approx_top_k(_key, {int(k)}, {int(max_items_tracked)})")
                     .alias("_top"), F.count(F.lit(1)).alias("_total"))
    items = top.select(F.explode("_top").alias("_i"), "_total")
    # The sketch always returns k items; roots estimated below N / (2k) are not heavy.
    items = items.where(F.col("_i.count") >= F.col("_total") / F.lit(2 * int(k)))
    key = F.col("_i.item")
    return items.select(F.floor(key / F.lit(4294967296)).cast("int").alias("root_pro_id"),
                        F.pmod(key, F.lit(4294967296)).cast("int").alias("root_pub_id"),
                        F.col("_i.count").cast("bigint").alias("n_est"))


def _periods(spark: SparkSession, folder: str, event_type: str, value_col: str,
             out_col: str) -> DataFrame:
    staged = stage(spark, folder)
    log = staged.events_of(spark, event_type)
    span = LogSpan(*log.agg(span_of("block_number").alias("s")).first().s)
    periods = change_periods(log.withColumnRenamed(value_col, out_col), "block_number", "tx_index",
                             newest_first_rank(F.col("ts")), [out_col], BlockRanges.over(span))
    return periods.select(
        F.col("_from.b").alias("from_block"), F.col("_from.t").cast("int").alias("from_tx"),
        F.col("_to.b").alias("to_block"), F.col("_to.t").cast("int").alias("to_tx"), out_col)


def treasury_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The platform address a collect gets at each treasury change position onwards."""
    return _periods(spark, folder, TREASURY, "new_treasury", "pform_addr")


def fee_rate_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The platform rate a collect gets at each rate change position onwards."""
    return _periods(spark, folder, TREASURY_FEE, "new_treasury_fee", "pform_rate")


def currency_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Current decimals of every registered currency and its registration history."""
    log = stage(spark, folder).events_of(spark, CURRENCY)
    stats = log.groupBy("currency").agg(F.count(F.lit(1)).alias("n_registrations"),
                                        F.min("ts").alias("first_ts"),
                                        F.max("ts").alias("last_ts"))
    return latest_currency(log).join(stats, "currency").select(
        "currency", "decimals", "n_registrations", "first_ts", "last_ts")


def unregistered_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Currencies priced by paid publications but never registered, with their cost."""
    run = run_ledger(spark, folder)
    terms = run.staged.events_of(spark, PUBLICATION)
    registered = run.staged.events_of(spark, CURRENCY).select("currency").distinct()
    missing = terms.join(registered, "currency", "left_anti")
    pubs = missing.groupBy("currency").agg(F.count(F.lit(1)).alias("n_publications"))
    collects = (run.enriched(spark).join(registered, "currency", "left_anti")
                .groupBy("currency").agg(F.count(F.lit(1)).alias("n_collects")))
    return (pubs.join(collects, "currency", "left")
            .select("currency", "n_publications",
                    F.coalesce(F.col("n_collects"), F.lit(0).cast("bigint")).alias("n_collects")))


def fee_change_block_collects(spark: SparkSession, folder: str) -> DataFrame:
    """Joined collects in the same block as a platform rate change, and on which side."""
    run = run_ledger(spark, folder)
    changes = run.staged.events_of(spark, TREASURY_FEE).select(
        F.col("block_number").alias("blk_num"), F.col("tx_index").alias("change_tx")).distinct()
    facts = run.enriched(spark).select("pro_id", "hash", "log_idx", "blk_num", "idx",
                                       "pform_rate")
    pairs = facts.join(maybe_broadcast(changes), "blk_num")
    side = F.when(F.col("idx") < F.col("change_tx"), F.lit("before")).otherwise(
        F.lit("at_or_after"))
    return pairs.select("pro_id", "hash", "log_idx", "blk_num", "idx", "change_tx",
                        side.alias("side"), "pform_rate")


def publication_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Price list of every paid publication in tokens."""
    staged = stage(spark, folder)
    pubs = staged.events_of(spark, PUBLICATION).drop("decimals")
    decimals = latest_currency(staged.events_of(spark, CURRENCY))
    out = pubs.join(maybe_broadcast(decimals), "currency", "left")
    return out.select("profile_id", "pub_id", "pub_type", "fee_type", "currency", "decimals",
                      scale_to_double(F.col("amount_raw"), F.col("decimals")).alias("price"),
                      "referral_fee", "recipient")


def dedup_expiring(spark: SparkSession, folder: str) -> DataFrame:
    """Collect occurrences admitted by the seven-day expiring dedup."""
    from feeledger.operators.dedup import expiring

    parsed = stage(spark, folder).parsed(spark)
    occ = parsed.where((F.col("status") == OK) & (F.col("event_type") == COLLECT)
                       & (F.col("origin") == "topic")).select(
        "hash", F.col("log_index").alias("log_idx"), "topic_partition", "topic_offset",
        "kafka_ts")
    admitted = expiring(occ, ["hash", "log_idx"], "kafka_ts",
                        ["kafka_ts", "topic_partition", "topic_offset"])
    return admitted.select("hash", "log_idx", "topic_partition", "topic_offset", "kafka_ts")


def dedup_expiring_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted occurrences that are not the first of their identity.

    An identity has at most one admission per retention period, so the window below
    holds a bounded number of rows per identity.
    """
    admitted = dedup_expiring(spark, folder)
    w = Window.partitionBy("hash", "log_idx").orderBy("kafka_ts", "topic_partition",
                                                      "topic_offset")
    ranked = admitted.withColumn("_n", F.row_number().over(w)).withColumn(
        "first_kafka_ts", F.first("kafka_ts").over(w))
    return ranked.where(F.col("_n") > 1).select(
        "hash", "log_idx", "topic_partition", "topic_offset", "kafka_ts", "first_kafka_ts")


def _target(spark: SparkSession, folder: str) -> DataFrame:
    """The sink's current rows, one per key (copies of a key are identical)."""
    target = read_table(spark, folder, LEDGER_TARGET).select(*LEDGER_NAMES)
    return target.dropDuplicates(list(LEDGER_KEY))


def ledger_blk_num_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Sink rows whose block number holds the log index, with the true block number."""
    suspects = read_table(spark, folder, LEDGER_TARGET).where(
        F.col("blk_num") == F.col("log_idx")).select("pro_id", "hash", "log_idx", "blk_num")
    suspects = suspects.dropDuplicates(list(LEDGER_KEY))
    collects = stage(spark, folder).events_of(spark, COLLECT).select(
        "hash", F.col("log_index").alias("log_idx"),
        F.col("block_number").alias("corrected_blk_num"))
    return (suspects.join(collects, ["hash", "log_idx"])
            .where(F.col("corrected_blk_num") != F.col("blk_num"))
            .select("pro_id", "hash", "log_idx", "blk_num", "corrected_blk_num"))


def ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every key of the sink and of a fresh ledger: new, same, changed, orphan."""
    fresh = run_ledger(spark, folder).ledger(spark)
    target = _target(spark, folder)
    others = [c for c in LEDGER_NAMES if c not in LEDGER_KEY]
    t = target.select(*LEDGER_KEY, F.struct(*others).alias("_t"), F.lit(True).alias("_in_t"))
    f = fresh.select(*LEDGER_KEY, F.struct(*others).alias("_f"), F.lit(True).alias("_in_f"))
    both = t.join(f, list(LEDGER_KEY), "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_t.{c}").eqNullSafe(F.col(f"_f.{c}")), F.lit(c))
                  for c in others]),
        lambda x: x.isNotNull())
    status = (F.when(F.col("_in_t").isNull(), F.lit("new"))
              .when(F.col("_in_f").isNull(), F.lit("orphan"))
              .when(F.size(diffs) == 0, F.lit("same")).otherwise(F.lit("changed")))
    return both.select(*LEDGER_KEY, status.alias("status"),
                       F.when(status == "changed", diffs)
                       .otherwise(F.array().cast("array<string>")).alias("diff_columns"))
