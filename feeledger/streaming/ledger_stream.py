"""The fee ledger as a Structured Streaming query, run for good or at scheduled times.

Both are the same query with the same checkpoint: a scheduled run takes what has landed since
the last one and stops. The checkpoint knows which rows are done, so that a run that was
stopped anywhere goes on with the batch it was in. The snapshot enters in the first batch.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feeledger.constants import LEDGER_NAMES, REPLAY_STEPS, SINK_BATCH_ROWS, SINK_FLUSH_SECONDS, TOPIC_TABLE
from feeledger.operators.sinks import INSERT_IF_ABSENT, UPSERT, Interrupted, fs_exists
from feeledger.plans.sinks import MODES, current_target
from feeledger.session import new_run_dir
from feeledger.sources.snapshot import snapshot_to_events
from feeledger.sources.tables import folder_version, read_table
from feeledger.sources.topic import TOPIC_COLUMNS, TOPIC_DDL, land_for_replay, last_of_steps, replay_stream
from feeledger.streaming.state import (
    AUTHOR_KEY,
    AUTHOR_SUMS,
    HOURLY_KEY,
    HOURLY_SUMS,
    BatchHooks,
    SinkWriter,
    StreamState,
    admitted_events,
    joined_events,
    write_batch,
)
from feeledger.streaming.visibility import enrich_visible

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in at most two partitions a core.

    Each partition opens its state store and a Python worker in every batch, however few rows it
    gets. A query takes the setting over when it starts and keeps it in its checkpoint.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def start_ledger_stream(spark: SparkSession, source: DataFrame, snapshot_folder: str,
                        state_root: str, checkpoint: str, available_now: bool = True,
                        hooks: BatchHooks | None = None,
                        further_sinks: dict[str, SinkWriter] | None = None,
                        steps: DataFrame | None = None) -> StreamingQuery:
    """Start the streaming ledger over ``source`` (topic rows as a stream).

    The sinks start from the current sink table of ``snapshot_folder`` the first time.
    With ``available_now`` the query processes what is there and stops; otherwise it
    triggers every ``SINK_FLUSH_SECONDS`` seconds. ``further_sinks`` (name to function of
    rows and batch id) also get every batch, for instance to write it to a database. For
    ``steps`` see ``StreamState``.

    State lives in Spark's RocksDB store, which is set for the session.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)
    state = StreamState(spark, state_root, further_sinks=further_sinks or {}, steps=steps)
    initial = current_target(spark, snapshot_folder)
    for mode in MODES:
        state.sink(mode, initial)
    # A stream can't be merged with a table, so that the snapshot is landed as files, once.
    landed = state.path("snapshot")
    if not fs_exists(spark, f"{landed}/_SUCCESS"):
        snapshot_to_events(spark, snapshot_folder).write.mode("overwrite").parquet(landed)
    snapshot = spark.readStream.schema(spark.read.parquet(landed).schema).parquet(landed)

    def process(events: DataFrame, batch_id: int) -> None:
        write_batch(state, events, batch_id, hooks)

    writer = (joined_events(admitted_events(source, snapshot)).writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .queryName(f"fee_ledger_{os.path.basename(os.path.dirname(checkpoint.rstrip('/')))}"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{SINK_FLUSH_SECONDS} seconds"))
    with state_partitions(spark):
        return writer.start()


def finish(query: StreamingQuery, state: StreamState) -> None:
    """Wait for the query to end and write down what each batch gave to Spark's state store."""
    query.awaitTermination()
    sizes = [(p.batchId, *p.observedMetrics["admitted"]) for p in query.recentProgress if p.observedMetrics]
    if sizes:
        (state.spark.createDataFrame(sizes, "batch_id int, identities bigint, to_join bigint")
         .write.mode("append").parquet(state.path("store_sizes")))


@dataclass(frozen=True)
class StreamRun:
    """Folders of one replay of the topic through the streaming ledger."""

    root: str
    batches: int

    def state(self, spark: SparkSession) -> StreamState:
        return StreamState(spark, f"{self.root}/state")


_LOCK = threading.Lock()
_RUNS: dict[tuple[str, str, int], StreamRun] = {}


def replay_through_stream(spark: SparkSession, folder: str,
                          rows_per_batch: int = SINK_BATCH_ROWS,
                          stop_in_batch: int | None = None, steps_per_batch: int = 1) -> StreamRun:
    """Replay the landed topic of ``folder`` through the streaming ledger.

    A batch takes ``steps_per_batch`` steps of ``rows_per_batch`` rows at once. The ledger is the
    same as with one step each, but a batch's fixed costs arise less often.
    With ``stop_in_batch`` the query is stopped in that batch (or the last one, if there
    are fewer) after the first sink was written and before the second, then restarted
    from its checkpoint.
    """
    root = new_run_dir(spark, "stream")
    chunks = land_for_replay(read_table(spark, folder, TOPIC_TABLE), f"{root}/landing",
                             rows_per_batch, steps_per_batch)
    steps = None
    if steps_per_batch > 1 and chunks > 1:
        last_of_steps(spark, f"{root}/landing").coalesce(1).write.parquet(f"{root}/steps")
        steps = spark.read.parquet(f"{root}/steps")
    batches = -(-chunks // steps_per_batch)
    run = StreamRun(root, batches)

    def go(hooks: BatchHooks | None = None) -> None:
        finish(start_ledger_stream(spark, replay_stream(spark, f"{root}/landing", steps_per_batch), folder,
                                   f"{root}/state", f"{root}/checkpoint", hooks=hooks, steps=steps), run.state(spark))

    if stop_in_batch is not None:
        target, stopped = max(0, min(stop_in_batch, batches - 1)), []

        def stop(mode: str, batch_id: int) -> None:
            if mode == INSERT_IF_ABSENT and batch_id == target:
                stopped.append(batch_id)
                raise Interrupted(f"stopped in batch {batch_id} between the sinks")
        try:
            go(BatchHooks(after_sink=stop))
        except Exception:
            if not stopped:
                raise
    go()
    return run


def stream_run(spark: SparkSession, folder: str) -> StreamRun:
    """The replay of ``folder`` shared by the stream queries of one application."""
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), folder_version(spark, folder))
    with _LOCK:
        if key not in _RUNS:
            _RUNS[key] = replay_through_stream(spark, folder, steps_per_batch=REPLAY_STEPS)
        return _RUNS[key]


def fee_ledger_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The upsert sink after streaming the snapshot and the whole topic."""
    return stream_run(spark, folder).state(spark).sink(UPSERT).read()


def fee_ledger_restart(spark: SparkSession, folder: str, stop_in_batch: int = 1,
                       rows_per_batch: int = SINK_BATCH_ROWS) -> DataFrame:
    """The upsert sink of a stream stopped between its two sink writes and restarted."""
    run = replay_through_stream(spark, folder, rows_per_batch, stop_in_batch, REPLAY_STEPS)
    return run.state(spark).sink(UPSERT).read()


def stream_join_buffered(spark: SparkSession, folder: str) -> DataFrame:
    """Every collect released by the streaming join, and what released it."""
    released = stream_run(spark, folder).state(spark).read("released")
    return released.select("pro_id", "hash", "log_idx", "root_pro_id", "root_pub_id",
                           "pub_type", "amount_raw", "currency", "referral_fee", "fee_type",
                           "origin_addr", "released_by")


def priced_on_release(state: StreamState) -> DataFrame:
    """Released collects priced with the changes that had arrived when each was released.

    A later change never alters a row, so that this needs no state of its own.
    """
    priced = enrich_visible(state.read("released"), state.read("dims"), "released_at",
                            state.options.broadcast_limit)
    return priced.where(F.col("reject_reason").isNull()).withColumnRenamed("referral_fee", "referralFee")


def stream_dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed ledger rows priced with the change logs known at each release point."""
    return priced_on_release(stream_run(spark, folder).state(spark)).select(*LEDGER_NAMES)


def author_earnings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Author totals kept per micro-batch over the streamed ledger (each key once)."""
    return stream_run(spark, folder).state(spark).totals("author_totals", AUTHOR_KEY, AUTHOR_SUMS)


def platform_revenue_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Platform income per hour of chain time and currency, kept per micro-batch."""
    return stream_run(spark, folder).state(spark).totals("hourly_totals", HOURLY_KEY, HOURLY_SUMS)


def incremental_runs(spark: SparkSession, folder: str, runs: int = 4, state_root: str | None = None,
                     starts: Sequence[datetime] | None = None) -> StreamState:
    """Scheduled runs over consecutive ranges of broker time: ``runs`` equal ones, or one up
    to the first of ``starts`` and one from each of them on.

    Each run lands the topic rows of its range below ``state_root`` and lets the query take
    them as one batch. What has landed is the record of how far the topic was read; what the
    query has finished is in its checkpoint. A later call with the same ``state_root`` first
    finishes what an interrupted one left, then takes only newer rows.
    """
    root = state_root or new_run_dir(spark, "incremental")
    state, landing = StreamState(spark, f"{root}/state"), f"{root}/landing"

    def go() -> None:
        source = spark.readStream.schema(TOPIC_DDL).parquet(landing)
        finish(start_ledger_stream(spark, source, folder, state.root, f"{root}/checkpoint"), state)

    topic = read_table(spark, folder, TOPIC_TABLE).select(*TOPIC_COLUMNS)
    if fs_exists(spark, f"{landing}/_SUCCESS"):
        go()
        # One row for each partition of the topic.
        taken = spark.read.parquet(landing).groupBy("topic_partition").agg(F.max("topic_offset").alias("_taken"))
        topic = (topic.join(F.broadcast(taken), "topic_partition", "left")
                 .where(F.col("_taken").isNull() | (F.col("topic_offset") > F.col("_taken"))).select(*TOPIC_COLUMNS))
    low, high = topic.agg(F.min("kafka_ts"), F.max("kafka_ts")).first()
    if low is None:
        return state
    cuts = [low + (high - low) / runs * i for i in range(1, runs)] if starts is None else list(starts)
    for start, end in zip([None, *cuts], [*cuts, None]):
        rows = topic if start is None else topic.where(F.col("kafka_ts") >= F.lit(start))
        rows = rows if end is None else rows.where(F.col("kafka_ts") < F.lit(end))
        rows.write.mode("append").parquet(landing)
        go()
    return state


def fee_ledger_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The upsert sink after scheduled incremental runs over the whole topic."""
    return incremental_runs(spark, folder).sink(UPSERT).read()


STATE_TABLES = ("released", "dims", "rejects", "lookup_rejects")


def state_sizes(state: StreamState) -> DataFrame:
    """Rows each table and each part of the state store gained in each batch and holds after it.

    Released collects have left the state store, so that it may also lose rows.
    """
    from pyspark.sql import Window

    def named(table: str, added: DataFrame) -> DataFrame:
        return added.select("batch_id", F.lit(table).alias("state_table"), "rows_added")

    counts = {t: state.read(t).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_added")) for t in STATE_TABLES}
    store = state.read("store_sizes")
    left = counts["released"].withColumnRenamed("rows_added", "_left")
    joining = store.join(left, "batch_id", "left").withColumn(
        "rows_added", F.col("to_join") - F.coalesce("_left", F.lit(0)))
    out = named("identities", store.withColumnRenamed("identities", "rows_added")).unionByName(
        named("publications_and_waiting", joining))
    for table, added in counts.items():
        out = out.unionByName(named(table, added))
    running = Window.partitionBy("state_table").orderBy("batch_id")
    return out.withColumn("rows_total", F.sum("rows_added").over(running))


def stream_state_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of the streaming ledger's state per micro-batch, to watch the join state."""
    return state_sizes(stream_run(spark, folder).state(spark))
