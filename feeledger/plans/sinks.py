"""Writing the batch ledger into the two keyed sinks.

Each sink is a ``KeyedTable`` that starts as a copy of the sink's current contents
(``ledger_target``). The first sink keeps existing keys (first write wins), the second
replaces them (last write wins, the block number written from the block number).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.constants import LEDGER_DDL, LEDGER_KEY, LEDGER_NAMES, LEDGER_TARGET, REPLAY_STEPS, SINK_BATCH_ROWS
from feeledger.operators.sinks import INSERT_IF_ABSENT, UPSERT, KeyedTable, fan_out, with_retries
from feeledger.plans.ledger import fee_ledger
from feeledger.session import new_run_dir
from feeledger.sources.tables import read_table

MODES = (INSERT_IF_ABSENT, UPSERT)


def current_target(spark: SparkSession, folder: str) -> DataFrame:
    """The sink's current rows, one per key (rows sharing a key are copies)."""
    return (read_table(spark, folder, LEDGER_TARGET).select(*LEDGER_NAMES)
            .dropDuplicates(list(LEDGER_KEY)))


def ledger_sink(spark: SparkSession, path: str, mode: str, initial: DataFrame | None = None) -> KeyedTable:
    """The sink at ``path``; a new one starts with the rows of ``initial``."""
    table = KeyedTable(spark, path, LEDGER_KEY, LEDGER_DDL, mode)
    if initial is not None and not table.exists():
        table.write(initial)
    return table


def _single_sink(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    table = ledger_sink(spark, f"{new_run_dir(spark, 'sink')}/{mode}", mode, current_target(spark, folder))
    table.write(fee_ledger(spark, folder), batch=0)
    return table.read()


def sink_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The first sink after writing the fresh ledger: existing keys keep their rows."""
    return _single_sink(spark, folder, INSERT_IF_ABSENT)


def sink_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The second sink after writing the fresh ledger: existing keys are replaced."""
    return _single_sink(spark, folder, UPSERT)


def land_ledger(rows: DataFrame, path: str, rows_per_batch: int = SINK_BATCH_ROWS) -> None:
    """Write ledger rows as files of at most ``rows_per_batch`` rows, each a batch for sinks."""
    rows.coalesce(8).write.option("maxRecordsPerFile", rows_per_batch).parquet(path)


def feed_sinks(spark: SparkSession, landed: str, progress: str,
               sinks: dict[str, Callable[[DataFrame, int], None]], files_at_once: int = 1) -> None:
    """Send every landed batch to each sink, each at its own pace.

    A sink is a function of rows and batch number. With ``files_at_once`` it gets that many landed
    files in one call and writes them side by side; no key may be in two of them. It has its own checkpoint below
    ``progress``, so that a sink that failed goes on with the batch it failed in, while the
    others don't see that batch again. A batch has a few retries; if they are used up, the
    other sinks are still fed, and then the error is raised.
    """
    def feed(name: str, sink: Callable[[DataFrame, int], None]) -> None:
        def write(rows: DataFrame, batch: int) -> None:
            with_retries(lambda: sink(rows, batch))

        source = spark.readStream.schema(LEDGER_DDL).option("maxFilesPerTrigger", files_at_once).parquet(landed)
        (source.writeStream.foreachBatch(write).option("checkpointLocation", f"{progress}/{name}")
         .trigger(availableNow=True).start().awaitTermination())

    fan_out({name: (lambda n=name, s=sink: feed(n, s)) for name, sink in sinks.items()}, retries=0)


def sink_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Both sinks after sending every ledger row to each, in batches of their own pace.

    A call writes up to ``REPLAY_STEPS`` batches at once, each as files of its own with at most
    ``SINK_BATCH_ROWS`` rows, so that the calls' fixed costs stay small.
    """
    run = new_run_dir(spark, "sink-fanout")
    initial = current_target(spark, folder)
    tables = {mode: ledger_sink(spark, f"{run}/{mode}", mode, initial) for mode in MODES}
    land_ledger(fee_ledger(spark, folder), f"{run}/ledger")
    writers = {mode: partial(table.write, rows_per_file=SINK_BATCH_ROWS) for mode, table in tables.items()}
    feed_sinks(spark, f"{run}/ledger", f"{run}/progress", writers, REPLAY_STEPS)
    parts = [table.read().select(F.lit(mode).alias("sink"), *LEDGER_NAMES) for mode, table in tables.items()]
    return parts[0].unionByName(parts[1])
