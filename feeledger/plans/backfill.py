"""Put a stretch of chain time right in the ledger sink after a fix."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.constants import COLLECT, LEDGER_KEY, LEDGER_NAMES
from feeledger.operators.sinks import UPSERT, KeyedTable
from feeledger.plans.ledger import run_ledger
from feeledger.plans.sinks import current_target, ledger_sink
from feeledger.session import new_run_dir

FROM, TO = datetime(2022, 12, 1, tzinfo=timezone.utc), datetime(2023, 1, 1, tzinfo=timezone.utc)


def corrected(target: DataFrame, fresh: DataFrame, collects: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """``target`` with the keys of the period [start, end) taken from ``fresh``.

    A key belongs to the period if its row in either table does. Without a fresh row it goes
    if ``collects`` (hash, log_idx) knows the collect, and stays if the topic has forgotten it.
    """
    def within(side: str) -> Column:
        at = F.col(f"{side}.timestamp")
        return F.coalesce((at >= int(start.timestamp())) & (at < int(end.timestamp())), F.lit(False))

    key = list(LEDGER_KEY)
    both = (target.select(*key, F.struct(*LEDGER_NAMES).alias("old"))
            .join(fresh.select(*key, F.struct(*LEDGER_NAMES).alias("new")), key, "full")
            .withColumn("affected", within("old") | within("new")))
    kept = both.where(F.col("affected") | F.col("old").isNotNull())
    orphans = kept.where(F.col("affected") & F.col("new").isNull()).select(*key)
    wrong = orphans.join(collects.select("hash", "log_idx"), ["hash", "log_idx"], "left_semi")
    row = F.when(F.col("affected"), F.coalesce("new", "old")).otherwise(F.col("old"))
    return kept.join(wrong, key, "left_anti").select(row.alias("row")).select("row.*")


def backfill(spark: SparkSession, folder: str, sink: KeyedTable, start: datetime = FROM, end: datetime = TO) -> None:
    """Recompute the period and replace the sink's contents at once; a run that fails changes nothing."""
    run = run_ledger(spark, folder)
    collects = run.staged.events_of(spark, COLLECT).select("hash", F.col("log_index").alias("log_idx"))
    sink.replace(corrected(sink.read(), run.ledger(spark), collects, start, end))


def ledger_backfill(spark: SparkSession, folder: str, start: datetime = FROM, end: datetime = TO) -> DataFrame:
    """A copy of the current sink table after December 2022, or another period, was put right."""
    sink = ledger_sink(spark, f"{new_run_dir(spark, 'backfill')}/sink", UPSERT, current_target(spark, folder))
    backfill(spark, folder, sink, start, end)
    return sink.read()
