"""Parse the inputs once and keep the result as tables in the work folder.

Every ledger job starts from the same two tables:

* ``parsed``: one row per record of the snapshot and the topic, typed and validated,
  with ``status`` (ok, free, rejected) and the first ``reject_reason``. Raw text is
  kept only for rejected rows. Partitioned by ``status``.
* ``events``: the first occurrence of every identity among ``ok`` rows, with
  ``n_seen``. Partitioned by ``event_type`` so each consumer reads only its type.

Writing them cuts the lineage (a lost executor recomputes from these files, not from
the raw JSON) and lets later size checks read a few small files. Within one Spark
application, staging of the same input folder is done once and shared.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.dedup import first_wins
from feeledger.operators.envelopes import EVENT_COLUMNS, IDENTITY_COLUMNS, OK, parse_events
from feeledger.session import new_run_dir
from feeledger.constants import TOPIC_TABLE
from feeledger.sources.history import union_history_live, with_arrival_seq
from feeledger.sources.snapshot import snapshot_to_events
from feeledger.sources.tables import folder_version, read_table
from feeledger.sources.ordering import ARRIVAL_COLUMNS

CARRIED = ("origin", "source", "topic_partition", "topic_offset", "kafka_ts", "ts_ms",
           *ARRIVAL_COLUMNS)
PARSED_COLUMNS = (*CARRIED, *EVENT_COLUMNS, *IDENTITY_COLUMNS[1:], "reject_reason",
                  "record", "status")


_LOCK = threading.RLock()
_STAGED: dict[tuple[str, str, int], "Staged"] = {}
_SEQUENCED: set[str] = set()


@dataclass(frozen=True)
class Staged:
    """Paths of the staged tables of one input folder."""

    folder: str
    run_dir: str

    @property
    def parsed_path(self) -> str:
        return f"{self.run_dir}/parsed"

    @property
    def events_path(self) -> str:
        return f"{self.run_dir}/events"

    def parsed(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.parsed_path)

    def events(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.events_path)

    def events_of(self, spark: SparkSession, event_type: str) -> DataFrame:
        return self.events(spark).where(F.col("event_type") == event_type)

    @property
    def sequenced_path(self) -> str:
        return f"{self.run_dir}/sequenced"

    def sequenced(self, spark: SparkSession) -> DataFrame:
        """``parsed`` with a gap-free ``arrival_seq`` (one range sort, written once)."""
        with _LOCK:
            if self.sequenced_path not in _SEQUENCED:
                with_arrival_seq(self.parsed(spark)).write.parquet(self.sequenced_path)
                _SEQUENCED.add(self.sequenced_path)
        return spark.read.parquet(self.sequenced_path)


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """``df`` spread over all cores when its scan yields too few partitions.

    A large topic is read in many splits already and is left alone; a small file with a
    single row group would otherwise be parsed by one task.
    """
    wanted = 2 * spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df


def parse_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot and topic record, parsed and validated (not deduplicated)."""
    merged = union_history_live(snapshot_to_events(spark, folder),
                                spread(read_table(spark, folder, TOPIC_TABLE), spark))
    parsed = parse_events(merged)
    parsed = parsed.withColumn("record", F.when(F.col("status") == "rejected", F.col("record")))
    return parsed.select(*PARSED_COLUMNS)


def dedup_events(parsed: DataFrame) -> DataFrame:
    """First occurrence per identity among valid, paid records, with ``n_seen``."""
    good = parsed.where(F.col("status") == OK).drop("status", "reject_reason", "record")
    return first_wins(good, list(IDENTITY_COLUMNS))


def stage(spark: SparkSession, folder: str, run_dir: str | None = None) -> Staged:
    """Write ``parsed`` and ``events`` for ``folder`` (once per application and state of the folder)."""
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), folder_version(spark, folder))
    with _LOCK:
        if run_dir is None and key in _STAGED:
            return _STAGED[key]
        staged = Staged(folder, run_dir or new_run_dir(spark, "staged"))
        parse_inputs(spark, folder).write.partitionBy("status").parquet(staged.parsed_path)
        (dedup_events(staged.parsed(spark))
         .write.partitionBy("event_type").parquet(staged.events_path))
        _STAGED[key] = staged
        return staged
