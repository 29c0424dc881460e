"""History and live data merged into one event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.constants import TOPIC_TABLE
from feeledger.sources.ordering import dense_index
from feeledger.sources.snapshot import SNAPSHOT_ORDER, snapshot_to_events
from feeledger.sources.tables import read_table

UNION_COLUMNS = ("origin", "source", "topic_partition", "topic_offset", "kafka_ts", "value",
                 "record", "arr_src", "arr_ts", "arr_part", "arr_off")


def topic_rows(topic: DataFrame) -> DataFrame:
    """Landed topic rows in the union's layout; a row landed twice stays twice."""
    return topic.select(
        F.lit("topic").alias("origin"),
        F.lit(TOPIC_TABLE).alias("source"),
        F.col("topic_partition").cast("int").alias("topic_partition"),
        F.col("topic_offset").cast("bigint").alias("topic_offset"),
        F.col("kafka_ts"),
        F.col("value"),
        F.col("value").alias("record"),
        F.lit(1).alias("arr_src"),
        F.col("kafka_ts").alias("arr_ts"),
        F.col("topic_partition").cast("int").alias("arr_part"),
        F.col("topic_offset").cast("bigint").alias("arr_off"),
    )


def snapshot_rows(envelopes: DataFrame) -> DataFrame:
    """Snapshot envelopes in the union's layout, ranked before every topic row."""
    return envelopes.select(
        F.lit("snapshot").alias("origin"),
        F.col("source"),
        F.lit(None).cast("int").alias("topic_partition"),
        F.lit(None).cast("bigint").alias("topic_offset"),
        F.lit(None).cast("timestamp").alias("kafka_ts"),
        F.col("value"),
        F.col("record"),
        F.lit(0).alias("arr_src"),
        F.lit(None).cast("timestamp").alias("arr_ts"),
        F.col("arr_part").cast("int"),
        F.col("arr_off").cast("bigint"),
    )


def union_history_live(snapshot_envelopes: DataFrame, topic: DataFrame) -> DataFrame:
    """UNION ALL of snapshot envelopes and topic rows; the overlap stays for dedup."""
    return snapshot_rows(snapshot_envelopes).unionByName(topic_rows(topic))


def read_history_live(spark: SparkSession, folder: str) -> DataFrame:
    """The merged event table of the snapshot and the whole landed topic."""
    return union_history_live(snapshot_to_events(spark, folder),
                              read_table(spark, folder, TOPIC_TABLE))


def arrival_value() -> Column:
    """A number that never decreases in arrival order: the broker time in microseconds, and
    for snapshot rows, which have none, their table and place below zero."""
    snapshot = (F.col("arr_part") - len(SNAPSHOT_ORDER)) * F.lit(1 << 56) + F.col("arr_off")
    return F.when(F.col("arr_src") == 0, snapshot).otherwise(
        F.greatest(F.lit(0).cast("bigint"), F.unix_micros(F.col("arr_ts"))))


def with_arrival_seq(events: DataFrame) -> DataFrame:
    """Add ``arrival_seq``: a gap-free bigint in arrival order (snapshot rows first)."""
    order = [F.col("arr_src"), F.col("arr_ts"), F.col("arr_part"), F.col("arr_off")]
    return dense_index(events, order, "arrival_seq", arrival_value())
