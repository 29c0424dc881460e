"""Ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.session import new_run_dir


def rows_before(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: how many rows of the same group are strictly lower in ``order``.

    A group may hold most of all rows, so none is gathered. Rows are cut into ranges of
    (group, order) and written; each is ranked within its range, and what the group holds in
    earlier ranges is added.
    """
    path = new_run_dir(rows.sparkSession, "ranges")
    rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = rows.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .select(*group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = F.rank().over(Window.partitionBy(*group, "_range").orderBy(*order)) - 1
    return (ranged.withColumn("_within", within).join(before, [*group, "_range"])
            .select(*rows.columns, (F.col("_before") + F.col("_within")).alias(name)))
