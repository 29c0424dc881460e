"""Arrival order.

A DataFrame has no row order, so every event carries its arrival as columns:
``arr_src`` (0 snapshot, 1 topic), then ``arr_ts`` (broker time), ``arr_part`` and
``arr_off``. Snapshot rows come first; topic rows follow in (kafka_ts, partition,
offset) order. Within the snapshot, rows keep the order the tables are read in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_COLUMNS = ("arr_src", "arr_ts", "arr_part", "arr_off")


def arrival_key() -> Column:
    """A struct without nulls that sorts in arrival order; for min, min_by and sorts."""
    return F.struct(
        F.col("arr_src").alias("src"),
        F.coalesce(F.unix_micros(F.col("arr_ts")), F.lit(-1).cast("bigint")).alias("ts"),
        F.coalesce(F.col("arr_part"), F.lit(-1)).alias("part"),
        F.coalesce(F.col("arr_off"), F.lit(-1).cast("bigint")).alias("off"),
    )


def newest_first_rank(ts: Column) -> Column:
    """Rank for change logs: the largest timestamp first, ties to the earliest arrival."""
    return F.struct((-ts).alias("neg_ts"), arrival_key().alias("arrival"))


def dense_index(df: DataFrame, order: list[Column], name: str, bucket_value: Column,
                buckets: int | None = None) -> DataFrame:
    """Add a gap-free 0-based index in ``order`` without pulling rows into one task.

    ``bucket_value`` is a number that never decreases along ``order`` (for example the
    broker time in microseconds). Approximate quantiles of it cut the rows into
    ``buckets`` ranges; one small table of per-bucket counts gives each bucket its
    starting offset, and a row number inside the bucket completes the index. Every step
    depends only on the data, not on how Spark happens to partition it.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_bv", bucket_value.cast("double"))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = []
    if fractions:
        found = keyed.agg(F.percentile_approx("_bv", fractions, 10000).alias("q")).first()
        cuts = sorted(set(found["q"] or []))
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else \
        F.array().cast("array<double>")
    bucketed = keyed.withColumn("_bucket", F.size(F.filter(cut_array, lambda c: c < F.col("_bv"))))
    counts = sorted((r["_bucket"], r["_n"]) for r in
                    bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).collect())
    starts, total = [], 0
    for bucket, n in counts:
        starts.append((bucket, total))
        total += n
    start_df = spark.createDataFrame(starts, "_bucket int, _start bigint")
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_row", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(start_df), "_bucket")
            .withColumn(name, (F.col("_start") + F.col("_row")).cast("bigint"))
            .drop("_bucket", "_start", "_row", "_bv"))
