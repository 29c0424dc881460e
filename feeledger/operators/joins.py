"""Joins of the ledger.

* The root-publication join is many-to-one on a key that can be very skewed (one
  publication may take a large share of all collects). Heavy keys are found with a
  partial aggregation and salted: their collects spread over ``salts`` buckets and
  their single publication row is copied to each bucket.
* Dimension lookups broadcast a side only after checking that it holds at most
  ``broadcast_limit`` rows; beyond that they fall back to a shuffled plan.
* The as-of lookup on chain position has no equality key. The change log is turned into
  periods once, each listed under the block ranges it covers; a fact joins on its block
  range and compares itself with the few periods there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 1_000_000
MAX_BLOCK_RANGES = 10_000


def holds_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows."""
    return df.count() <= limit


def maybe_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``limit``."""
    return F.broadcast(df) if holds_at_most(df, limit) else df


def heavy_keys(spark: SparkSession, facts: DataFrame, keys: list[str],
               min_rows: int = 100_000, share: float = 0.001) -> DataFrame:
    """All keys holding more than ``min_rows`` facts and more than ``share`` of them.

    Counting is a partial aggregation, so a hot key costs one row per task before the
    shuffle. At most ``1 / share`` keys can qualify, so the result is bounded by
    construction and safe to broadcast.
    """
    counts = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    least = max(min_rows, share * (counts.agg(F.sum("_n")).first()[0] or 0))
    rows = counts.where(F.col("_n") > least).select(*keys).collect()
    return spark.createDataFrame(rows, facts.select(*keys).schema)


def salted_join(facts: DataFrame, dim: DataFrame, fact_keys: list[str], dim_keys: list[str],
                heavy: DataFrame | None, salts: int = 32, salt_source: list[str] | None = None,
                how: str = "inner") -> DataFrame:
    """Many-to-one equi-join that splits heavy keys over ``salts`` tasks.

    ``heavy`` lists heavy keys (in ``fact_keys`` names, bounded size). A fact of a heavy
    key gets a salt from a hash of ``salt_source`` columns; the dimension row of a heavy
    key is repeated once per salt. Other keys join with salt 0.
    """
    cond_cols = list(zip(fact_keys, dim_keys))
    if heavy is None:
        cond = [facts[f] == dim[d] for f, d in cond_cols]
        return facts.join(dim, cond, how)
    flag = heavy.select(*fact_keys).withColumn("_heavy", F.lit(True))
    source = salt_source or fact_keys
    salted_facts = (facts.join(F.broadcast(flag), fact_keys, "left")
                    .withColumn("_salt", F.when(F.col("_heavy"),
                                                F.pmod(F.xxhash64(*source), F.lit(salts)))
                                .otherwise(F.lit(0).cast("bigint")))
                    .select(*facts.columns, "_salt"))
    dim_flag = flag.select(*[F.col(f).alias(d) for f, d in cond_cols], "_heavy")
    salted_dim = (dim.join(F.broadcast(dim_flag), dim_keys, "left")
                  .withColumn("_dsalt", F.explode(
                      F.when(F.col("_heavy"), F.sequence(F.lit(0).cast("bigint"),
                                                         F.lit(salts - 1).cast("bigint")))
                      .otherwise(F.array(F.lit(0).cast("bigint")))))
                  .select(*dim.columns, "_dsalt"))
    cond = [salted_facts[f] == salted_dim[d] for f, d in cond_cols]
    cond.append(salted_facts["_salt"] == salted_dim["_dsalt"])
    return salted_facts.join(salted_dim, cond, how).drop("_salt", "_dsalt")


def latest_per_key(log: DataFrame, keys: list[str], values: list[str], rank: Column
                   ) -> DataFrame:
    """One row per key: the values of the row with the smallest ``rank``."""
    best = F.min_by(F.struct(*[F.col(v) for v in values]), rank).alias("_best")
    return (log.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values]))


@dataclass(frozen=True)
class LogSpan:
    """Size of a change log: its rows and the first and last block they name."""

    rows: int = 0
    first: int | None = None
    last: int | None = None


def span_of(block: str | Column) -> Column:
    """Aggregate column with the fields of a ``LogSpan`` over the blocks in ``block``."""
    return F.struct(F.count(F.lit(1)).alias("rows"), F.min(block).alias("first"),
                    F.max(block).alias("last"))


@dataclass(frozen=True)
class BlockRanges:
    """Equal ranges over the blocks of a change log, about one for each of its rows.

    Blocks after the log fall into one further range, ``count``, and blocks before it into
    range -1. There are at most ``MAX_BLOCK_RANGES`` ranges.
    """

    first: int
    width: int
    count: int

    @staticmethod
    def over(span: LogSpan) -> BlockRanges:
        count = min(max(span.rows, 1), MAX_BLOCK_RANGES)
        first, last = span.first or 0, span.last or 0
        return BlockRanges(first, (last - first) // count + 1, count)

    def of(self, block: Column) -> Column:
        """Number of the range that holds ``block``; ``count`` for null, the open end."""
        number = F.floor((block.cast("double") - F.lit(float(self.first))) / F.lit(float(self.width)))
        return F.greatest(F.least(number, F.lit(self.count).cast("bigint")), F.lit(-1).cast("bigint"))


def change_periods(log: DataFrame, block: str, tx: str, rank: Column, values: list[str],
                   ranges: BlockRanges, by: tuple[str, ...] = ()) -> DataFrame:
    """The log as periods of the chain that don't overlap: ``_from``, ``_to``, ``values``.

    Positions are structs (b, t) of block and transaction. From ``_from`` (inclusive) to
    ``_to`` (exclusive; null: open) the change with the smallest ``rank`` among all changes
    up to ``_from`` holds. With ``by``, each group of these columns has periods of its own.
    Changes are put in order within block ranges; a table with one
    row per range hands the best earlier change and the next position across them.
    """
    best = F.min(F.struct(rank.alias("_r"), *[F.col(v) for v in values])).alias("_best")
    spots = (log.where(F.col(block).isNotNull())
             .groupBy(*by, ranges.of(F.col(block)).alias("_range"), _position(block, tx).alias("_from"))
             .agg(best))
    chain = Window.partitionBy(*by).orderBy("_range")
    across = spots.groupBy(*by, "_range").agg(F.min("_best").alias("_b"), F.min("_from").alias("_f")).select(
        *by, "_range", F.lead("_f").over(chain).alias("_next"),
        F.min("_b").over(chain.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = Window.partitionBy(*by, "_range").orderBy("_from")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = spots.select(*by, "_range", "_from", F.lead("_from").over(within).alias("_follower"),
                           F.min("_best").over(running).alias("_best"))
    winner = F.least("_best", "_before").alias("_win")
    # Without groups there is one row for each range; with them, Spark sees to the size.
    return (ordered.join(across if by else F.broadcast(across), [*by, "_range"])
            .select(*by, "_from", F.coalesce("_follower", "_next").alias("_to"), winner)
            .select(*by, "_from", "_to", *[F.col(f"_win.{v}").alias(v) for v in values]))


def _position(block: str, tx: str) -> Column:
    return F.struct(F.col(block).cast("bigint").alias("b"), F.col(tx).cast("bigint").alias("t"))


def asof_lookup(facts: DataFrame, log: DataFrame, fact_block: str, fact_tx: str,
                log_block: str, log_tx: str, rank: Column, values: list[str],
                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
                span: LogSpan | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Backward as-of lookup on chain position, inclusive, with no equality key.

    A change is eligible for a fact when its (block, tx) is at most the fact's; among
    eligible changes the smallest ``rank`` wins (rank is evaluated on ``log``). Adds the
    winner's ``values`` to every fact, null when nothing is eligible. ``span``, when the
    caller already measured the log, saves a pass over it. With ``by``, only changes that
    agree with the fact in these columns are eligible.
    """
    if span is None:
        span = LogSpan(*log.agg(span_of(log_block).alias("s")).first().s)
    ranges = BlockRanges.over(span)
    periods = change_periods(log, log_block, log_tx, rank, values, ranges, by)
    covered = F.sequence(ranges.of(F.col("_from.b")), ranges.of(F.col("_to.b")))
    listed = periods.select("*", F.explode(covered).alias("_range")).withColumnsRenamed({c: f"_by_{c}" for c in by})
    side = F.broadcast(listed) if span.rows <= broadcast_limit else listed
    placed = facts.withColumns({"_at": _position(fact_block, fact_tx),
                                "_block_range": ranges.of(F.col(fact_block))})
    holds = ((F.col("_block_range") == F.col("_range")) & (F.col("_from") <= F.col("_at"))
             & (F.col("_to").isNull() | (F.col("_at") < F.col("_to"))))
    for column in by:
        holds = holds & (F.col(column) == F.col(f"_by_{column}"))
    return placed.join(side, holds, "left").select(*facts.columns, *values)
