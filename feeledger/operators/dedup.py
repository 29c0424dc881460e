"""Deduplication by event identity.

First-wins dedup is an aggregation, not a window: each identity keeps the row with the
smallest arrival key through ``min_by``, which Spark combines map-side before the
shuffle, so an identity re-sent millions of times still costs one small partial row per
task.

Expiring dedup admits a collect again once seven days have passed since its identity
was last admitted. Ordinary identities (up to ``array_limit`` occurrences) are resolved
with one sorted array each; identities with more occurrences are resolved in rounds of
one retention period each, every round an aggregation over that period's rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.constants import DEDUP_RETENTION_SECONDS
from feeledger.sources.ordering import arrival_key


def first_wins(events: DataFrame, keys: list[str], count_name: str | None = "n_seen",
               order: Column | None = None) -> DataFrame:
    """One row per identity: the earliest in ``order`` (default: arrival).

    All other columns come from that row. ``count_name`` adds the number of rows seen
    for the identity.
    """
    order = order if order is not None else arrival_key()
    payload = [c for c in events.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in payload])
    aggs = [F.min_by(row, order).alias("_first")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = events.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in payload]
    if count_name:
        cols.append(F.col(count_name))
    return out.select(*cols)


def _admit_sorted(times: Column, retention: int) -> Column:
    """Indexes admitted from an ascending array of epoch seconds (greedy rule)."""
    start = F.struct(F.array().cast("array<int>").alias("kept"),
                     F.lit(None).cast("bigint").alias("last"),
                     F.lit(0).alias("i"))

    def step(state: Column, t: Column) -> Column:
        admit = state["last"].isNull() | (t - state["last"] >= retention)
        return F.struct(
            F.when(admit, F.concat(state["kept"], F.array(state["i"]))).otherwise(state["kept"])
            .alias("kept"),
            F.when(admit, t).otherwise(state["last"]).alias("last"),
            (state["i"] + 1).alias("i"))

    return F.aggregate(times, start, step, lambda s: s["kept"])


def expiring(occurrences: DataFrame, keys: list[str], ts_col: str,
             order_cols: list[str], retention_seconds: int = DEDUP_RETENTION_SECONDS,
             array_limit: int = 10000) -> DataFrame:
    """Admitted occurrences under the expiring rule.

    An occurrence is admitted when no admitted occurrence of its identity lies less than
    ``retention_seconds`` before it (exactly the retention counts as expired); suppressed
    occurrences do not extend the time. ``order_cols`` orders occurrences of one identity
    (time first). Returns the admitted rows with the input's columns.
    """
    secs = F.unix_micros(F.col(ts_col)) if dict(occurrences.dtypes)[ts_col].startswith(
        "timestamp") else F.col(ts_col) * 1000000
    occ = occurrences.withColumn("_us", secs)
    # Counting combines before the shuffle, so that a hot identity costs one row a task.
    frequent = (occ.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > array_limit)
                .select(*keys).checkpoint())
    split = not frequent.isEmpty()
    small = occ.join(frequent, keys, "left_anti") if split else occ

    retention_us = retention_seconds * 1000000
    payload = [c for c in occurrences.columns if c not in keys]
    sort_key = F.struct(F.col("_us").alias("_us"), *[F.col(c) for c in order_cols if c != ts_col])
    rows = F.struct(sort_key.alias("_k"), *[F.col(c) for c in payload])
    grouped = small.groupBy(*keys).agg(F.array_sort(F.collect_list(rows)).alias("_rows"))
    grouped = grouped.withColumn(
        "_kept", _admit_sorted(F.transform("_rows", lambda r: r["_k"]["_us"]), retention_us))
    picked = grouped.select(*keys, F.explode(F.transform("_kept", lambda i: F.col("_rows")[i]))
                            .alias("_r"))
    small_out = picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])
    if not split:
        return small_out
    large_out = _expiring_rounds(occ.join(frequent, keys, "left_semi"), keys, payload, order_cols, ts_col,
                                 retention_us)
    return small_out.unionByName(large_out)


def _expiring_rounds(occ: DataFrame, keys: list[str], payload: list[str],
                     order_cols: list[str], ts_col: str, retention_us: int) -> DataFrame:
    """Admission for identities with very many occurrences, without grouping them.

    Time is cut into periods of one retention. A period holds at most one admitted
    occurrence per identity, and whether the first candidate of a period is admitted
    depends only on the previous period's admission. Each round therefore reads one
    period, keeps rows at least one retention after the previous admission, and takes
    the earliest per identity with a partial aggregation. There is one round per period
    spanned by these identities; each round's admissions are checkpointed.
    """
    periods = occ.withColumn("_p", F.floor(F.col("_us") / retention_us).cast("bigint"))
    order = F.struct(*[F.col(c) for c in ["_us"] + [c for c in order_cols if c != ts_col]])
    bounds = periods.agg(F.min("_p").alias("lo"), F.max("_p").alias("hi")).first()
    out = None
    previous = None
    if bounds is None or bounds["lo"] is None:
        return occ.select(*keys, *payload).where(F.lit(False))
    for p in range(bounds["lo"], bounds["hi"] + 1):
        rows = periods.where(F.col("_p") == p)
        if previous is not None:
            rows = (rows.join(previous.select(*keys, F.col("_us").alias("_prev")), keys, "left")
                    .where(F.col("_prev").isNull()
                           | (F.col("_us") - F.col("_prev") >= retention_us))
                    .drop("_prev"))
        admitted = (rows.groupBy(*keys)
                    .agg(F.min_by(F.struct(*[F.col(c) for c in ["_us"] + payload]), order)
                         .alias("_a"))
                    .select(*keys, *[F.col(f"_a.{c}").alias(c) for c in ["_us"] + payload]))
        # Each round reads the previous one; a reliable checkpoint keeps the plan short.
        admitted = admitted.checkpoint()
        previous = admitted
        piece = admitted.select(*keys, *payload)
        out = piece if out is None else out.unionByName(piece)
    return out


__all__ = ["first_wins", "expiring"]
