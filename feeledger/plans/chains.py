"""Resolving comments and mirrors to the original post at the top of their chain.

Every publication points to the publication it comments on or mirrors, or to nothing.
Chains are followed by pointer doubling: in each round every publication jumps to where
its current target has already got to, so a chain of length L resolves in about log2(L)
rounds of one join each, and no chain is ever gathered in one place. Walks that never end
at a root or a missing pointer run into a cycle; those are resolved with the same jump
tables (cycle membership, cycle length by minimum label, and the distance to the cycle by
binary lifting).

Depth counts pointer steps between known publications: the steps to the root; for a
missing pointer, the steps taken before the pointer to an unknown publication; for a
cycle, the steps until a publication is reached a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.constants import PUBLICATION, PUBLICATION_SNAPSHOT
from feeledger.operators.dedup import first_wins
from feeledger.operators.envelopes import FREE, OK, REJECTED
from feeledger.plans.staging import stage
from feeledger.sources.tables import read_table

ROOT, MISSING, CYCLE = "root", "missing", "cycle"


def publication_pointers(spark: SparkSession, folder: str) -> DataFrame:
    """First occurrence per publication key, paid or free, with the key it points to.

    The snapshot table carries the pointer columns; its rows rank before topic occurrences.
    Rows of either that fail validation are left out.
    """
    snap = read_table(spark, folder, PUBLICATION_SNAPSHOT).select(
        F.col("profileId").try_cast("int").alias("pid"), F.col("pubId").alias("uid"),
        F.col("profileIdPointed").try_cast("int").alias("ppid"),
        F.col("pubIdPointed").alias("puid"),
        F.lit(0).alias("arr_src"), F.lit(None).cast("timestamp").alias("arr_ts"),
        F.lit(-1).alias("arr_part"), F.col("id").alias("arr_off"))
    publications = stage(spark, folder).parsed(spark).where(F.col("event_type") == PUBLICATION)
    refused = publications.where((F.col("origin") != "topic") & (F.col("status") == REJECTED)).select(
        F.col("profile_id").alias("pid"), F.col("pub_id").alias("uid"))
    snap = snap.join(refused, ["pid", "uid"], "left_anti")
    parsed = publications.where(F.col("status").isin(OK, FREE) & (F.col("origin") == "topic"))
    topic = parsed.select(
        F.col("profile_id").alias("pid"), F.col("pub_id").alias("uid"),
        F.col("pointed_profile_id").alias("ppid"), F.col("pointed_pub_id").alias("puid"),
        "arr_src", "arr_ts", "arr_part", "arr_off")
    both = snap.where(F.col("pid").isNotNull() & F.col("uid").isNotNull()).unionByName(
        topic.where(F.col("pid").isNotNull() & F.col("uid").isNotNull()))
    first = first_wins(both, ["pid", "uid"], count_name=None)
    return first.select(
        F.struct("pid", "uid").alias("node"),
        F.when(F.col("ppid").isNotNull() & F.col("puid").isNotNull(),
               F.struct(F.col("ppid").alias("pid"), F.col("puid").alias("uid"))).alias("ptr"))


def resolve_chains(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """(node, status, top, depth) for every node of a (node, ptr) table."""
    known = nodes.select(F.col("node").alias("_k"))
    start = (nodes.join(known, nodes["ptr"] == known["_k"], "left")
             .select("node",
                     F.when(F.col("ptr").isNull(), F.col("node"))
                     .when(F.col("_k").isNull(), F.col("node")).otherwise(F.col("ptr"))
                     .alias("cur"),
                     F.when(F.col("ptr").isNull() | F.col("_k").isNull(), F.lit(0))
                     .otherwise(F.lit(1)).cast("bigint").alias("d"),
                     F.when(F.col("ptr").isNull(), F.lit(ROOT))
                     .when(F.col("_k").isNull(), F.lit(MISSING)).alias("term")))
    state = start.checkpoint()
    n = state.count()
    while True:
        pending = state.where(F.col("term").isNull() & (F.col("d") <= n))
        if not pending.take(1):
            break
        hop = state.select(F.col("node").alias("_n"), F.col("cur").alias("_c"),
                           F.col("d").alias("_d"), F.col("term").alias("_t"))
        moved = state.join(hop, state["cur"] == hop["_n"], "left").select(
            "node",
            F.when(F.col("term").isNull(), F.col("_c")).otherwise(F.col("cur")).alias("cur"),
            F.when(F.col("term").isNull(), F.col("d") + F.col("_d")).otherwise(F.col("d"))
            .alias("d"),
            F.when(F.col("term").isNull(), F.col("_t")).otherwise(F.col("term")).alias("term"))
        state = moved.checkpoint()
    done = state.where(F.col("term").isNotNull()).select(
        "node", F.col("term").alias("status"),
        F.when(F.col("term") == ROOT, F.col("cur")).alias("top"), F.col("d").alias("depth"))
    cyclic = state.where(F.col("term").isNull()).select("node")
    if not cyclic.take(1):
        return done
    return done.unionByName(_resolve_cycles(nodes, cyclic))


def _resolve_cycles(nodes: DataFrame, cyclic: DataFrame) -> DataFrame:
    """Depth for nodes whose walk runs into a cycle: distance to the cycle + its length."""
    succ = (nodes.join(cyclic, "node", "left_semi")
            .select("node", F.col("ptr").alias("nxt"))).checkpoint()
    size = succ.count()
    tables = [succ]
    span = 1
    while span < size:
        prev = tables[-1]
        hop = prev.select(F.col("node").alias("_n"), F.col("nxt").alias("_x"))
        tables.append(prev.join(hop, prev["nxt"] == hop["_n"]).select(
            "node", F.col("_x").alias("nxt")).checkpoint())
        span *= 2
    on_cycle = tables[-1].select(F.col("nxt").alias("node")).distinct().checkpoint()
    label = on_cycle.select("node", F.col("node").alias("lab"))
    for table in tables:
        hop = label.select(F.col("node").alias("_n"), F.col("lab").alias("_l"))
        step = table.join(on_cycle, "node", "left_semi").join(
            hop, F.col("nxt") == F.col("_n")).select("node", F.col("_l").alias("_l2"))
        label = (label.join(step, "node", "left")
                 .select("node", F.least("lab", F.coalesce("_l2", "lab")).alias("lab"))
                 ).checkpoint()
    length = label.groupBy("lab").agg(F.count(F.lit(1)).alias("c"))
    cycle_len = label.join(length, "lab").select("node", "c")
    flag = on_cycle.withColumn("_on", F.lit(True))
    pos = (succ.select("node").join(flag, "node", "left")
           .select("node", F.col("node").alias("pos"), F.lit(0).cast("bigint").alias("t"),
                   F.coalesce("_on", F.lit(False)).alias("on")))
    for k in range(len(tables) - 1, -1, -1):
        jump = tables[k].select(F.col("node").alias("_n"), F.col("nxt").alias("_x"))
        moved = (pos.join(jump, pos["pos"] == jump["_n"], "left")
                 .join(flag.select(F.col("node").alias("_xn"), "_on"),
                       F.col("_x") == F.col("_xn"), "left"))
        ahead_off_cycle = ~F.col("on") & F.col("_on").isNull()
        pos = moved.select(
            "node", F.when(ahead_off_cycle, F.col("_x")).otherwise(F.col("pos")).alias("pos"),
            F.when(ahead_off_cycle, F.col("t") + F.lit(2 ** k)).otherwise(F.col("t")).alias("t"),
            "on").checkpoint()
    entry_hop = succ.select(F.col("node").alias("_n"), F.col("nxt").alias("_e"))
    entered = (pos.join(entry_hop, pos["pos"] == entry_hop["_n"], "left")
               .select("node", F.when(F.col("on"), F.col("node")).otherwise(F.col("_e"))
                       .alias("entry"),
                       F.when(F.col("on"), F.col("t")).otherwise(F.col("t") + 1).alias("t")))
    out = entered.join(cycle_len.select(F.col("node").alias("entry"), "c"), "entry")
    return out.select("node", F.lit(CYCLE).alias("status"),
                      F.lit(None).cast(nodes.schema["node"].dataType).alias("top"),
                      (F.col("t") + F.col("c")).alias("depth"))


def publication_root_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every publication with the original post at the top of its chain."""
    resolved = resolve_chains(spark, publication_pointers(spark, folder))
    return resolved.select(
        F.col("node.pid").alias("profile_id"), F.col("node.uid").alias("pub_id"), "status",
        F.col("top.pid").alias("top_profile_id"), F.col("top.uid").alias("top_pub_id"),
        F.col("depth").cast("int").alias("depth"))
