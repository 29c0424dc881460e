"""As-of lookup, latest-per-key and the salted join against brute-force versions."""

import random

from pyspark.sql import functions as F

from feeledger.operators.joins import (
    BlockRanges,
    asof_lookup,
    change_periods,
    heavy_keys,
    salted_join,
)


def brute_asof(facts, changes):
    out = {}
    for fid, fb, ft in facts:
        best = None
        for cid, cb, ct, ts, arr in changes:
            if (cb, ct) <= (fb, ft):
                key = (-ts, arr)
                if best is None or key < best[0]:
                    best = (key, cid)
        out[fid] = None if best is None else best[1]
    return out


def run_asof(spark, facts, changes, broadcast_limit):
    f = spark.createDataFrame(facts, "fid int, blk bigint, idx int")
    c = spark.createDataFrame(changes, "cid string, b bigint, t int, ts bigint, arr int")
    rank = F.struct((-F.col("ts")).alias("a"), F.col("arr").alias("b"))
    out = asof_lookup(f, c, "blk", "idx", "b", "t", rank, ["cid"], broadcast_limit)
    return {r.fid: r.cid for r in out.collect()}


def test_asof_hand_vector(spark):
    # Changes in arrival order: A (100, 5, 1000), B (200, 3, 2000), C (200, 7, 2000).
    changes = [("A", 100, 5, 1000, 0), ("B", 200, 3, 2000, 1), ("C", 200, 7, 2000, 2)]
    facts = [(1, 100, 4), (2, 100, 5), (3, 200, 2), (4, 200, 3), (5, 201, 0)]
    expected = {1: None, 2: "A", 3: "A", 4: "B", 5: "B"}
    assert run_asof(spark, facts, changes, 1000) == expected
    assert run_asof(spark, facts, changes, 0) == expected


def test_asof_random_with_and_without_broadcast(spark):
    rng = random.Random(3)
    changes = [(f"c{i}", rng.randrange(0, 500), rng.randrange(0, 5), rng.randrange(0, 20), i)
               for i in range(40)]
    facts = [(i, rng.randrange(0, 520), rng.randrange(0, 5)) for i in range(300)]
    expected = brute_asof(facts, changes)
    assert run_asof(spark, facts, changes, 1000) == expected
    assert run_asof(spark, facts, changes, 0) == expected


def test_asof_odd_positions(spark):
    changes = [("A", 7, 1, 10, 0), ("B", 7, 1, 10, 1), ("C", 10**15, 0, 5, 2)]
    facts = [(1, None, 1), (2, 7, None), (3, 7, 1), (4, 8, None), (5, 10**16, 0), (6, -5, 0)]
    expected = {1: None, 2: None, 3: "A", 4: "A", 5: "A", 6: None}
    assert run_asof(spark, facts, changes, 1000) == expected
    assert run_asof(spark, facts, [], 1000) == dict.fromkeys(expected)


def test_periods_follow_each_other(spark):
    rng = random.Random(11)
    changes = [(f"c{i}", rng.randrange(0, 90), rng.randrange(0, 3), rng.randrange(0, 9), i)
               for i in range(60)]
    log = spark.createDataFrame(changes, "cid string, b bigint, t int, ts bigint, arr int")
    rank = F.struct((-F.col("ts")).alias("a"), F.col("arr").alias("b"))
    rows = change_periods(log, "b", "t", rank, ["cid"], BlockRanges(0, 7, 13)).collect()
    found = sorted((tuple(r._from), r._to and tuple(r._to), r.cid) for r in rows)
    spots = sorted({(b, t) for _, b, t, _, _ in changes})
    held = brute_asof([(s, *s) for s in spots], changes)
    assert found == [(s, n, held[s]) for s, n in zip(spots, [*spots[1:], None])]


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(5)
    facts = [(i, "hot" if rng.random() < 0.5 else f"k{rng.randrange(20)}") for i in range(500)]
    dims = [(f"k{i}", i) for i in range(15)] + [("hot", 99)]
    f = spark.createDataFrame(facts, "id int, key string")
    d = spark.createDataFrame(dims, "dkey string, v int")
    heavy = heavy_keys(spark, f, ["key"], min_rows=100)
    assert [r.key for r in heavy.collect()] == ["hot"]
    salted = salted_join(f, d, ["key"], ["dkey"], heavy, salts=8, salt_source=["id"])
    plain = f.join(d, f.key == d.dkey)
    assert sorted(salted.select("id", "v").collect()) == sorted(plain.select("id", "v").collect())
    anti = salted_join(f, d.where("v < 10"), ["key"], ["dkey"], heavy, salts=8,
                       salt_source=["id"], how="left_anti")
    plain_anti = f.join(d.where("v < 10"), f.key == d.dkey, "left_anti")
    assert sorted(anti.collect()) == sorted(plain_anti.collect())
