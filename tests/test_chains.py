"""Pointer doubling against a direct walk, on hand-made chains with odd shapes."""

import random

from feeledger.plans.chains import resolve_chains


def walk(ptr, start):
    seen, cur, depth = {start}, start, 0
    while True:
        nxt = ptr[cur]
        if nxt is None:
            return ("root", cur, depth)
        if nxt not in ptr:
            return ("missing", None, depth)
        depth += 1
        if nxt in seen:
            return ("cycle", None, depth)
        seen.add(nxt)
        cur = nxt


def run(spark, ptr):
    rows = [((a, b), None if p is None else p) for (a, b), p in ptr.items()]
    df = spark.createDataFrame(
        [({"pid": a, "uid": b}, None if p is None else {"pid": p[0], "uid": p[1]})
         for (a, b), p in rows],
        "node struct<pid:int,uid:int>, ptr struct<pid:int,uid:int>")
    out = {}
    for r in resolve_chains(spark, df).collect():
        top = None if r.top is None else (r.top.pid, r.top.uid)
        out[(r.node.pid, r.node.uid)] = (r.status, top, r.depth)
    return out


def test_shapes(spark):
    ptr = {(1, 1): None, (1, 2): (1, 1), (1, 3): (1, 2), (2, 1): (9, 9), (2, 2): (2, 1),
           (3, 1): (3, 2), (3, 2): (3, 1), (3, 3): (3, 1), (4, 1): (4, 1), (5, 1): (3, 3)}
    expected = {k: walk(ptr, k) for k in ptr}
    assert run(spark, ptr) == expected
    assert expected[(1, 3)] == ("root", (1, 1), 2)
    assert expected[(2, 2)] == ("missing", None, 1)
    assert expected[(3, 1)] == ("cycle", None, 2)
    assert expected[(4, 1)] == ("cycle", None, 1)


def test_random_forest(spark):
    rng = random.Random(11)
    keys = [(i, 1) for i in range(120)]
    ptr = {}
    for i, k in enumerate(keys):
        roll = rng.random()
        if roll < 0.15:
            ptr[k] = None
        elif roll < 0.2:
            ptr[k] = (999, rng.randrange(5))
        else:
            ptr[k] = keys[rng.randrange(len(keys))]
    expected = {k: walk(ptr, k) for k in ptr}
    assert run(spark, ptr) == expected
