"""First-wins and expiring dedup against brute-force versions."""

import datetime as dt
import random

from feeledger.operators.dedup import expiring, first_wins

DAY = 86400
T0 = dt.datetime(2022, 11, 1, tzinfo=dt.timezone.utc)


def test_first_wins_keeps_earliest_arrival(spark):
    late = T0 + dt.timedelta(days=30)
    rows = [("k1", 1, late, 0, 5, "late"), ("k1", 0, None, 3, 9, "snapshot"),
            ("k2", 1, T0, 1, 3, "b"), ("k2", 1, T0, 0, 3, "a"), ("k2", 1, T0, 0, 3, "a"),
            ("k3", 1, late, 0, 1, "later"), ("k3", 1, T0, 2, 8, "earlier")]
    df = spark.createDataFrame(rows, "k string, arr_src int, arr_ts timestamp, "
                                     "arr_part int, arr_off bigint, v string")
    got = {r.k: (r.v, r.n_seen) for r in first_wins(df, ["k"]).collect()}
    assert got == {"k1": ("snapshot", 2), "k2": ("a", 3), "k3": ("earlier", 2)}


def brute_expiring(occ, retention):
    kept, last = [], {}
    for key, t, off in sorted(occ, key=lambda r: (r[1], r[2])):
        if key not in last or (t - last[key]).total_seconds() >= retention:
            kept.append((key, off))
            last[key] = t
    return sorted(kept)


def run_expiring(spark, occ, array_limit):
    df = spark.createDataFrame(occ, "k string, ts timestamp, off bigint")
    out = expiring(df, ["k"], "ts", ["ts", "off"], 7 * DAY, array_limit=array_limit)
    return sorted((r.k, r.off) for r in out.collect())


def test_expiring_example(spark):
    occ = [("h", T0 + dt.timedelta(days=d), i) for i, d in enumerate([0, 3, 6, 7, 13, 14])]
    expected = [("h", 0), ("h", 3), ("h", 5)]
    assert run_expiring(spark, occ, 10000) == expected
    assert run_expiring(spark, occ, 0) == expected


def test_expiring_random_both_paths(spark):
    rng = random.Random(7)
    occ = []
    for i in range(400):
        key = rng.choice(["a", "b", "c", "d"])
        secs = rng.randrange(0, 60 * DAY)
        if rng.random() < 0.1:
            secs = (secs // (7 * DAY)) * 7 * DAY  # exact period boundaries
        occ.append((key, T0 + dt.timedelta(seconds=secs), i))
    expected = brute_expiring(occ, 7 * DAY)
    assert run_expiring(spark, occ, 10000) == expected
    assert run_expiring(spark, occ, 5) == expected


def test_expiring_on_topic_matches_brute_force(spark, data_dir):
    from feeledger.plans import audits
    from feeledger.plans.staging import stage

    folder = f"{data_dir}/sf0.01"
    parsed = stage(spark, folder).parsed(spark)
    occ = parsed.where("status = 'ok' AND event_type = 'polygon_lens_collect' "
                       "AND origin = 'topic'").select(
        "hash", "log_index", "kafka_ts", "topic_partition", "topic_offset").collect()
    last, kept = {}, set()
    for r in sorted(occ, key=lambda r: (r.kafka_ts, r.topic_partition, r.topic_offset)):
        key = (r.hash, r.log_index)
        if key not in last or (r.kafka_ts - last[key]).total_seconds() >= 7 * DAY:
            last[key] = r.kafka_ts
            kept.add((r.topic_partition, r.topic_offset))
    got = audits.dedup_expiring(spark, folder).collect()
    assert len(got) == len(kept)
    assert {(r.topic_partition, r.topic_offset) for r in got} == kept
