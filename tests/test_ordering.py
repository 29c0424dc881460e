"""Gap-free arrival numbering against a sort done in Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from feeledger.sources.history import arrival_value, with_arrival_seq
from feeledger.sources.ordering import dense_index

T0 = dt.datetime(2022, 11, 1, tzinfo=dt.timezone.utc)


def test_dense_index_follows_order(spark):
    rng = random.Random(2)
    rows = []
    for off in range(3000):
        part = rng.randrange(4)
        ts = T0 + dt.timedelta(seconds=rng.randrange(200))  # many equal broker times
        rows.append((part, off, ts))
    rows.append(rows[10])  # a row landed twice
    df = spark.createDataFrame(rows, "p int, o bigint, ts timestamp")
    out = dense_index(df, [F.col("ts"), F.col("p"), F.col("o")], "i",
                      F.unix_micros(F.col("ts")), buckets=7)
    got = sorted((r.i, r.ts, r.p, r.o) for r in out.collect())
    assert [g[0] for g in got] == list(range(len(rows)))
    # The session clock is UTC, so Spark hands times back without a zone.
    expected = sorted((r[2].replace(tzinfo=None), r[0], r[1]) for r in rows)
    assert [g[1:] for g in got] == expected


def test_snapshot_rows_are_numbered_first_and_over_many_buckets(spark):
    rng = random.Random(5)
    rows = [(0, None, part, off << 33 | row) for part in range(4) for off in range(5) for row in range(100)]
    rows += [(1, T0 + dt.timedelta(seconds=rng.randrange(50)), rng.randrange(3), off) for off in range(500)]
    rows.append((1, None, 0, 7))  # a topic row without a broker time precedes the others
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "arr_src int, arr_ts timestamp, arr_part int, arr_off bigint")
    got = sorted((r.arrival_seq, r.arr_src, r.arr_part, r.arr_off) for r in with_arrival_seq(df).collect())
    want = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or T0, r[2], r[3]))
    assert got == [(i, r[0], r[2], r[3]) for i, r in enumerate(want)]
    values = df.where("arr_src = 0").select(arrival_value().cast("double").alias("v"))
    cuts = values.selectExpr("percentile_approx(v, array(0.25, 0.5, 0.75))").first()[0]
    assert len(set(cuts)) == 3 and max(cuts) < 0
