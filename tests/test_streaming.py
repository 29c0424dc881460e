"""The streaming ledger: equal to the batch sinks, restartable, and incremental runs."""

import pytest

from feeledger.constants import LEDGER_KEY
from feeledger.plans.sinks import MODES, sink_insert_if_absent, sink_upsert
from feeledger.streaming import ledger_stream
from feeledger.streaming.ledger_stream import  replay_through_stream


def same(one, other) -> bool:
    return one.exceptAll(other).count() == other.exceptAll(one).count() == 0


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def run(spark, folder):
    return replay_through_stream(spark, folder, rows_per_batch=300).state(spark)


def test_a_restarted_stream_ends_with_the_same_sinks(spark, folder, run):
    # Stopped between the two sink writes of batch 1, then restarted from the checkpoint.
    restarted = replay_through_stream(spark, folder, 300, stop_in_batch=1).state(spark)
    for mode in MODES:
        assert same(restarted.sink(mode).read(), run.sink(mode).read())
        assert run.sink(mode).read().groupBy(*LEDGER_KEY).count().where("count > 1").count() == 0


def test_batches_of_several_steps_give_the_same_ledger(spark, folder, run):
    several = replay_through_stream(spark, folder, 300, steps_per_batch=2)
    assert several.state(spark).read("store_sizes").count() < run.read("store_sizes").count()
    for mode in MODES:
        assert same(several.state(spark).sink(mode).read(), run.sink(mode).read())


def test_state_is_kept_in_few_partitions(spark, folder):
    """However many partitions the session gives to its shuffles."""
    before = spark.conf.get(ledger_stream.PARTITIONS)
    spark.conf.set(ledger_stream.PARTITIONS, "30")
    try:
        root = replay_through_stream(spark, folder).root
        assert spark.conf.get(ledger_stream.PARTITIONS) == "30"
    finally:
        spark.conf.set(ledger_stream.PARTITIONS, before)
    stores = spark.read.format("state-metadata").load(f"{root}/checkpoint").select("numPartitions").collect()
    assert stores and all(s.numPartitions <= 2 * spark.sparkContext.defaultParallelism for s in stores)
