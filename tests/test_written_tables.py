"""Tables that jobs write beside their result, and ranks of changes in the whole topic."""

from pyspark.sql import functions as F

from feeledger.constants import LEDGER_NAMES
from feeledger.plans import flow
from feeledger.plans.ledger import fee_ledger, fee_ledger_rejects, run_ledger
from feeledger.plans.staging import stage
from feeledger.session import new_run_dir
from feeledger.sources.snapshot import SNAPSHOT_ORDER, rows_to_envelopes, snapshot_tables


def test_ledger_and_rejects_are_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    run = run_ledger(spark, folder)
    written = spark.read.parquet(f"{run.run_dir}/ledger")
    assert tuple(written.columns) == LEDGER_NAMES and written.exceptAll(fee_ledger(spark, folder)).count() == 0
    rejects = fee_ledger_rejects(spark, folder)
    assert spark.read.parquet(f"{run.run_dir}/rejects").count() == rejects.count() > 0


def test_typed_tables_hold_their_own_columns(spark, data_dir):
    staged = stage(spark, f"{data_dir}/odd")
    tables = flow.write_routed(spark, staged, new_run_dir(spark, "routed"))
    for event_type, (name, columns) in flow.ROUTED.items():
        table = spark.read.parquet(tables[name])
        assert table.columns[:len(columns)] == list(columns) and len(table.columns) == len(columns) + 4
        assert table.count() == staged.events_of(spark, event_type).count()


def test_changes_rank_as_in_the_whole_table(spark, data_dir):
    for name in ("odd", "sf0.001"):
        staged = stage(spark, f"{data_dir}/{name}")
        changes = staged.events(spark).where(F.col("event_type").isin(*flow.LOG_NAMES))
        order = ["arr_src", "arr_ts", "arr_part", "arr_off"]
        ranked = flow.arrival_ranks(changes, staged.parsed(spark)).collect()
        rows = sorted(staged.parsed(spark).select(*order).collect(), key=lambda r: (r[0], str(r[1] or ""), *r[2:]))
        places = {}
        for n, row in enumerate(rows):
            places.setdefault(tuple(row), n)
        assert len(ranked) == changes.count() > 0
        assert all(r.arrival_seq == places[tuple(r[c] for c in order)] for r in ranked)


def test_snapshot_envelopes_keep_every_value(spark, data_dir):
    for name, table in snapshot_tables(spark, f"{data_dir}/sf0.001").items():
        assert name in SNAPSHOT_ORDER
        envelopes = rows_to_envelopes(table, name)
        data = envelopes.select(F.from_json("value", "type string, data map<string, string>")["data"].alias("d"))
        given = table.select(*[F.col(c).cast("string") for c in table.columns])
        back = data.select(*[F.try_element_at("d", F.lit(c)).alias(c) for c in table.columns])
        assert given.count() == back.count() and back.exceptAll(given).count() == 0
