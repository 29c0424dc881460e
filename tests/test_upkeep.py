"""Upkeep jobs: lineage of the ledger, backfill of its sink, refresh of the snapshot."""

from datetime import datetime, timezone

import pytest

from feeledger.constants import COLLECT, CURRENCY, LEDGER_KEY, PUBLICATION, TREASURY, TREASURY_FEE
from feeledger.plans.backfill import backfill
from feeledger.plans.ledger import fee_ledger
from feeledger.plans.lineage import ledger_lineage
from feeledger.plans.staging import stage
from feeledger.sources.snapshot import snapshot_scan

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def same(one, other) -> bool:
    return one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def key(row) -> tuple:
    return tuple(row[k] for k in LEDGER_KEY)


@SCALES
def test_named_records_hold_the_ledgers_values(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    events = stage(spark, folder).events(spark).collect()
    by_place = {(r.event_type, r.hash, r.log_index): r for r in events if r.event_type != PUBLICATION}
    pubs = {(r.profile_id, r.pub_id): r for r in events if r.event_type == PUBLICATION}
    ledger = {key(r): r for r in fee_ledger(spark, folder).collect()}
    found = ledger_lineage(spark, folder).collect()
    assert len(found) == len(ledger) > 0
    for r in found:
        row, collect = ledger.pop(key(r)), by_place[COLLECT, r.hash, r.log_idx]
        assert (r.collect_partition, r.collect_offset) == (collect.topic_partition, collect.topic_offset)
        pub = pubs[row.root_pro_id, row.root_pub_id]
        assert (r.pub_origin, r.pub_partition, r.pub_offset) == (pub.origin, pub.topic_partition, pub.topic_offset)
        currency = by_place[CURRENCY, r.currency_hash, r.currency_log_idx]
        assert (currency.currency, currency.decimals) == (row.currency, row.decimals)
        treasury = by_place[TREASURY, r.treasury_hash, r.treasury_log_idx] if r.treasury_hash else None
        assert (treasury and treasury.new_treasury) == row.pform_addr
        assert by_place[TREASURY_FEE, r.fee_hash, r.fee_log_idx].new_treasury_fee == row.pform_rate
