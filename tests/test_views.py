"""Laws that hold over the odd tables (nulls, repeated rows, repeated keys)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feeledger.plans import audits, flow
from feeledger.plans.ledger import fee_ledger
from feeledger.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_row_conservation(spark, odd):
    outcomes = {r.outcome: r.n for r in audits.row_conservation(spark, odd).collect()}
    assert set(outcomes) == {"rejected_before_dedup", "duplicate", "waiting",
                             "rejected_after_join", "ledger"}
    topic = flow.parse_events_view(spark, odd)
    collect_records = read_table(spark, odd, "feed_messages").where(
        F.lower(F.get_json_object("value", "$.type")) == "polygon_lens_collect").count()
    assert sum(outcomes.values()) == collect_records
    assert outcomes["ledger"] == fee_ledger(spark, odd).count()
    assert topic.count() > 0


def test_union_count_and_order(spark, odd):
    merged = flow.union_history_live(spark, odd)
    topic = read_table(spark, odd, "feed_messages").count()
    snap = flow.snapshot_to_events(spark, odd).count()
    assert merged.count() == topic + snap
    snap_max = merged.where("origin = 'snapshot'").agg(F.max("arrival_seq")).first()[0]
    topic_min = merged.where("origin = 'topic'").agg(F.min("arrival_seq")).first()[0]
    assert snap_max < topic_min
    assert merged.select("arrival_seq").distinct().count() == merged.count()


def test_event_source_positions(spark, odd):
    everything = flow.event_source(spark, odd, -1).count()
    assert everything == read_table(spark, odd, "feed_messages").count()
    assert flow.event_source(spark, odd, 0).count() == 0
    cut = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    ms = int(cut.timestamp() * 1000)
    later = flow.event_source(spark, odd, ms).count()
    direct = read_table(spark, odd, "feed_messages").where(
        F.col("kafka_ts") >= F.lit(cut)).count()
    assert later == direct
    for bad in (None, "soon", 1.5):
        with pytest.raises(ValueError):
            flow.event_source(spark, odd, bad)


def test_routes_and_identities(spark, odd):
    routed = {r.routed_type: r.n for r in flow.route_events(spark, odd).collect()}
    assert set(routed) == {"collect", "publication", "currency", "treasury", "treasury_fee"}
    firsts = flow.dedup_first(spark, odd)
    assert firsts.count() == sum(routed.values())
    ids = flow.event_identity(spark, odd)
    pubs = ids.where("event_type = 'polygon_lens_publication'")
    assert pubs.where("profile_id IS NULL OR pub_id IS NULL OR transaction_hash IS NOT NULL").count() == 0
    others = ids.where("event_type <> 'polygon_lens_publication'")
    assert others.where("transaction_hash IS NULL OR log_index IS NULL OR profile_id IS NOT NULL").count() == 0


def test_reconcile_statuses(spark, odd):
    rec = flow.join_root_publication(spark, odd)
    assert rec.count() >= fee_ledger(spark, odd).count()
    statuses = {r.status for r in audits.ledger_reconcile(spark, odd).select("status").distinct().collect()}
    assert statuses <= {"new", "same", "changed", "orphan"}


def test_conflicts_and_overlap_are_consistent(spark, odd):
    conflicts = audits.duplicate_conflicts(spark, odd)
    assert conflicts.where("n_variants < 2 OR n_occurrences < n_variants").count() == 0
    overlap = audits.snapshot_topic_overlap(spark, odd)
    assert overlap.where("n_topic < 1").count() == 0
    # Collects and change logs count the same occurrences in both views.
    firsts = flow.dedup_first(spark, odd).where("event_type <> 'polygon_lens_publication'")
    others = conflicts.where("event_type <> 'polygon_lens_publication'")
    joined = others.join(firsts, ["event_type", "transaction_hash", "log_index"])
    assert joined.count() == others.count()
    assert joined.where("n_occurrences <> n_seen").count() == 0


def test_periods_match_a_direct_search(spark, odd):
    logs = flow.dimension_logs(spark, odd).collect()
    for log, value, query in (("treasury", "new_treasury", audits.treasury_periods),
                              ("treasury_fee", "new_treasury_fee", audits.fee_rate_periods)):
        changes = [r for r in logs if r.log == log]
        positions = sorted({(r.block_number, r.transaction_index) for r in changes})
        expected = {}
        for i, pos in enumerate(positions):
            eligible = [r for r in changes if (r.block_number, r.transaction_index) <= pos]
            best = min(eligible, key=lambda r: (-r.timestamp, r.arrival_seq))
            nxt = positions[i + 1] if i + 1 < len(positions) else (None, None)
            expected[pos] = (nxt, getattr(best, value))
        got = {(r.from_block, r.from_tx): ((r.to_block, r.to_tx), r[4])
               for r in query(spark, odd).collect()}
        assert got == expected, log


def test_heavy_hitters_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    k = 20
    truth = {(r.root_pro_id, r.root_pub_id): r.n_collects
             for r in audits.root_collect_counts(spark, folder).collect()}
    total = sum(truth.values())
    err = 0.001 * total
    got = {(r.root_pro_id, r.root_pub_id): r.n_est
           for r in audits.heavy_hitter_roots(spark, folder, k).collect()}
    assert len(got) <= k
    for key, n in truth.items():
        if n >= total / k:
            assert key in got
    for key, est in got.items():
        assert abs(est - truth[key]) <= err
        assert truth[key] >= total / (2 * k) - err


def test_registry_and_late_arrivals_match_direct_passes(spark, odd):
    logs = [r for r in flow.dimension_logs(spark, odd).collect() if r.log == "currency"]
    expected = {}
    for r in logs:
        best = expected.get(r.currency)
        rank = (-r.timestamp, r.arrival_seq)
        if best is None or rank < best[0]:
            expected[r.currency] = (rank, r.decimals)
    got = {r.currency: (r.decimals, r.n_registrations, r.first_ts, r.last_ts)
           for r in audits.currency_registry(spark, odd).collect()}
    assert set(got) == set(expected)
    for cur, (_, decimals) in expected.items():
        rows = [r for r in logs if r.currency == cur]
        assert got[cur] == (decimals, len(rows), min(r.timestamp for r in rows),
                            max(r.timestamp for r in rows))

    from feeledger.plans.staging import stage

    firsts = stage(spark, odd).events_of(spark, "polygon_lens_collect").collect()
    late = {(r.hash, r.log_index): int((r.kafka_ts.replace(tzinfo=dt.timezone.utc).timestamp()
                                        - r.ts)) for r in firsts
            if r.kafka_ts.replace(tzinfo=dt.timezone.utc).timestamp() - r.ts > 3600}
    got_late = {(r.hash, r.log_idx): r.lag_s for r in audits.late_arrivals(spark, odd).collect()}
    assert got_late == late


def test_unregistered_and_rate_block_pairs_match_direct_passes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    terms = flow.fee_terms(spark, folder).collect()
    joined = flow.join_root_publication(spark, folder).collect()
    logs = flow.dimension_logs(spark, folder).collect()
    registered = {r.currency for r in logs if r.log == "currency"}
    expected = {}
    for t in terms:
        if t.currency not in registered:
            expected.setdefault(t.currency, [0, 0])[0] += 1
    for j in joined:
        if j.currency in expected:
            expected[j.currency][1] += 1
    got = {r.currency: [r.n_publications, r.n_collects]
           for r in audits.unregistered_currencies(spark, folder).collect()}
    assert got == expected

    changes = {(r.block_number, r.transaction_index) for r in logs if r.log == "treasury_fee"}
    facts = flow.asof_treasury_fee(spark, folder).collect()
    rate = {(f.pro_id, f.hash, f.log_idx): f.pform_rate for f in facts}
    scaled = flow.classify_collects_view(spark, folder).collect()
    keys = {(j.pro_id, j.hash, j.log_idx) for j in joined}
    pairs = set()
    for c in scaled:
        key = (c.pro_id, c.hash, c.log_idx)
        if key not in keys:
            continue
        for blk, tx in changes:
            if blk == c.blk_num:
                side = "before" if c.idx < tx else "at_or_after"
                pairs.add((*key, tx, side, rate.get(key)))
    got_pairs = {(r.pro_id, r.hash, r.log_idx, r.change_tx, r.side, r.pform_rate)
                 for r in audits.fee_change_block_collects(spark, folder).collect()}
    assert got_pairs == pairs


def test_waiting_collects_agree_with_conservation(spark, odd):
    waiting = audits.waiting_collects(spark, odd)
    outcomes = {r.outcome: r.n for r in audits.row_conservation(spark, odd).collect()}
    assert waiting.count() == outcomes["waiting"]
    states = {r.root_state for r in waiting.select("root_state").distinct().collect()}
    assert states <= {"free", "rejected", "absent"}
    paid = {(r.profile_id, r.pub_id) for r in flow.paid_publications(spark, odd).collect()}
    snapshot = read_table(spark, odd, "publication_snapshot").select("profileId", "pubId")
    snap_keys = {(r.profileId, r.pubId) for r in snapshot.collect()}
    for r in waiting.collect():
        assert (r.root_pro_id, r.root_pub_id) not in paid
        if r.root_state == "absent":
            assert (r.root_pro_id, r.root_pub_id) not in snap_keys


def test_replayed_rejects_are_ledger_rows(spark, data_dir):
    from feeledger.plans.replay import reject_replay

    folder = f"{data_dir}/sf0.01"
    replayed = reject_replay(spark, folder)
    assert replayed.count() > 0
    assert replayed.exceptAll(fee_ledger(spark, folder)).count() == 0
