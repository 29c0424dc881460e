"""Rows of views and audits compared, value by value, with direct passes in Python."""

import json
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from feeledger.constants import FEE_MODULES
from feeledger.plans import audits, flow, reports
from feeledger.plans.ledger import fee_ledger
from feeledger.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def kind_of(value):
    """Event type of a topic record, or bad_envelope."""
    try:
        envelope = json.loads(value or "")
    except ValueError:
        return "bad_envelope"
    if not (isinstance(envelope, dict) and isinstance(envelope.get("type"), str)
            and isinstance(envelope.get("data"), dict)):
        return "bad_envelope"
    seconds = envelope.get("timestamp")
    if seconds is not None and not re.fullmatch(r"[+-]?[0-9]+", str(seconds)):
        return "bad_envelope"
    return envelope["type"].lower()


def test_topic_type_counts(spark, odd):
    rows, places = Counter(), defaultdict(set)
    topic = read_table(spark, odd, "feed_messages").selectExpr(
        "date_format(to_utc_timestamp(kafka_ts, current_timezone()), 'yyyy-MM-dd') AS day",
        "value", "topic_partition", "topic_offset")
    for r in topic.collect():
        key = (r.day, kind_of(r.value))
        rows[key] += 1
        places[key].add((r.topic_partition, r.topic_offset))
    found = {(r.day and str(r.day), r.kind): (r.n, r.n_distinct)
             for r in audits.topic_type_counts(spark, odd).collect()}
    assert found == {key: (n, len(places[key])) for key, n in rows.items()}


def test_snapshot_scan_keeps_paid_publications(spark, odd):
    table = read_table(spark, odd, "publication_snapshot").collect()
    names = ("profileId", "pubId", "collectModuleReturnData", "type", "collectModule")
    paid = Counter(tuple(r[n] for n in names) for r in table if r.collectModule in FEE_MODULES)
    assert Counter(tuple(r[n] for n in names) for r in flow.snapshot_scan(spark, odd).collect()) == paid
    assert 0 < sum(paid.values()) < len(table)


def test_cumulative_earnings(spark, odd):
    days = defaultdict(lambda: defaultdict(list))
    for r in fee_ledger(spark, odd).collect():
        days[r.origin_addr, r.currency][r.timestamp // 86400].append(r.origin_amount)
    expected = {}
    for key, own in days.items():
        total = 0.0
        for day in sorted(own):
            total += math.fsum(own[day])
            expected[*key, day] = (math.fsum(own[day]), total)
    found = {(r.origin_addr, r.currency, r.n): (r.day_total, r.running_total)
             for r in reports.author_cumulative_earnings(spark, odd)
             .selectExpr("*", "unix_date(day) AS n").collect()}
    assert found.keys() == expected.keys() and found
    for key, sums in expected.items():
        assert found[key] == pytest.approx(sums, rel=1e-9, abs=1e-9)


def test_backlog_sums_up_waiting_collects(spark, odd):
    groups = defaultdict(list)
    for r in audits.waiting_collects(spark, odd).collect():
        groups[r.root_pro_id, r.root_pub_id, r.root_state].append(r.timestamp)
    found = {(r.root_pro_id, r.root_pub_id, r.root_state): (r.n_waiting, r.first_ts, r.last_ts)
             for r in audits.free_root_backlog(spark, odd).collect()}
    assert found == {key: (len(t), min(t), max(t)) for key, t in groups.items()}


def test_price_list(spark, odd):
    decimals = {r.currency: r.decimals for r in flow.join_latest_currency(spark, odd)
                .select("currency", "decimals").distinct().collect()}
    terms = {(r.profile_id, r.pub_id): r for r in flow.fee_terms(spark, odd).collect()}
    prices = audits.publication_price_list(spark, odd).collect()
    assert {(r.profile_id, r.pub_id) for r in prices} == terms.keys()
    compared = 0
    for r in prices:
        own = terms[r.profile_id, r.pub_id]
        assert (r.currency, r.referral_fee, r.recipient) == (own.currency, own.referral_fee, own.recipient)
        if (decimals.get(r.currency) or -1) >= 0:
            assert r.decimals == decimals[r.currency]
            assert r.price == float(Decimal(own.amount_raw).scaleb(-r.decimals))
            compared += 1
    assert compared


def test_replays_are_later_admissions(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    admitted = sorted(tuple(r) for r in audits.dedup_expiring(spark, folder)
                      .select("hash", "log_idx", "kafka_ts", "topic_partition", "topic_offset").collect())
    expected = []
    for _, group in groupby(admitted, key=lambda r: r[:2]):
        first, *later = group
        expected += [(*r, first[2]) for r in later]
    found = audits.dedup_expiring_replays(spark, folder).select(
        "hash", "log_idx", "kafka_ts", "topic_partition", "topic_offset", "first_kafka_ts").collect()
    assert sorted(tuple(r) for r in found) == expected and expected


def test_block_number_repair(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    blocks = {(r.hash, r.log_idx): r.blk_num for r in flow.classify_collects_view(spark, folder).collect()}
    expected = set()
    for r in read_table(spark, folder, "ledger_target").collect():
        true = blocks.get((r.hash, r.log_idx))
        if r.blk_num == r.log_idx and true not in (None, r.blk_num):
            expected.add((r.pro_id, r.hash, r.log_idx, r.blk_num, true))
    assert {tuple(r) for r in audits.ledger_blk_num_repair(spark, folder).collect()} == expected
    assert expected
