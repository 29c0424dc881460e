"""Audits of the terms of sale against direct passes over the same rows."""

import random
from collections import Counter, defaultdict

import pytest

from feeledger.constants import CURRENCY, FEE_LAYOUTS, LEDGER_DDL, LEDGER_NAMES, PUBLICATION, TREASURY, TREASURY_FEE
from feeledger.operators.ranks import rows_before
from feeledger.plans.ledger import fee_ledger
from feeledger.plans.staging import stage
from feeledger.plans.terms_audit import fee_terms_versions, misbookings, terms_breaches, terms_versions

ARRIVAL = "arr_src int, arr_ts timestamp, arr_part int, arr_off bigint"


def test_rows_before_counts_lower_rows_of_a_hot_group(spark):
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.7 else rng.randrange(2, 9), rng.randrange(400)) for _ in range(3000)]
    found = rows_before(spark.createDataFrame(rows, "g int, x int"), ["g"], ["x"], "n").collect()
    groups = defaultdict(list)
    for g, x in rows:
        groups[g].append(x)
    assert sorted(map(tuple, found)) == sorted((g, x, sum(y < x for y in groups[g])) for g, x in rows)


def payload(fee_type, **terms):
    return "0x" + "".join(f"{terms.get(name, 0):064x}" for name in FEE_LAYOUTS[fee_type])


def sales(spark, rows):
    empty = dict.fromkeys(LEDGER_NAMES)
    return spark.createDataFrame([tuple((empty | r)[n] for n in LEDGER_NAMES) for r in rows], LEDGER_DDL)


def test_breaches_of_limits_and_end_times(spark):
    pubs = [(1, 1, 2, payload(2, collectLimit=2)), (2, 1, 3, payload(3, endTimestamp=100)),
            (3, 1, 4, payload(4, collectLimit=2**255, endTimestamp=2**63)), (4, 1, 1, payload(1)),
            (5, 1, 4, payload(4, collectLimit=0, endTimestamp=50))]
    rows = [{"pro_id": 9, "hash": f"0x{p}{i}", "log_idx": i, "root_pro_id": p, "root_pub_id": 1, "fee_type": f,
             "blk_num": 10 - i // 2, "idx": i % 2, "timestamp": 99 + i} for p, _, f, _ in pubs for i in range(4)]
    found = terms_breaches(sales(spark, rows), spark.createDataFrame(
        pubs, "profile_id int, pub_id int, fee_type int, payload string")).collect()
    got = {(r.root_pro_id, r.log_idx): (r.n_before, r.collect_limit, r.over_limit, r.end_time, r.after_end) for r in found}
    # Chain order is by block first, so that rows 2 and 3 come before rows 0 and 1.
    assert got == {(1, 0): (2, "2", True, None, False), (1, 1): (3, "2", True, None, False),
                   (2, 2): (0, None, False, "100", True), (2, 3): (1, None, False, "100", True),
                   **{(5, i): ((i + 2) % 4, "0", True, "50", True) for i in range(4)}}


def test_versions_are_numbered_by_first_occurrence(spark):
    from datetime import datetime

    day = [datetime(2023, 1, d) for d in range(1, 9)]
    one, two, three = ((1, amount, "0xc", "0xr", 5) for amount in ("10", "20", "30"))
    rows = [(7, 3, *two, 1, day[1], 0, 1), (7, 3, *one, 0, None, 3, 5), (7, 3, *two, 1, day[2], 0, 2),
            (7, 3, *three, 2, day[5], 0, 1), (7, 3, *one, 2, day[6], 0, 2), (8, 1, *three, 2, day[4], 0, 9)]
    occurrences = spark.createDataFrame(rows, "profile_id int, pub_id int, fee_type int, amount_raw string, "
                                              f"currency string, recipient string, referral_fee bigint, {ARRIVAL}")
    found = sorted((r.profile_id, r.version, r.amount_raw, r.n_sent, r.first_sent, r.used)
                   for r in terms_versions(occurrences).collect())
    assert found == [(7, 1, "10", 2, None, True), (7, 2, "20", 2, day[1], False), (7, 3, "30", 1, day[5], False),
                     (8, 1, "30", 1, day[4], False)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_used_versions_are_those_of_the_ledger(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    versions = fee_terms_versions(spark, folder).toPandas()
    kept = stage(spark, folder).events_of(spark, PUBLICATION).toPandas()
    used = versions[versions.used]
    columns = ["profile_id", "pub_id", "fee_type", "amount_raw", "currency", "recipient", "referral_fee"]
    assert sorted(map(tuple, used[columns].values)) == sorted(map(tuple, kept[columns].values))
    ledger = fee_ledger(spark, folder).toPandas()
    sold = Counter(zip(ledger.root_pro_id, ledger.root_pub_id))
    assert {(r.profile_id, r.pub_id): r.n_collects for r in used.itertuples() if r.n_collects} == sold
    assert versions[~versions.used].n_collects.sum() == 0
    assert stage(spark, folder).events_of(spark, CURRENCY).count() > 0


def test_misbookings_match_a_direct_search(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    staged, ledger = stage(spark, folder), fee_ledger(spark, folder)
    logs = [staged.events_of(spark, t) for t in (TREASURY, TREASURY_FEE)]
    changes = [[(r.block_number, r.tx_index, r.log_index, -i, r[value]) for i, r in enumerate(
        log.orderBy("arr_src", "arr_ts", "arr_part", "arr_off").collect())]
        for log, value in zip(logs, ("new_treasury", "new_treasury_fee"))]
    want = set()
    for r in ledger.collect():
        address, rate = (max((c for c in log if c[:2] <= (r.blk_num, r.idx)), default=(None,))[-1] for log in changes)
        if (r.pform_addr or "").lower() != (address or "").lower() or r.pform_rate != rate:
            want.add((r.pro_id, r.hash, r.log_idx, r.pform_addr, address, r.pform_rate, rate, r.amount * rate / 10000))
    found = misbookings(ledger, *logs).select("pro_id", "hash", "log_idx", "booked_addr", "due_addr", "booked_rate",
                                              "due_rate", "due_amount").collect()
    assert set(map(tuple, found)) == want and len(found) == len(want) > 0
