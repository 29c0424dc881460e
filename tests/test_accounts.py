"""Account reports against plain SQL and direct passes."""

import math

import pytest
from test_ledger_oracle import duck

from feeledger.plans import accounts
from feeledger.plans.chains import publication_root_chains
from feeledger.plans.ledger import fee_ledger
from feeledger.plans.oracles import over_ledger

KEYS = {"wallet_statements": ["address", "currency", "month"], "collector_retention": ["cohort_week", "week_no"],
        "referral_network": ["mirr_addr", "origin_addr", "currency"]}


@pytest.mark.parametrize("name", KEYS)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_accounts_match_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    got = [r.asDict() for r in getattr(accounts, name)(spark, folder).collect()]
    result = duck(folder).execute(over_ledger(accounts.ACCOUNT_SQL[name]))
    columns = [d[0] for d in result.description]
    want = {tuple(row[k] for k in KEYS[name]): row for row in (dict(zip(columns, r)) for r in result.fetchall())}
    assert len(got) == len(want) > 0 and list(got[0]) == columns
    for row in got:
        other = want[tuple(row[k] for k in KEYS[name])]
        for column, value in row.items():
            if isinstance(value, float):
                assert math.isclose(value, other[column], rel_tol=1e-9, abs_tol=1e-6), (column, row, other)
            else:
                assert value == other[column], (column, row, other)


def test_statements_balance(spark, data_dir):
    rows = accounts.wallet_statements(spark, f"{data_dir}/sf0.001").toPandas()
    for _, own in rows.groupby("currency"):
        earned = own.author_earned.sum() + own.platform_earned.sum() + own.referral_earned.sum()
        assert earned == pytest.approx(own.paid.sum())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_threads_match_a_direct_pass(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    tops = {(r.profile_id, r.pub_id): (r.top_profile_id, r.top_pub_id) if r.status == "root" else (None, None)
            for r in publication_root_chains(spark, folder).collect()}
    want = {}
    for r in fee_ledger(spark, folder).collect():
        root = (r.root_pro_id, r.root_pub_id)
        top = tops[root]
        own = want.setdefault((*top, r.currency), [0, set(), set(), 0.0, 0.0])
        own[0] += 1
        own[1].add(root)
        own[2].add(r.origin_addr)
        own[3] += r.amount
        own[4] += r.amount if root != top else 0.0
    found = accounts.thread_revenue(spark, folder).collect()
    assert len(found) == len(want)
    for r in found:
        n, roots, authors, gross, replies = want[tuple(r)[:3]]
        assert tuple(r)[3:6] == (n, len(roots), len(authors))
        assert tuple(r)[6:] == pytest.approx((gross, replies))
