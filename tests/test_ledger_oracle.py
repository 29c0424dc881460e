"""The batch ledger and its reports against plain SQL run by DuckDB."""

import math

import duckdb
import pytest

from feeledger.plans import reports
from feeledger.plans.ledger import fee_ledger, fee_ledger_rejects
from feeledger.plans.oracles import fee_ledger_sql, over_ledger

TABLES = ["feed_messages", "publication_snapshot", "currency_snapshot", "treasury_snapshot",
          "treasury_fee_snapshot", "ledger_target"]
KEY = ["pro_id", "hash", "log_idx"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fee_ledger_matches_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}" if scale != "odd" else f"{data_dir}/../testdata/odd"
    folder = f"{data_dir}/odd" if scale == "odd" else folder
    got = fee_ledger(spark, folder).toPandas()
    want = duck(folder).execute(fee_ledger_sql()).df()
    assert len(got) == len(want) and len(got) > 0
    assert not got.duplicated(KEY).any()
    merged = got.merge(want, on=KEY, suffixes=("_s", "_o"))
    assert len(merged) == len(got)
    for col in got.columns:
        if col in KEY:
            continue
        for a, b in zip(merged[f"{col}_s"], merged[f"{col}_o"]):
            assert same(a, b) or (a != a and b is None) or (a is None and b != b), col


def test_reports_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duck(folder)
    for name, sql in reports.REPORT_SQL.items():
        got = getattr(reports, name)(spark, folder).toPandas()
        want = con.execute(over_ledger(sql)).df()
        assert len(got) == len(want), name
        gcols = [c for c in got.columns if got[c].dtype != float]
        for c in got.columns:
            if got[c].dtype == float:
                assert math.isclose(got[c].sum(), want[c].astype(float).sum(), rel_tol=1e-9,
                                    abs_tol=1e-9), (name, c)
        key_g = sorted(map(str, got[gcols].astype(str).values.tolist()))
        key_w = sorted(map(str, want[gcols].astype(str).values.tolist()))
        assert key_g == key_w, name


def test_rejects_account_for_lookup_failures(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rejects = fee_ledger_rejects(spark, folder)
    reasons = {r[0] for r in rejects.select("reject_reason").distinct().collect()}
    assert {"bad_envelope", "unknown_type", "bad_field"} <= reasons
    # Only a record whose value itself is null may have no text.
    assert rejects.where("record IS NULL AND reject_reason <> 'bad_envelope'").count() == 0


def test_top_publications_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sql = """
        SELECT currency, rank, root_pro_id, root_pub_id, gross FROM (
            SELECT currency, root_pro_id, root_pub_id, sum(amount) AS gross,
                   row_number() OVER (PARTITION BY currency
                                      ORDER BY sum(amount) DESC, root_pro_id, root_pub_id) AS rank
            FROM ledger GROUP BY currency, root_pro_id, root_pub_id)
        WHERE rank <= 10
    """
    want = duck(folder).execute(over_ledger(sql)).df()
    got = reports.top_publications_by_revenue(spark, folder, salts=4).toPandas()
    key = ["currency", "rank"]
    merged = got.merge(want, on=key, suffixes=("_s", "_o"))
    assert len(merged) == len(got) == len(want)
    assert (merged["root_pro_id_s"] == merged["root_pro_id_o"]).all()
    assert (merged["root_pub_id_s"] == merged["root_pub_id_o"]).all()


def test_large_input_paths_give_the_same_ledger(spark, data_dir):
    """Salted root join, shuffled as-of lookups and no broadcast hints, forced on."""
    from feeledger.plans.ledger import LedgerOptions, run_ledger

    folder = f"{data_dir}/sf0.001"
    options = LedgerOptions(broadcast_limit=0, heavy_min_rows=20, salts=4)
    got = run_ledger(spark, folder, options).ledger(spark).toPandas()
    want = duck(folder).execute(fee_ledger_sql()).df()
    merged = got.merge(want, on=KEY, suffixes=("_s", "_o"))
    assert len(merged) == len(got) == len(want)
    for col in ("amount", "pform_addr", "pform_rate", "decimals", "origin_amount"):
        for a, b in zip(merged[f"{col}_s"], merged[f"{col}_o"]):
            assert same(a, b) or (a is None and b is None) or (a != a and b != b), col


def test_quantiles_and_distinct_estimates_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ledger = fee_ledger(spark, folder).toPandas()
    for r in reports.approx_amount_quantiles(spark, folder).collect():
        values = sorted(ledger.loc[ledger.currency == r.currency, "amount"])
        assert r.n == len(values)
        slack = max(1, math.ceil(0.01 * r.n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * r.n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
    exact = ledger.dropna(subset=["collector"]).groupby(
        ["root_pro_id", "root_pub_id"])["collector"].nunique()
    for r in reports.approx_distinct_collectors(spark, folder).collect():
        truth = exact.get((r.root_pro_id, r.root_pub_id), 0)
        if truth < 100:
            assert r.n_collectors_est == truth
        else:
            assert abs(r.n_collectors_est - truth) <= 0.05 * truth
