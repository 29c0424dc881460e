"""Influence of authors against a direct solution of its equations."""

import numpy as np
import pytest

from feeledger.plans.influence import author_influence, influence, recommendations
from feeledger.plans.ledger import fee_ledger

SCHEMA = "giver string, author string, n bigint"


def solved(given):
    """Solve influence = 0.15 / N + 0.85 * (idle / N + what recommenders pass on) as linear equations."""
    names = sorted({a for g, w, _ in given for a in (g, w)})
    at, size = {a: i for i, a in enumerate(names)}, len(names)
    moves = np.zeros((size, size))
    for giver, author, n in given:
        moves[at[author], at[giver]] += n
    sums = moves.sum(0)
    moves = np.where(sums > 0, moves / np.where(sums > 0, sums, 1), 1 / size)
    return dict(zip(names, np.linalg.solve(np.eye(size) - 0.85 * moves, np.full(size, 0.15 / size))))


def check(rows, given):
    want = solved(given)
    assert len(rows) == len(want)
    for r in rows:
        assert r.influence == pytest.approx(want[r.address], rel=1e-4)
        assert r.influence >= 0.15 / len(rows)
        assert r.n_received == sum(n for _, a, n in given if a == r.address)
        assert r.n_given == sum(n for g, _, n in given if g == r.address)
    assert sum(r.influence for r in rows) == pytest.approx(1)


def random_graph():
    random = np.random.default_rng(3)
    pairs = {(int(a), int(b)) for a, b in random.integers(0, 40, (90, 2)) if a != b}
    return [(f"a{a}", f"a{b}", int(random.integers(1, 9))) for a, b in sorted(pairs)]


@pytest.mark.parametrize("given", [
    [("a", "b", 3)],
    [("a", "b", 1), ("b", "a", 5)],  # nothing ever leaves this pair
    [(f"r{i}", "star", i + 1) for i in range(30)] + [("star", "r0", 2), ("r0", "other", 7)],
    random_graph(),
], ids=["one", "pair", "star", "random"])
def test_influence_solves_its_equations(spark, given):
    check(influence(spark.createDataFrame(given, SCHEMA)).collect(), given)


def test_doubled_and_missing_recommendations(spark):
    given = [("a", "b", 1), ("c", "b", 2), ("b", "a", 1), ("b", "d", 2)]
    once, twice = ({r.address: r.influence for r in influence(spark.createDataFrame(
        [(g, a, n * k) for g, a, n in given], SCHEMA)).collect()} for k in (1, 2))
    assert once == pytest.approx(twice)
    assert influence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_which_sales_are_recommendations(spark):
    sales = [(1, "0xAB", "0xcd"), (1, "0xab", "0xCD"), (1, "0xCD", "0xcd"), (1, None, "0xcd"), (0, "0xab", "0xcd")]
    found = recommendations(spark.createDataFrame(sales, "recipient_type int, mirr_addr string, origin_addr string"))
    assert [tuple(r) for r in found.collect()] == [("0xab", "0xcd", 2)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influence_in_the_ledger(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    given = [tuple(r) for r in recommendations(fee_ledger(spark, folder)).collect()]
    assert given
    check(author_influence(spark, folder).collect(), given)
