"""Fingerprints against the true similarity of small texts."""

import random

from feeledger.llm.fingerprints import earlier_matches, fingerprint, likeness


def some_words(seed: int, n: int) -> list[str]:
    random.seed(seed)
    return ["".join(random.choices("abcdefghij", k=5)) for _ in range(n)]


def test_likeness_estimates_jaccard(texts):
    a = some_words(1, 400)
    b = a[:300] + some_words(2, 100)
    df = texts([" ".join(a), " ".join(b), " ".join(a).upper() + "!"]).withColumn("f", fingerprint("text"))
    one, two, same = [r.f for r in df.orderBy("doc_id").collect()]
    runs = [{tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in (a, b)]
    true = len(runs[0] & runs[1]) / len(runs[0] | runs[1])
    found = df.sparkSession.createDataFrame([(one, two)], "a string, b string").select(likeness("a", "b")).first()[0]
    assert abs(found - true) < 0.15
    assert one == same


def test_earlier_matches_find_the_copy(texts):
    a = some_words(3, 300)
    near = a[:150] + ["changed"] + a[151:]
    df = texts([" ".join(a), " ".join(some_words(4, 300)), " ".join(near), None, ""]).withColumn("f", fingerprint("text"))
    found = earlier_matches(df, "doc_id", "f").collect()
    assert [(r.doc_id, r.match) for r in found] == [(2, 0)]
    assert found[0].jaccard > 0.8


def test_odd_texts(odd):
    rows = {r.doc_id: r.f for r in odd.withColumn("f", fingerprint("text")).collect()}
    assert rows[0] == rows[1] == rows[2] == "f" * 1024
    assert rows[3] == rows[4] != rows[5]
    assert odd.limit(0).withColumn("f", fingerprint("text")).count() == 0
