"""The filter audit against running all orders of the filters directly."""

import random
import re
from collections import Counter
from itertools import permutations

from feeledger.llm.filter_audit import filter_interactions


def failed(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in (
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)),
        ("D", re.search(r"[#$%&*|]", text) is not None)) if fails)


def test_every_order_equals_a_direct_run(spark):
    random.seed(5)
    texts = [None, "", "", " \t", "a b\x1cc", "Short", "Short", "x " * 300, "x " * 300 + "#", "É" * 500]
    for _ in range(60):
        words = random.choices([f"w{i}" for i in range(random.choice([90, 2000]))], k=random.choice([150, 199, 200, 250]))
        texts += [" ".join(words) + random.choice(["", " $", " THE BIG NEWS OF THE DAY", "\nA"])] * random.choice([1, 1, 3])
    rows = [(i, t, random.choice(["s1", "s2", "", None]), "x") for i, t in enumerate(texts)]
    random.shuffle(rows)
    # Labels made up for the test; one document is labelled twice.
    marks = {i: (random.randrange(2), random.randrange(2)) for i in range(0, len(texts), 2)}
    labels = [(i, *m) for i, m in marks.items()] + [(0, *marks[0]), (10**6, 1, 1)]
    found = filter_interactions(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string, part string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()

    seen, parts = set(), {}
    for doc, text, source, _ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        parts.setdefault(source or "", {})[doc] = failed(text) + "E" * (text in seen)
        seen.add(text)
    want, shares = {}, Counter()
    for part, fails in parts.items():
        for order in permutations("ABCDE"):
            left = set(fails)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in fails[d]}
                left -= gone
                shares[part, name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f in fails.values()) - len(gone),
                    sum(f == name for f in fails.values()),
                    *[sum(marks.get(d, (0, 0))[i] for d in gone) for i in (0, 1)]]
    assert len(found) == len(want) == 3 * 600
    for r in found:
        assert list(r)[3:9] == want[r.part, r.filter_order, r.step]
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert filter_interactions(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
