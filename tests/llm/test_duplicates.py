"""Repeated lines and near duplicates against direct searches."""

import random

from feeledger.llm import line_dedup, near_duplicates


def test_repeated_runs_equal_a_direct_search(texts):
    random.seed(4)
    lines = [" ".join(random.choices("abcdefgh", k=random.randrange(9))) for _ in range(12)]
    values = ["\n".join(random.choices(lines, k=random.randrange(30))) for _ in range(30)]
    values += [values[3], None, "", values[5] + "\nend"]
    docs = [v.split("\n") if v is not None else [] for v in values]
    gone = set()
    for i, own in enumerate(docs):
        for a in range(len(own)):
            for j in range(i + 1):
                for b in range(len(docs[j]) if j < i else a):
                    n = 0
                    while a + n < len(own) and b + n < len(docs[j]) and own[a + n] == docs[j][b + n]:
                        n += 1
                    if sum(len(x.split()) for x in own[a:a + n]) >= 20:
                        gone |= {(i, a + k) for k in range(n)}
    rows = line_dedup.without_repeats(texts(values), least_words=20).orderBy("doc_id").collect()
    assert len(gone) > 20
    for row, value, own in zip(rows, values, docs, strict=True):
        kept = [x for k, x in enumerate(own) if (row.doc_id, k) not in gone]
        assert row.text == (None if value is None else "\n".join(kept))
        assert row.n_removed == len(own) - len(kept) and row.name == "extra"


def test_short_repeated_lines_go_and_single_words_stay(texts):
    values = ["Menu\nsubscribe to our letter\none", "two\nsubscribe to our letter\nthree", "four\nMenu\nfive"]
    rows = line_dedup.without_repeats(texts(values)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [values[0], "two\nthree", values[2]]


def test_classes_equal_those_of_all_pairs(texts):
    random.seed(8)
    base = [["".join(random.choices("abcdefg", k=4)) for _ in range(120)] for _ in range(6)]
    values = []
    for words in base:
        for _ in range(25):
            own = list(words)
            for _ in range(random.randrange(7)):
                own[random.randrange(len(own))] = "".join(random.choices("xyz", k=6))
            values.append(" ".join(own))
    values += [None, "", "...", "one", "one", "One!", "two words"]
    runs = []
    for value in values:
        w = (value or "").lower().replace("...", "").replace("!", "").split()
        runs.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    top = list(range(len(values)))
    for _ in range(10):  # until no label changes
        for a in range(len(values)):
            for b in range(a):
                both = len(runs[a] & runs[b])
                if both >= 0.8 * len(runs[a] | runs[b]) and both or (values[a] or "") == (values[b] or ""):
                    top[a] = top[b] = min(top[a], top[b])
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(texts(values)).collect()}
    assert found == dict(enumerate(top))


def test_texts_meet_however_often_they_repeat_a_passage(texts):
    random.seed(3)
    passages = [" ".join("".join(random.choices("abcdefg", k=6)) for _ in range(200)) for _ in range(10)]
    values = [x for p in passages for x in (p, " ".join([p] * 10))]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(texts(values)).collect()}
    assert found == {i: i - i % 2 for i in range(20)}


def test_empty_tables(texts):
    none = texts(["x"]).limit(0)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert line_dedup.without_repeats(none).count() == 0
