"""Language and toxicity on rows that no model has seen."""

import os

from pyspark.sql import functions as F

from feeledger.llm import languages, toxicity


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, folder).join(truth, "doc_id").where(
        "held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_a_language(spark, texts, odd):
    labelled = texts(["the cat and the dog", "der Hund und die Katze"]).withColumn(
        "lang", F.element_at(F.array(F.lit("en"), F.lit("de")), (F.col("doc_id") + 1).cast("int")))
    model = languages.learn_languages(labelled)
    found = {r.doc_id: r for r in languages.with_language(odd, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and found[0].score == 0
    assert found[3].lang_pred in ("en", "de")
    nothing = languages.learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in languages.with_language(odd, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, texts):
    # Invented texts: the made-up word "grumbleface" marks the toxic ones.
    values = [f"word{i} some text number{i % 7} {'grumbleface' if i % 5 == 0 else 'plain'}" for i in range(300)]
    docs = texts([*values, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    rows = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(rows) == 302
    assert all((rows[i].score >= toxicity.TOXIC_FROM) == (i % 5 == 0) for i in range(200, 300))
    assert set(rows[205].evidence) <= set(range(0, 200, 5))
    assert all(0 <= r.score < toxicity.TOXIC_FROM for r in (rows[300], rows[301]))


def test_document_frequencies_count_each_task_apart(spark):
    vectors = spark.range(3000, numPartitions=3).select(F.when(F.col("id") % 3 == 0, F.array(F.lit(0), F.lit(2))).otherwise(
        F.array().cast("array<int>")).alias("terms"))
    assert toxicity.document_frequencies(vectors, 4).tolist() == [1000, 0, 1000, 0]
    assert toxicity.document_frequencies(vectors.limit(0), 1).tolist() == [0]


def test_nearest_examples_are_exact():
    import numpy as np
    random = np.random.default_rng(5)
    rows = [{"doc_id": i, "toxic": i % 2, "terms": sorted(random.choice(40, 4, False).tolist()), "counts": [1, 2, 1, 3]}
            for i in range(700)]
    idf = random.random(40) + 0.5
    index = toxicity.index_examples(rows, idf)
    query = index.vector(np.array([3, 8, 21]), np.array([1.0, 2.0, 1.0]))
    cosines = {}
    for r in rows:
        own = index.vector(np.array(r["terms"]), np.array(r["counts"], float))
        cosines[r["doc_id"]] = sum(w * query[[3, 8, 21].index(t)] for t, w in zip(r["terms"], own) if t in (3, 8, 21))
    want = sorted(cosines.values(), reverse=True)[:toxicity.NEIGHBOURS]
    assert np.allclose(index.nearest(np.array([3, 8, 21]), query)[1], want)
