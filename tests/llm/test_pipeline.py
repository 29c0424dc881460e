"""Which documents the language stage of the corpus pipeline keeps."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_without_labels_readable_documents_stay(spark, texts):
    docs = texts(["the cat", "...", None, "der Hund"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_wanted_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3] and kept.columns == docs.columns


def test_documents_in_other_languages_go(spark, texts):
    # Invented labels: the last document has none, so that only its text can tell.
    values = ["the cat and the dog", "kissa ja koira", "the dog and the cat", "koira ja kissa"]
    docs = texts(values).withColumn("lang", F.expr("get(array('en', 'fi', 'en'), int(doc_id))"))
    kept = corpus_pipeline.keep_wanted_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
