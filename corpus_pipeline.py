"""Turning a table of documents into token ids for training, in five stages.

1. language identification: documents without letters, or in a language that is not wanted, go;
2. line deduplication: later copies of repeated runs of lines are cut out;
3. near-duplicate detection: one document of each group stays;
4. benchmark decontamination: documents with passages of test items go;
5. SentencePiece encoding: ids of the documents that are left.

Every stage is a function of (spark, docs, folder) that works on all rows its predecessor
kept. Its result is written as Parquet, which is the point to resume from, and read again
as the next stage's documents. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import decontamination, languages, line_dedup, near_duplicates, pieces
from feeledger.session import new_run_dir
from feeledger.sources.tables import read_table


#: Languages that the corpus is meant to hold.
WANTED_LANGUAGES = ("de", "en", "es", "fr")


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is in one of WANTED_LANGUAGES, whatever their label says.

    The languages are learnt from the labelled documents. Without any label nothing tells
    languages apart, and all documents with letters stay.
    """
    model = languages.learn_languages(docs)
    if not model.languages:
        return docs.where(languages.has_letters("text"))
    judged = languages.with_language(docs.select("*", F.col("text").alias("_text")), model, "_text")
    return judged.where(F.col("lang_pred").isin(*WANTED_LANGUAGES)).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of repeated runs of lines; n_chars follows the text."""
    cut = line_dedup.without_repeats(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, ids and their number, for every document."""
    ids = docs.select("doc_id", pieces.piece_ids("text", pieces.default_model()).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language", keep_wanted_languages),
    ("lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_test_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, place = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
