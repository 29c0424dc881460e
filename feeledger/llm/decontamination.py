"""Benchmark decontamination: finding passages of test items in documents.

Both sides are cut into words: runs of digits, lower-cased ASCII letters and other
non-ASCII characters. A window is ten consecutive words of an item, or all words of a
shorter one, and a document's words are hit where a window occurs in it.

Candidates come from winnowing: of every five neighbouring runs of six words only the one
with the smallest hash is kept. Two texts that share ten words in a row keep at least one
common run, so no occurrence is missed, and two thirds of the runs never leave their
task. Hits are then extended to whole windows in the candidate documents.

Defined cases: null texts and texts without words have no windows and no hits; repeated
items count once for each item_id; a null item_id counts towards the hit words but is not
listed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.session import new_run_dir
from feeledger.sources.tables import read_table

WINDOW = 10
GRAM = 6
KEPT_OF = WINDOW - GRAM + 1
BROADCAST_ROWS = 1_000_000
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """One hash for each word; none for a null text."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    words = F.regexp_extract_all(low, F.lit(_WORD), F.lit(0))
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _run(column: str, size: int, combine) -> Column:
    """``combine`` over every ``size`` neighbours in an array column."""
    steps = F.sequence(F.lit(0), F.size(column) - size)
    made = F.transform(steps, lambda i: combine(*[F.get(F.col(column), i + k) for k in range(size)]))
    return F.when(F.size(column) >= size, made).otherwise(F.array().cast("array<bigint>"))


def with_prints(texts: DataFrame, short: list[int]) -> DataFrame:
    """Add ``prints``, the winnowed runs of ``words``, and for every length in ``short``
    all runs of so many words, since winnowing promises nothing for shorter windows."""
    kept = (texts.withColumn("grams", _run("words", GRAM, F.xxhash64))
            .withColumn("kept", _run("grams", KEPT_OF, F.least)))
    runs = [_run("words", n, F.xxhash64) if n > 1 else
            F.transform("words", lambda w: F.xxhash64(w)) for n in short]
    return kept.withColumn("prints", F.array_distinct(F.concat("kept", *runs))).drop("grams", "kept")


def sized(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it has few rows; else Spark shuffles it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns for every document doc_id, n_words, n_hit (words inside an occurring window)
    and items (sorted ids, as strings, of the items with occurring windows).
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "decontamination")
    (items.select("item_id", word_hashes(F.col("text")).alias("words"))
     .where(F.size("words") > 0).write.parquet(f"{run}/items"))
    tests = spark.read.parquet(f"{run}/items")
    short = [r[0] for r in tests.select(F.size("words").alias("n")).where(F.col("n") < WINDOW)
             .distinct().orderBy("n").collect()]
    (with_prints(docs.select("doc_id", word_hashes(F.col("text")).alias("words")), short)
     .select("doc_id", F.size("words").cast("bigint").alias("n_words"), "prints")
     .write.parquet(f"{run}/prints"))
    prints = spark.read.parquet(f"{run}/prints")
    test_prints = sized(with_prints(tests, short).select(F.explode("prints").alias("print")).distinct())
    near = (prints.select("doc_id", F.explode("prints").alias("print"))
            .join(test_prints, "print", "left_semi").select("doc_id").distinct())
    near.write.parquet(f"{run}/near")

    lengths = [*short, WINDOW]

    def windows(texts: DataFrame, key: str, wanted: Callable[[Column], Column]) -> DataFrame:
        """Runs of a window's length for which ``wanted``: key, place, length and hash."""
        def cut(n: int) -> Column:
            return F.transform(_run("words", n, F.xxhash64), lambda h, i: F.struct(
                i.alias("place"), F.lit(n).alias("length"), h.alias("window")))

        return texts.select(key, F.inline(F.filter(F.concat(*[cut(n) for n in lengths]), wanted)))

    # Each row of an item has windows of its own length.
    wanted = windows(tests, "item_id", lambda x: x["length"] == F.least(F.size("words"), F.lit(WINDOW)))
    wanted = wanted.groupBy("window", "length").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    texts = (docs.select("doc_id", "text").join(sized(spark.read.parquet(f"{run}/near")), "doc_id")
             .select("doc_id", word_hashes(F.col("text")).alias("words")))
    windows(texts, "doc_id", lambda x: F.lit(True)).join(sized(wanted), ["window", "length"]).select(
        "doc_id", "place", (F.col("place") + F.col("length")).alias("end"), "ids"
    ).write.parquet(f"{run}/hits")
    hits = spark.read.parquet(f"{run}/hits")
    before = Window.partitionBy("doc_id").orderBy("place", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("place", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = (hits.select("doc_id", F.greatest(new, F.lit(0)).alias("new"))
               .groupBy("doc_id").agg(F.sum("new").alias("n_hit")))
    found = (hits.select("doc_id", F.explode("ids").alias("id")).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set("id")).alias("items")))
    return (prints.select("doc_id", "n_words").join(covered, "doc_id", "left")
            .join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of passages of the benchmark's items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
