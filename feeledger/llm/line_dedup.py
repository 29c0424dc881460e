"""Line deduplication: deleting later copies of repeated runs of lines.

A run counts if it has at least two words: a repeated line of several words goes, and a
one-word line stays unless its neighbours repeat with it. Documents are sequences of line
ids, and all suffixes of all sequences are grouped by common prefixes: first those that
share one line, then two, four, eight and so on, where each round joins the names of two
neighbouring halves (prefix doubling). Suffixes whose prefix occurs nowhere else leave at
once, so the rounds soon handle only the repeated parts.

For every line, the shortest run from there that has enough words, and the shortest one
that ends there, get a name from two overlapping prefixes. Suffixes with the same name
form an interval of common prefixes; its first member, by document and line, is the
original and the others are copies. The union of the copies is exactly the union of all
maximal repeated runs with enough words, without their first occurrences.

Defined cases: a null text stays null; lines end at line feeds and are compared exactly;
a document that is a copy as a whole keeps its row, with an empty text. A deleted line
always remains at some earlier place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from feeledger.session import new_run_dir
from feeledger.sources.tables import read_table

LEAST_WORDS = 2
_CUT = StructType([StructField("text", StringType()), StructField("n_lines", IntegerType()),
                   StructField("n_removed", IntegerType())])
_LINES = "doc_id bigint, line int, name bigint, ahead int, back int"


def _line_rows(least_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lines of every text: a hash, and how many lines from and up to there make
        ``least_words`` words (0: there are not enough)."""
        for batch in batches:
            for low in range(0, len(batch), 1000):
                some = batch.slice(low, 1000)
                parts = [[] for _ in range(5)]
                for doc, text in zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist()):
                    if text is None:
                        continue
                    lines = text.split("\n")
                    sums = np.cumsum([0] + [len(x.split()) for x in lines])
                    places = np.arange(len(lines))
                    ahead = np.searchsorted(sums, sums[:-1] + least_words) - places
                    back = places + 2 - np.searchsorted(sums, sums[1:] - least_words, side="right")
                    ahead[places + ahead > len(lines)] = 0
                    back[sums[1:] < least_words] = 0
                    names = b"".join(hashlib.blake2b(x.encode(), digest_size=8).digest() for x in lines)
                    for part, new in zip(parts, (np.full(len(lines), doc), places,
                                                 np.frombuffer(names, np.int64), ahead, back)):
                        part.append(new)
                if parts[0]:
                    kinds = (np.int64, np.int32, np.int64, np.int32, np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(p).astype(k)) for p, k in zip(parts, kinds)],
                        ["doc_id", "line", "name", "ahead", "back"])
    return rows


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows whose name occurs more than once."""
    names = rows.groupBy("name").count().where("count > 1").select("name")
    return rows.join(names, "name")


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Later copies of repeated runs: doc_id, start and end (exclusive) in lines."""
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "lines")
    docs.select("doc_id", "text").mapInArrow(_line_rows(least_words), _LINES).write.parquet(f"{run}/all")
    _repeated(spark.read.parquet(f"{run}/all")).write.parquet(f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    blocks = lines.select("doc_id", F.inline(F.array(
        F.struct(F.col("line").alias("start"), F.col("ahead").alias("size")),
        F.struct((F.col("line") - F.col("back") + 1).alias("start"), F.col("back").alias("size"))
    ))).where("size > 0").distinct()
    longest = blocks.agg(F.max("size")).first()[0] or 0

    # level k names the first 2^k lines of every suffix
    level = lines.select("doc_id", "line", "name")
    level.write.parquet(f"{run}/names/level=0")
    k = 0
    while 2 << k <= longest:
        right = level.select("doc_id", (F.col("line") - (1 << k)).alias("line"), F.col("name").alias("next"))
        both = level.join(right, ["doc_id", "line"]).select(
            "doc_id", "line", F.xxhash64("name", "next").alias("name"))
        k += 1
        both.write.parquet(f"{run}/pairs/level={k}")
        _repeated(spark.read.parquet(f"{run}/pairs/level={k}")).select("doc_id", "line", "name").write.parquet(
            f"{run}/names/level={k}")
        level = spark.read.parquet(f"{run}/names/level={k}")
        if level.isEmpty():
            break

    names = spark.read.parquet(f"{run}/names").select("level", "doc_id", "line", "name")
    depth = F.floor(F.log2("size") + 1e-9).cast("int")
    wanted = (blocks.withColumn("level", depth)
              .withColumn("line", F.col("start"))
              .withColumn("last", F.col("start") + F.col("size") - F.expr("shiftleft(1, level)")))
    ends = names.select("level", "doc_id", F.col("line").alias("last"), F.col("name").alias("end_name"))
    named = (wanted.join(names, ["level", "doc_id", "line"]).join(ends, ["level", "doc_id", "last"])
             .select("doc_id", "start", "size", F.xxhash64("size", "name", "end_name").alias("name")))
    named.write.parquet(f"{run}/blocks")
    named = spark.read.parquet(f"{run}/blocks")
    first = named.groupBy("name").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                      F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return (named.join(first, "name").where(F.struct("doc_id", "start") > F.col("first"))
            .select("doc_id", "start", (F.col("start") + F.col("size")).alias("end")))


@F.arrow_udf(_CUT)
def without_lines(text: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text without the lines of its runs, its number of lines, and of deleted ones."""
    out = []
    for own, cuts in zip(text.to_pylist(), runs.to_pylist()):
        lines = own.split("\n") if own is not None else []
        marks = np.zeros(len(lines) + 1, np.int64)
        for cut in cuts or ():
            marks[cut["start"]] += 1
            marks[cut["end"]] -= 1
        kept = np.cumsum(marks)[:-1] == 0
        if cuts:
            own = "\n".join(line for line, keep in zip(lines, kept.tolist()) if keep)
        out.append({"text": own, "n_lines": len(lines), "n_removed": int((~kept).sum())})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_removed", pa.int32())]))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``, and with the columns
    n_lines and n_removed."""
    runs = (repeated_runs(docs, least_words).groupBy("doc_id")
            .agg(F.collect_set(F.struct("start", "end")).alias("_runs")))
    cut = docs.join(runs, "doc_id", "left").withColumn("_cut", without_lines("text", "_runs"))
    return cut.select(*[F.col("_cut.text").alias(c) if c == "text" else F.col(c) for c in docs.columns],
                      "_cut.n_lines", "_cut.n_removed")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place already has."""
    return without_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", "text")
