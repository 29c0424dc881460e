"""Interaction audit of text filters: what each filter removes in every order.

Five filters, A to E, judge every text. How filters overlap decides what a pipeline loses,
so the audit answers for every order of the five, step by step, and gives each filter its
fair share.

Which filters a document fails makes it one of 32 kinds, and all answers follow from how
many documents of each kind a source has. Removing documents is a game among filters: a
coalition's worth is the number of documents that fail any of its members. The Hart-Mas-Colell
potential of a coalition is built from those one filter smaller,

    P(S) = (worth(S) + sum of P(S without i)) / |S|,

and a filter's Shapley value is P(all) - P(all without it). Potentials are kept times |S|!,
so that they stay whole numbers. A step of an order removes worth(S with i) - worth(S).

Copies need no join and no group in one task: documents are first counted per text, all as
copies, and then the first document of each text is moved to the kind without E.

Defined cases: a null text counts as empty, and empty texts are copies of one another; a null
source counts as an empty one. A document has the quality or toxic label if any of its label
rows has it. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.sources.tables import read_table

FILTERS = "ABCDE"
KINDS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = re.compile(rb"[#$%&*|]")
_AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_failures(text: str | Column) -> Column:
    """Which of the filters A to D a text fails, as bits from A on.

    A: too few words; B: too few different ones; C: too many capital letters; D: markup
    characters. Words are separated by ASCII white space.
    """

    @F.arrow_udf("int")
    def failures(column: pa.Array) -> pa.Array:
        found = []
        for value in column:
            raw = value.as_py() or ""
            points, raw = len(raw), raw.encode()
            words = raw.split()
            capitals = len(raw) - len(raw.translate(None, _CAPITALS))
            found.append((len(words) < LEAST_WORDS)
                         | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
                         | (100 * capitals > MOST_CAPITALS_PERCENT * points) << 2
                         | (_MARKS.search(raw) is not None) << 3)
        return pa.array(found, pa.int32())

    return failures(text)


def kind_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, kind (bits of the filters that fail) and the number of all, good and toxic
    documents of that kind; ``docs`` has doc_id, text and source, ``labels`` has doc_id,
    quality and toxic."""
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("bigint")).alias("good"),
        F.max((F.col("toxic") == 1).cast("bigint")).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    # The digest stands for the text, so that texts never leave their task.
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                         F.sha2(text, 256).alias("same"), text_failures(text).alias("kind"))
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    counted = [F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    own = F.struct("doc_id", "part", "good", "toxic")
    texts = marked.groupBy("same", "kind", "part").agg(*counted, F.min(own).alias("first"))
    everyone = texts.select("part", F.col("kind").bitwiseOR(COPY).alias("kind"), "n", "good", "toxic")
    first = texts.groupBy("same", "kind").agg(F.min("first").alias("f"))

    def moved(kind: Column, sign: int) -> DataFrame:
        return first.select("f.part", kind.alias("kind"), F.lit(sign).cast("bigint").alias("n"),
                            (F.col("f.good") * sign).alias("good"), (F.col("f.toxic") * sign).alias("toxic"))

    rows = everyone.unionByName(moved(F.col("kind").bitwiseOR(COPY), -1)).unionByName(moved(F.col("kind"), 1))
    return rows.groupBy("part", "kind").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def worths(counts: np.ndarray) -> np.ndarray:
    """Of every coalition of filters, how many documents fail at least one member."""
    kinds = np.arange(KINDS)
    return ((kinds[:, None] & kinds[None, :]) != 0) @ counts


def potentials(worth: np.ndarray) -> list[int]:
    """Of every coalition S, its potential times |S|!."""
    found = [0] * KINDS
    for coalition in range(1, KINDS):
        members = [1 << i for i in range(len(FILTERS)) if coalition >> i & 1]
        found[coalition] = (factorial(len(members) - 1) * int(worth[coalition])
                            + sum(found[coalition ^ m] for m in members))
    return found


def audited(part: str, counts: np.ndarray) -> list[tuple]:
    """All steps of all orders for one part; ``counts`` holds all, good and toxic documents
    of each kind."""
    worth, good, toxic = (worths(c) for c in counts)
    potential, size = potentials(worth), int(counts[0].sum())
    everyone = KINDS - 1
    # Times 120 orders: what a filter removes over all of them.
    shapley = [potential[everyone] - len(FILTERS) * potential[everyone ^ 1 << i] for i in range(len(FILTERS))]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before, name = 0, "".join(FILTERS[i] for i in order)
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = int(worth[after] - worth[before])
            rows.append((part, name, step, size - int(worth[after]), removed, int(worth[1 << i]) - removed,
                         int(counts[0][1 << i]), int(good[after] - good[before]),
                         int(toxic[after] - toxic[before]), shapley[i]))
            before = after
    return rows


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every source, order of the filters and step: what the step keeps, removes and loses."""
    columns = [F.coalesce(F.max(F.when(F.col("kind") == k, F.col(c))), F.lit(0)).alias(f"{c}{k}")
               for c in ("n", "good", "toxic") for k in range(KINDS)]
    parts = kind_counts(docs, labels).groupBy("part").agg(*columns)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _AUDIT.split(", ")]
        for batch in batches:
            table = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], np.int64)
            for at, part in enumerate(batch.column(0).to_pylist()):
                rows = audited(part, table[:, at].reshape(3, KINDS))
                kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return parts.mapInArrow(audit, _AUDIT)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the five text filters overlap on the documents of every source."""
    return filter_interactions(read_table(spark, folder, "documents").select("doc_id", "text", "source"),
                               read_table(spark, folder, "labels"))
