"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a table of log probabilities, one row per language, that every task gets as
a broadcast of fixed size. A text's score for a language is the sum over all of its runs
of three and four bytes; ASCII letters are lower-cased and other ASCII characters count as
spaces.

Defined cases: a null text, or one without any letter, is ``und`` with score 0, and so is
every text if no labelled text was given to learn from. Equal scores go to the language
that comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from feeledger.llm.words import row_ranges, text_bytes
from feeledger.sources.tables import read_table

BUCKETS = 1 << 16
SAMPLE_ROWS = 20_000
UNKNOWN = "und"
_SMOOTHING = 0.5
_PIECE = 1 << 19
_CODES = np.full(256, 32, np.uint32)
for _b in range(256):
    if _b >= 128 or chr(_b).isalpha():
        _CODES[_b] = ord(chr(_b).lower()) if _b < 128 else _b
_CHOICE = StructType([StructField("language", IntegerType()), StructField("score", DoubleType())])


@dataclass(frozen=True)
class LanguageModel:
    """``weights[i]`` holds the log probability of every bucket in ``languages[i]``; the
    last column is zero and stands for no n-gram."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray


def gram_buckets(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Buckets of the 3-byte and the 4-byte run at each position; BUCKETS past a text's end."""
    codes = np.concatenate([_CODES[raw], np.zeros(3, np.uint32)])
    three = codes[:-3] << np.uint32(16) | codes[1:-2] << np.uint32(8) | codes[2:-1]
    found = []
    for size, grams in ((3, three), (4, three << np.uint32(8) | codes[3:])):
        at = (grams * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int32)
        for back in range(1, size):
            last = offsets[1:] - back
            at[last[last >= offsets[:-1]]] = BUCKETS
        found.append(at)
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column("language").to_pylist()
        raw, offsets = text_bytes(batch.column("text"))
        for row, name in enumerate(names):
            own = raw[offsets[row]:offsets[row + 1]]
            total = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
            for at in gram_buckets(own, np.array([0, len(own)])):
                total += np.bincount(at, minlength=BUCKETS + 1)
    for name, total in counts.items():
        used = np.flatnonzero(total[:BUCKETS])
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)),
             pa.array(total[used])], ["language", "bucket", "n"])


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                    key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from rows whose text and language are set.

    At most about ``sample_rows`` rows take part, chosen evenly by a hash of ``key``, with
    their whole texts.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
    sums = (chosen.select("language", "text")
            .mapInArrow(_counted, "language string, bucket int, n bigint")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = tuple(sorted(set(sums["language"].to_pylist())))
    weights = np.zeros((len(languages), BUCKETS + 1))
    row = np.searchsorted(languages, sums["language"].to_pylist()) if languages else []
    weights[row, sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    totals = weights.sum(axis=1, keepdims=True)
    weights = np.log((weights + _SMOOTHING) / (totals + _SMOOTHING * BUCKETS))
    weights[:, BUCKETS] = 0
    return LanguageModel(languages, np.log(totals[:, 0] / max(1, totals.sum())),
                         weights.astype(np.float32))


def scores(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Log score of every text in every language."""
    raw, offsets = text_bytes(column)
    out = np.tile(model.priors, (len(column), 1))
    for low, high in row_ranges(offsets, _PIECE):
        bounds = offsets[low:high + 1] - offsets[low]
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            continue
        for at in gram_buckets(raw[offsets[low]:offsets[high]], bounds):
            for k, weights in enumerate(model.weights):
                out[filled + low, k] += np.add.reduceat(weights[at], bounds[filled],
                                                        dtype=np.float64)
    return out


def has_letters(text: str) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability given the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_CHOICE)
    def choose(column: pa.Array) -> pa.Array:
        logs = scores(shared.value, column)
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(share)],
                                          ["language", "score"])

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    names = F.array(*[F.lit(x) for x in model.languages])
    readable = has_letters(text)
    return (docs.withColumn("_choice", choose(text))
            .withColumn("lang_pred", F.when(readable, F.get(names, F.col("_choice.language")))
                        .otherwise(UNKNOWN))
            .withColumn("score", F.when(readable, F.col("_choice.score")).otherwise(0.0))
            .drop("_choice"))


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the keys that no model learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts)) == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is never learnt from."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out("doc_id", 5, 0).alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")
