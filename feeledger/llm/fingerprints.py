"""Document fingerprints: MinHash over runs of five words.

A fingerprint holds, for each of 128 hash permutations, the smallest value over the
document's word runs. Two fingerprints agree in about the share of runs that the two
documents have in common (their Jaccard similarity), whatever the texts' lengths. Texts
that are equal, or differ only in case and punctuation, have equal fingerprints.

Defined cases: a null text counts as empty; texts without any word share one fingerprint,
which agrees with no other; a text of fewer than five words is one run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from feeledger.llm.words import row_ranges, shingle_hashes, text_bytes, word_hashes

SHINGLE_WORDS = 5
PERMUTATIONS = 128
BANDS = 16
SIMILAR = 0.8
_VALUE_CHARS = 8
_RUN_BLOCK = 1 << 15
_random = np.random.default_rng(20240607)
_XOR = _random.integers(0, 2**32, PERMUTATIONS, np.uint32)
_TIMES = _random.integers(0, 2**32, PERMUTATIONS, np.uint32) | np.uint32(1)


def signatures(column: pa.Array) -> np.ndarray:
    """One row of PERMUTATIONS values for each text; all ones where it has no word."""
    raw, offsets = text_bytes(column)
    words, word_at, _ = word_hashes(raw, offsets)
    out = np.full((len(column), PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    for low, high in row_ranges(word_at, _RUN_BLOCK):
        bounds = word_at[low:high + 1]
        runs, run_at = shingle_hashes(words[bounds[0]:bounds[-1]], bounds - bounds[0],
                                      SHINGLE_WORDS)
        filled = np.flatnonzero(np.diff(run_at)) + low
        if not len(filled):
            continue
        values = (runs >> np.uint64(32)).astype(np.uint32)
        starts, work = run_at[filled - low], np.empty_like(values)
        for k in range(PERMUTATIONS):
            np.bitwise_xor(values, _XOR[k], out=work)
            np.multiply(work, _TIMES[k], out=work)
            out[filled, k] = np.minimum.reduceat(work, starts)
    return out


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text, as hexadecimal characters."""
    rows = signatures(text).astype(">u4").tobytes().hex()
    size = PERMUTATIONS * _VALUE_CHARS
    return pa.array([rows[i:i + size] for i in range(0, len(rows), size)], pa.string())


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Share of equal values in two fingerprints: an estimate of the texts' similarity."""
    shape = (-1, PERMUTATIONS, _VALUE_CHARS)
    a, b = (text_bytes(x)[0].reshape(shape) for x in (one, other))
    return pa.array((a == b).all(axis=2).mean(axis=1))


def earlier_matches(prints: DataFrame, key: str, column: str, similar: float = SIMILAR
                    ) -> DataFrame:
    """For each document, the first document that a band of the fingerprint leads to.

    Documents that agree in all eight values of one of 16 bands meet. Each is compared
    with the smallest ``key`` of its band, never with all others there, and stays only if
    the whole fingerprints confirm a similarity of ``similar``. Returns ``key``,
    ``match`` and ``jaccard``, one row per document that has such a match; the closest
    one wins, ties go to the smallest key. Documents without words match nothing.
    """
    step = PERMUTATIONS // BANDS * _VALUE_CHARS
    blank = "f" * (PERMUTATIONS * _VALUE_CHARS)
    distinct = (prints.where(F.col(column) != blank).groupBy(column)
                .agg(F.min(key).alias("first")))
    bands = distinct.select("first", F.posexplode(F.array(*[
        F.xxhash64(F.substring(column, 1 + i * step, step)) for i in range(BANDS)
    ])).alias("band", "value"))
    heads = bands.groupBy("band", "value").agg(
        F.min("first").alias("match"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pairs = (bands.join(heads, ["band", "value"]).where("first > match")
             .select("first", "match").distinct())
    mine = distinct.select("first", F.col(column).alias("one"))
    theirs = distinct.select(F.col("first").alias("match"), F.col(column).alias("other"))
    checked = (pairs.join(mine, "first").join(theirs, "match")
               .withColumn("jaccard", likeness("one", "other"))
               .where(F.col("jaccard") >= similar))
    return (checked.groupBy("first")
            .agg(F.max_by(F.struct("match", "jaccard"),
                          F.struct("jaccard", -F.col("match"))).alias("best"))
            .select(F.col("first").alias(key), "best.match", "best.jaccard"))

