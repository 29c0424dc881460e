"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over terms that set toxic and
clean examples apart. A term is a word or the first four, five or six bytes of one, so
that inflected forms of a stem count together. Terms are chosen by a chi-squared test on
the examples; document frequencies come from all documents.

The examples form an inverted index that is cut into blocks. It knows the largest weight
of every term in every block, which bounds the cosine of all examples there. Blocks with
the highest bounds are read first, and others only if they can hold a nearer example: the
nearest ones are exact. Each votes with the inverse of its distance.

Defined cases: a null or empty text, and any other text without a chosen term, gets the
share of toxic ones among the examples without such terms. Examples with equal texts
count once. Without any toxic example every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from feeledger.llm.languages import held_out
from feeledger.llm.words import row_ranges, text_bytes, word_hashes
from feeledger.session import new_run_dir
from feeledger.sources.tables import read_table

SAMPLE_ROWS = 12_000
MOST_TERMS = 4096
LEAST_CHI = 30.0
NEIGHBOURS = 15
TOXIC_FROM = 0.3
_STEMS = (4, 5, 6)
_BLOCK = 64
_FIRST_BLOCKS = 8
_PART_BYTES = 1 << 21
_VOTE = StructType([StructField("score", DoubleType()),
                    StructField("evidence", ArrayType(LongType()))])


def row_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, terms) of a text column: the words and stems of every text, with repeats."""
    raw, offsets = text_bytes(column)
    words, at, stems = word_hashes(raw, offsets, _STEMS)
    rows = np.repeat(np.arange(len(column)), np.diff(at))
    salted = [words, *(s ^ np.uint64(k) for k, s in zip(_STEMS, stems))]
    return np.tile(rows, len(salted)), np.concatenate(salted).view(np.int64)


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few bytes, as every byte of text takes many while it is hashed."""
    for batch in batches:
        for low, high in row_ranges(text_bytes(batch.column("text"))[1], _PART_BYTES):
            yield batch.slice(low, high - low)


def _example_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of a task hold each term."""
    terms, toxic = [np.empty(0, np.int64)], [np.empty(0, bool)]
    for batch in batches:
        labels = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for row in range(len(batch)):
            own = np.unique(row_terms(batch.column("text").slice(row, 1))[1])
            terms.append(own)
            toxic.append(np.full(len(own), labels[row]))
    names, at = np.unique(np.concatenate(terms), return_inverse=True)
    bad = np.bincount(at, np.concatenate(toxic), len(names)).astype(np.int64)
    good = np.bincount(at, minlength=len(names)) - bad
    for low in range(0, len(names), 100_000):
        part = slice(low, low + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (names, bad, good)],
                                         ["term", "bad", "good"])


def telling_terms(examples: DataFrame) -> np.ndarray:
    """The terms that set toxic and clean examples apart, at most MOST_TERMS, sorted."""
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n_bad, n_good = (float(sizes.get(x, 0)) for x in (1, 0))
    if not n_bad or not n_good:
        return np.empty(0, np.int64)
    counts = (examples.repartition(4).select("toxic", "text")
              .mapInArrow(_example_counts, "term bigint, bad bigint, good bigint")
              .groupBy("term").agg(F.sum("bad").cast("double").alias("a"),
                                   F.sum("good").cast("double").alias("b")))
    total, used = n_bad + n_good, F.col("a") + F.col("b")
    difference = F.col("a") * n_good - F.col("b") * n_bad
    chi = total * difference * difference / (used * (total - used) * n_bad * n_good)
    best = (counts.where((used >= 5) & (used < total)).withColumn("chi", chi)
            .where(F.col("chi") >= LEAST_CHI).orderBy(F.desc("chi"), "term").limit(MOST_TERMS))
    return np.sort(np.array([r["term"] for r in best.select("term").collect()], np.int64))


def term_vectors(docs: DataFrame, chosen: np.ndarray) -> DataFrame:
    """``doc_id`` with the positions of the chosen terms in its text, and their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(chosen)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        maybe = np.zeros(1 << 20, bool)  # tells most other terms apart without a search
        maybe[terms & 0xFFFFF] = True
        for batch in parts_of(batches):
            rows, found = row_terms(batch.column("text"))
            kept = np.flatnonzero(maybe[found & 0xFFFFF])
            place = np.searchsorted(terms, found[kept])
            real = terms[np.minimum(place, max(0, len(terms) - 1))] == found[kept] \
                if len(terms) else np.empty(0, bool)
            pairs, counts = np.unique(rows[kept][real] * MOST_TERMS + place[real],
                                      return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(batch) + 1) * MOST_TERMS)
            lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(
                x.astype(np.int32))) for x in (pairs % MOST_TERMS, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists],
                                             ["doc_id", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(
        vectors, "doc_id bigint, terms array<int>, counts array<int>")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """How many of the ``term_vectors`` hold each of the ``size`` chosen terms.

    Each task counts its own texts first and gives one row for each term, however many texts hold it.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["term", "texts"])

    counts = vectors.select("terms").mapInArrow(counted, "term bigint, texts bigint")
    total = np.zeros(size)
    for row in counts.groupBy("term").agg(F.sum("texts").alias("texts")).collect():
        total[row["term"]] = row["texts"]
    return total


@dataclass(frozen=True)
class Examples:
    """Inverted index of the labelled examples: ``starts[t, b]`` is where the postings of
    term t for block b begin in ``owners`` and ``weights``; ``tops[t, b]`` is the largest
    weight there."""

    ids: np.ndarray
    toxic: np.ndarray
    idf: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    tops: np.ndarray
    rest: float
    prior: float

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt((weights**2).sum())

    def _cosines(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples in ``blocks`` that share a term, and their cosines."""
        low = self.starts[terms][:, blocks]
        sizes = self.starts[terms][:, blocks + 1] - low
        n = sizes.ravel()
        at = np.arange(n.sum()) + np.repeat(low.ravel() - np.cumsum(n) + n, n)
        sums = np.bincount(self.owners[at], np.repeat(weights, sizes.sum(1)) * self.weights[at], len(self.ids))
        near = np.flatnonzero(sums)
        return near, sums[near]

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The NEIGHBOURS nearest examples and their cosines; ties go to the smallest id.

        The blocks with the highest bounds are read first, then at once all others that may
        still hold a nearer example than those found.
        """
        bounds = weights @ self.tops[terms]
        order = np.argsort(-bounds, kind="stable")
        near, cosines = self._cosines(terms, weights, order[:_FIRST_BLOCKS])
        least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(near) >= NEIGHBOURS else 0.0
        rest = order[_FIRST_BLOCKS:]
        rest = rest[(bounds[rest] > 0) & (bounds[rest] >= least - 1e-9)]
        if len(rest):
            more = self._cosines(terms, weights, rest)
            near, cosines = np.concatenate([near, more[0]]), np.concatenate([cosines, more[1]])
        first = np.lexsort((self.ids[near], -cosines.round(9)))[:NEIGHBOURS]
        return near[first], cosines[first]

    def vote(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """(score, ids of the examples that voted)."""
        if not len(terms) or not len(self.ids):
            return self.rest, []
        near, cosines = self.nearest(terms, self.vector(terms, counts))
        votes = 1 / (1.05 - np.minimum(cosines, 1))
        score = (votes @ self.toxic[near] + self.prior) / (votes.sum() + 1)
        return float(min(max(score, 0.0), 1.0)), self.ids[near].tolist()


def index_examples(rows: list, idf: np.ndarray) -> Examples:
    """Index rows of (doc_id, toxic, terms, counts)."""
    used = sorted((r for r in rows if r["terms"]), key=lambda r: (r["terms"], r["doc_id"]))
    bare = [r["toxic"] for r in rows if not r["terms"]]
    prior = float(np.mean([r["toxic"] for r in rows])) if rows else 0.0
    blocks = -(-len(used) // _BLOCK)
    terms = np.array([t for r in used for t in r["terms"]], np.int64)
    owners = np.repeat(np.arange(len(used)), [len(r["terms"]) for r in used])
    weights = (1 + np.log(np.array([c for r in used for c in r["counts"]], float))) * idf[terms]
    weights /= np.sqrt(np.bincount(owners, weights**2, len(used)))[owners]
    order = np.lexsort((owners, terms))
    terms, owners, weights = terms[order], owners[order], weights[order]
    places = terms * (blocks + 1) + owners // _BLOCK
    starts = np.searchsorted(places, np.arange(len(idf) * (blocks + 1))).reshape(len(idf), -1)
    tops = np.zeros((len(idf), blocks + 1))
    np.maximum.at(tops.reshape(-1), places, weights)
    return Examples(np.array([r["doc_id"] for r in used], np.int64),
                    np.array([r["toxic"] for r in used], float), idf, owners, weights, starts,
                    tops[:, :blocks], float(np.mean(bare)) if bare else prior, prior)


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
                    ) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by the labelled ones (doc_id, toxic).

    At most about ``sample_rows`` labelled documents serve as examples, chosen evenly by a
    hash of their ids. Returns doc_id, score (0 to 1) and evidence (ids of the examples
    that voted).
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    run = new_run_dir(spark, "toxicity")
    # A bounded number of ids, so that the texts stay where they are.
    (docs.select("doc_id", "text").where(F.col("text").isNotNull())
     .join(F.broadcast(known), "doc_id")
     .groupBy(F.sha2("text", 256).alias("same"))
     .agg(F.min_by(F.struct("doc_id", "text"), "doc_id").alias("one"), F.max("toxic").alias("toxic"))
     .select("one.doc_id", "toxic", "one.text").write.parquet(f"{run}/examples"))
    examples = spark.read.parquet(f"{run}/examples")
    terms = telling_terms(examples)
    term_vectors(docs, terms).write.parquet(f"{run}/vectors")
    vectors = spark.read.parquet(f"{run}/vectors")
    frequency = document_frequencies(vectors, max(1, len(terms)))
    idf = np.log((1 + vectors.count()) / (1 + frequency)) + 1
    rows = vectors.join(F.broadcast(examples.select("doc_id", "toxic")), "doc_id").collect()
    shared = spark.sparkContext.broadcast(index_examples(rows, idf))

    @F.arrow_udf(_VOTE)
    def vote(terms: pa.Array, counts: pa.Array) -> pa.Array:
        index = shared.value
        found = [index.vote(np.array(t, np.int64), np.array(c, float))
                 for t, c in zip(terms.to_pylist(), counts.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.float64()),
             pa.array([x for _, x in found], pa.list_(pa.int64()))], ["score", "evidence"])

    return vectors.select("doc_id", vote("terms", "counts").alias("v")).select(
        "doc_id", "v.score", "v.evidence")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is never learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id", 4, 2))
    return toxicity_scores(docs, labels).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")
