"""Near duplicates by order MinHash.

Two texts are near duplicates if they share at least 80 % of their different runs of five
words. For each of 12 hash permutations a text's sketch keeps its two smallest runs in the
order in which the text has them. There is one sketch over all runs, numbered by occurrence,
and one over the first occurrences only, so that texts meet however often each repeats a
passage. Texts that agree in a sketch meet in a bucket; at 80 %, with runs in the same order,
two texts miss each other in all 12 about five times in a million.

Texts in a bucket are not compared in all pairs. Each is first compared with two hubs of
the bucket; confirmed links make classes. Buckets that still hold several classes are
then finished: texts outside the bucket's main class are compared with all others there.

A parity sketch keeps most of those comparisons from becoming rows. It has 512 bits, and
each run of a text flips one. Every run that only one of two texts has flips at most one
bit, so texts whose sketches differ in more bits than similar texts differ in runs cannot
be similar; none is lost. What remains is verified by counting the runs that both texts
have, wherever they stand.

Defined cases: equal texts are always in one class, empty ones too, and nulls count as
empty. Texts without words are only alike if they are equal; a text of fewer than five
words is one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from feeledger.llm.words import mixed, row_ranges, shingle_hashes, text_bytes, word_hashes
from feeledger.session import new_run_dir
from feeledger.sources.tables import read_table

RUN_WORDS = 5
BANDS = 12
SIMILAR = 0.8
PARITY_LONGS = 8
_PIECE_WORDS = 1 << 16
_random = np.random.default_rng(7)
_XOR = _random.integers(0, 2**32, BANDS, np.uint32)
_TIMES = _random.integers(0, 2**32, BANDS, np.uint32) | np.uint32(1)
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def numbered(runs: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs with their occurrence number in the row mixed in, and those numbers."""
    own = mixed(runs ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.sort(own)
    twice = order[1:][order[1:] == order[:-1]]
    number = np.zeros(len(runs), np.uint64)
    if len(twice):
        at = np.flatnonzero(np.isin(own, twice))
        by = np.argsort(own[at], kind="stable")
        first = np.flatnonzero(np.append(True, own[at][by][1:] != own[at][by][:-1]))
        counts = np.diff(np.append(first, len(by)))
        number[at[by]] = np.arange(len(by)) - np.repeat(first, counts)
    return mixed(runs + number), number


def _smallest_two(order: np.ndarray, starts: np.ndarray, marked: np.ndarray, k: int) -> np.ndarray:
    """One key for each row of ``order``: its two smallest runs, in the text's order.

    The low half of a value in ``order`` is the run's place; the smallest ones are overwritten.
    """
    first = np.minimum.reduceat(order, starts) & np.uint64(0xFFFFFFFF)
    order[first.astype(np.int64)] = _TOP
    second = np.minimum.reduceat(order, starts)
    second = np.where(second == _TOP, first, second & np.uint64(0xFFFFFFFF))
    one = marked[np.minimum(first, second).astype(np.int64)]
    two = marked[np.maximum(first, second).astype(np.int64)]
    return mixed(one * np.uint64(3) + mixed(two + np.uint64(k))).view(np.int64)


def sketches(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys of every text, number of its different runs, their parity sketch).

    The first BANDS keys are over all runs, the others over the first occurrences.
    """
    raw, offsets = text_bytes(column)
    words, word_at, _ = word_hashes(raw, offsets)
    keys, sizes = np.zeros((len(column), 2 * BANDS), np.int64), np.zeros(len(column), np.int64)
    parity, width = np.zeros((len(column), PARITY_LONGS), np.int64), 64 * PARITY_LONGS
    for low, high in row_ranges(word_at, _PIECE_WORDS):
        bounds = word_at[low:high + 1]
        runs, at = shingle_hashes(words[bounds[0]:bounds[-1]], bounds - bounds[0], RUN_WORDS)
        counts = np.diff(at)
        filled = np.flatnonzero(counts)
        if not len(filled):
            continue
        rows = np.repeat(np.arange(high - low), counts)
        marked, number = numbered(runs, rows)
        single = number == 0
        sizes[low:high] = np.bincount(rows[single], minlength=high - low)
        flips = rows[single] * width + (runs[single] & np.uint64(width - 1)).astype(np.int64)
        odd = np.bincount(flips, minlength=(high - low) * width) & 1
        parity[low:high] = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(high - low, -1)
        short = (marked >> np.uint64(32)).astype(np.uint32)
        place = np.arange(len(runs), dtype=np.uint64)
        for k in range(BANDS):
            order = ((short ^ _XOR[k]) * _TIMES[k]).astype(np.uint64) << np.uint64(32) | place
            keys[filled + low, k] = _smallest_two(order, at[filled], marked, k)
            if single.all():
                keys[filled + low, BANDS + k] = keys[filled + low, k]
            else:
                order = ((short ^ _XOR[k]) * _TIMES[k]).astype(np.uint64) << np.uint64(32) | place
                order[~single] = _TOP
                keys[filled + low, BANDS + k] = _smallest_two(order, at[filled], marked, k)
    return keys, sizes, parity


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, parity = sketches(batch.column("text"))
        lists = [pa.ListArray.from_arrays(
            pa.array(np.arange(len(batch) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.reshape(-1)))
            for x in (keys, parity)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("same"), pa.array(sizes), *lists],
            ["doc_id", "same", "size", "keys", "parity"])


def share_enough(one: np.ndarray, other: np.ndarray, similar: float) -> bool:
    """Whether two texts have the share ``similar`` of their different runs in common."""
    both = len(np.intersect1d(one, other))
    total = len(np.unique(one)) + len(np.unique(other))
    return both >= max(1, int(np.ceil(similar * total / (1 + similar) - 1e-9)))


def may_be_similar(one: str, other: str, similar: float) -> Column:
    """False only if the sizes or parity sketches of two texts rule out that they are
    similar; ``one`` and ``other`` begin the names of their columns."""
    sizes = [F.col(f"{x}size") for x in (one, other)]
    differing = sum((F.bit_count(F.get(f"{one}parity", F.lit(i)).bitwiseXOR(F.get(f"{other}parity", F.lit(i))))
                     for i in range(PARITY_LONGS)), F.lit(0))
    most = (sizes[0] + sizes[1]) * ((1 - similar) / (1 + similar)) + 1e-6
    return (F.least(*sizes) >= similar * F.greatest(*sizes) - 1e-6) & (differing <= most)


def verified(pairs: DataFrame, docs: DataFrame, similar: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    @F.arrow_udf(BooleanType())
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(one), 512):
            sides = []
            for column in (one.slice(low, 512), other.slice(low, 512)):
                words, at, _ = word_hashes(*text_bytes(column))
                sides.append(shingle_hashes(words, at, RUN_WORDS))
            (a, a_at), (b, b_at) = sides
            out += [share_enough(a[a_at[i]:a_at[i + 1]], b[b_at[i]:b_at[i + 1]], similar)
                    for i in range(len(a_at) - 1)]
        return pa.array(out, pa.bool_())

    used = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(used, "doc_id")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    return pairs.join(left, "a").join(right, "b").where(alike("one", "other")).select("a", "b")


def components(links: DataFrame, run: str) -> DataFrame:
    """The smallest node of each node's connected component: node, top.

    Every round first hangs each node's larger neighbours, then its smaller ones, on the
    smallest node around, until all links are stars.
    """
    spark = links.sparkSession
    links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
                                 ).distinct().write.parquet(f"{run}/0")
    edges, before, step = spark.read.parquet(f"{run}/0"), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("top"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        hung = hung.where("a != b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("top"))
        small = (hung.join(least, "a").where("b != top").select(F.col("b").alias("a"), F.col("top").alias("b"))
                 .unionByName(least.select("a", F.col("top").alias("b")))).distinct()
        step += 1
        small.write.parquet(f"{run}/{step}")
        edges = spark.read.parquet(f"{run}/{step}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("top"))
        before = now


def near_duplicate_classes(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among its near duplicates, for every row."""
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "near")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    same = F.struct(F.xxhash64("text").alias("x"), F.hash("text").alias("y"), F.octet_length("text").alias("n"))
    (docs.withColumn("same", F.xxhash64(same)).select("doc_id", "same", "text")
     .mapInArrow(_sketched, "doc_id bigint, same bigint, size bigint, keys array<bigint>, parity array<bigint>")
     .write.parquet(f"{run}/sketches"))
    found = spark.read.parquet(f"{run}/sketches")
    heads = found.groupBy("same").agg(F.min_by(F.struct("doc_id", "size", "keys", "parity"), "doc_id").alias("h"))
    # A first-occurrence key that equals the other key of its band would only repeat the row.
    (heads.select("h.*").where("size > 0")
     .select("doc_id", "size", "keys", F.posexplode("keys").alias("at", "key"))
     .where((F.col("at") < BANDS) | (F.col("key") != F.get("keys", F.col("at") - BANDS)))
     .select("doc_id", "size", (F.col("at") % BANDS).alias("band"), "key")
     .write.parquet(f"{run}/buckets"))
    buckets = spark.read.parquet(f"{run}/buckets")

    chance = F.struct(F.xxhash64("doc_id", "band").alias("by"), "doc_id", "size")
    hubs = buckets.groupBy("band", "key").agg(
        F.min(chance).alias("one"), F.max(chance).alias("two"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = heads.select("h.doc_id", "h.size", "h.parity").where("size > 0")
    hubs = hubs.select("band", "key", F.inline(F.array("one", "two"))).select(
        "band", "key", F.col("doc_id").alias("hub"), F.col("size").alias("hub_size"))
    near_size = F.least("size", "hub_size") >= similar * F.greatest("size", "hub_size")
    (buckets.join(hubs, ["band", "key"]).where(near_size & (F.col("doc_id") != F.col("hub")))
     .select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
     .write.parquet(f"{run}/pairs"))
    tested = spark.read.parquet(f"{run}/pairs")
    first = (tested.join(marks.toDF("a", "a_size", "a_parity"), "a").join(marks.toDF("b", "b_size", "b_parity"), "b")
             .where(may_be_similar("a_", "b_", similar)).select("a", "b"))
    verified(first, docs, similar).write.parquet(f"{run}/links/step=1")
    classes = components(spark.read.parquet(f"{run}/links"), f"{run}/classes1")

    # Buckets that still hold several classes.
    placed = buckets.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "size", "band", "key", F.coalesce("top", "doc_id").alias("top"))
    sizes = placed.groupBy("band", "key", "top").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("band", "key").agg(
        F.max_by("top", F.struct("n", "top")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    split = placed.join(main.drop("parts"), ["band", "key"]).join(marks.drop("size"), "doc_id")
    split.write.parquet(f"{run}/split")
    split = spark.read.parquet(f"{run}/split")
    outside = split.where("top != main").select(
        "band", "key", *[F.col(c).alias(f"hub_{c}") for c in ("doc_id", "size", "top", "parity")])
    (split.join(outside, ["band", "key"])
     .where((F.col("top") != F.col("hub_top")) & may_be_similar("", "hub_", similar))
     .select(F.greatest("doc_id", "hub_doc_id").alias("a"), F.least("doc_id", "hub_doc_id").alias("b")).distinct()
     .join(tested, ["a", "b"], "left_anti").write.parquet(f"{run}/rest"))
    verified(spark.read.parquet(f"{run}/rest"), docs, similar).write.parquet(f"{run}/links/step=2")
    classes = components(spark.read.parquet(f"{run}/links"), f"{run}/classes2")

    tops = heads.select("same", F.col("h.doc_id").alias("node")).join(classes, "node", "left").select(
        "same", F.coalesce("top", "node").alias("class_id"))
    return found.select("doc_id", "same").join(tops, "same").select("doc_id", "class_id")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
