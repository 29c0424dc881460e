"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers encode the same bytes: a space and the text. Where tokens of both end at the
same byte, the text is cut into groups; within a group, every token of A is linked to the
tokens of B that it shares bytes with. How many documents hold a pair of ids linked tells
which id of B usually stands for an id of A.

Most groups are one token on each side with the same bytes. A table from ids of A to such ids
of B, made once, recognises them, and they are counted in a vector as long as A's vocabulary.
Only the pairs of other groups are shuffled, and only once for each block of documents:

1. Each task cuts its documents into words, aligns every different word of a block once, and
   writes blocks: the words of each document, the links of each word, and in how many
   documents of the block each pair occurs.
2. Pairs are counted over all blocks, and each block gets the counts of its own pairs back.
3. Documents add up the counts of their links.

Defined cases: a null or empty text, or one that a tokenizer doesn't give back byte for byte,
has no tokens, and neither do repeated documents change anything but their counts. Special
tokens are never used; their strings in a text are plain text. Tokenizers must keep to words,
as byte-level BPE with the usual pattern and SentencePiece BPE without inner spaces do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from feeledger.llm.words import distinct_words, row_ranges, text_bytes
from feeledger.session import new_run_dir
from feeledger.sources.tables import read_table

BLOCK_BYTES = 2 << 20
GROUP_BYTES = 16 << 20  # a group of blocks in a file; a task writes and reads one at a time
_AT_ONCE = 10_000  # words
_SPACE = "▁"
# Texts whose spaces don't all stand alone between words; there, a word goes on over spaces
# that follow other white space.
_ODD = r"^$|^ | $|[\s\x0b\x1c-\x1f\x85\pZ] "
_WORD = re.compile(r" (?:[^ ]|(?<=\s) )*")
_BLOCKS = ("block bigint, docs array<bigint>, sizes array<int>, words array<int>, starts array<int>, "
           "links array<int>, pairs array<bigint>, held array<int>, same array<int>, same_held array<int>, "
           "n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, groups array<string>")
_RESULT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
           "count_sum bigint, groups_sha256 string")


class Aligner:
    """Encodes words with both tokenizers and links their tokens."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        by_char = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        signs = {}
        for code in (*range(0x800), *range(0x800, 0x110000, 0x1000)):
            if not 0xD800 <= code < 0xE000:
                signs.update(zip(by_char.pre_tokenize_str(chr(code))[0][0], chr(code).encode()))
        count = self.a.get_vocab_size()
        names = [self.a.id_to_token(i) for i in range(count)]
        self.bytes_a = [bytes(signs.get(c, 63) for c in name) for name in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.long_a, self.long_b = (np.array([len(x) for x in own]) for own in (self.bytes_a, self.bytes_b))
        # The identity map: for every id of A the id of B with the same bytes, or -1.
        whole = {own: i for i, own in enumerate(self.bytes_b) if not (
            self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        self.same = np.array([whole.get(own, -1) for own in self.bytes_a])
        # Ids as text, with the sign that follows them inside and at the end of a group's side.
        self.names = [f"{i}{sign}" for ids, signs in ((count, ",|"), (len(pieces), ",;"))
                      for sign in signs for i in range(ids)]

    def _kept(self, words: list[str], ids: list[list[int]], own: list[bytes]) -> np.ndarray:
        """Whether the ids of each word have its bytes."""
        if b"".join([own[i] for x in ids for i in x]) == "".join(words).encode():
            return np.ones(len(words), bool)
        return np.array([b"".join([own[i] for i in x]) == w.encode() for w, x in zip(words, ids)])

    def align(self, words: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Tokens, groups and links of words that each begin with a space.

        ``left`` and ``right`` are the linked ids, ``owner`` the word of each link.
        """
        ids_a = [x.ids for x in self.a.encode_batch_fast(words, add_special_tokens=False)]
        ids_b = self.b.encode([w[1:] for w in words], num_threads=1)
        # The library leaves out the space it adds if nothing follows it.
        ids_b = [x or [self.b.piece_to_id(_SPACE)] for x in ids_b]
        good = self._kept(words, ids_a, self.bytes_a) & self._kept(words, ids_b, self.bytes_b)
        if not good.all():
            ids_a, ids_b = ([x if ok else [] for x, ok in zip(ids, good)] for ids in (ids_a, ids_b))
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
        a, b = (np.array([i for x in ids for i in x], np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.long_a[a]), np.cumsum(self.long_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        # Every stretch between neighbouring token ends lies in one token of each side.
        stretches = np.union1d(ends_a, ends_b)
        left = np.searchsorted(ends_a, stretches)
        owner = np.repeat(np.arange(len(words)), n_a)
        last_a = np.append(group_a[1:] != group_a[:-1], True)[:len(a)]
        last_b = np.append(group_b[1:] != group_b[:-1], True)[:len(b)]
        size_a, size_b = len(self.bytes_a), len(self.bytes_b)
        codes = np.concatenate([a + size_a * last_a, 2 * size_a + b + size_b * last_b])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        shown = list(map(self.names.__getitem__, codes[order].tolist()))
        ends = np.cumsum(n_a + n_b).tolist()
        return {"good": good, "n_a": n_a, "n_b": n_b, "left": a[left], "right": b[np.searchsorted(ends_b, stretches)],
                "owner": owner[left], "n_groups": np.bincount(owner[last_a], minlength=len(words)),
                "groups": ["".join(shown[low:high]) for low, high in zip([0, *ends], ends)]}


@cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for each pair of files and worker process."""
    return Aligner(path_a, path_b)


def _words(text: str) -> list[str]:
    """A space and the text, cut before spaces that follow something else than white space;
    the words are given without their first space."""
    return [w[1:] for w in _WORD.findall(" " + text)] if text else []


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _block(aligner: Aligner, texts: pa.Array) -> dict[str, list]:
    """The columns of a block, but for its number and documents."""
    number, flat, sizes = distinct_words(texts, _ODD, _words)
    names, parts = [" " + w for w in number], []
    for low in range(0, max(1, len(names)), _AT_ONCE):
        parts.append(aligner.align(names[low:low + _AT_ONCE]))
        parts[-1]["owner"] += low
    own = {n: np.concatenate([p[n] for p in parts]) for n in parts[0] if n != "groups"}
    doc = np.repeat(np.arange(len(texts)), sizes)
    if not own["good"].all():  # a document with such a word has no tokens
        kept = np.bincount(doc, ~own["good"][flat], len(texts))[doc] == 0
        flat, doc = flat[kept], doc[kept]
        sizes = np.bincount(doc, minlength=len(texts))
    totals = {n: np.bincount(doc, own[n][flat], len(texts)).astype(np.int64) for n in ("n_a", "n_b", "n_groups")}

    linked = own["left"] << 32 | own["right"]
    pairs = _distinct(linked)
    link = np.searchsorted(pairs, linked)
    starts = np.searchsorted(own["owner"], np.arange(len(number) + 1))
    # Each document counts once for each of its pairs.
    used = _distinct(doc * len(number) + flat) if len(flat) else flat.astype(np.int64)
    doc, word = np.divmod(used, max(1, len(number)))
    count = (starts[1:] - starts[:-1])[word]
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[word], count)
    once = _distinct(np.repeat(doc, count) * len(pairs) + link[at]) if len(at) else at
    held = np.bincount(once % max(1, len(pairs)), minlength=len(pairs))
    same = aligner.same[pairs >> 32] == pairs & 0xFFFFFFFF
    vector = np.zeros(len(aligner.same), np.int64)
    vector[pairs[same] >> 32] = held[same]
    kept = np.flatnonzero(vector)
    groups = [g for p in parts for g in p["groups"]]
    ends = np.cumsum(sizes)
    shown = ["".join(map(groups.__getitem__, flat[low:high].tolist())).rstrip(";")
             for low, high in zip((ends - sizes).tolist(), ends.tolist())]
    # Links are numbered: places among the other pairs, or -1 - id of A on the identity map.
    places = np.where(same, -1 - (pairs >> 32), np.cumsum(~same) - 1)
    return {"sizes": sizes, "words": flat, "starts": starts, "links": places[link], "pairs": pairs[~same],
            "held": held[~same], "same": kept, "same_held": vector[kept], **totals,
            "groups": [sha256(s.encode()).hexdigest() if s else "" for s in shown]}


def _batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([columns[f.name]], f.type) for f in schema], schema=schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split() for f in ddl.split(", ")]
    return pa.schema([(n, pa.list_(kinds[k[6:-1]]) if k.startswith("array") else kinds[k]) for n, k in fields])


def write_blocks(docs: DataFrame, path: str, tokenizer_a: str, tokenizer_b: str) -> None:
    """Align every document of ``docs`` (doc_id, text) and write the blocks to ``path``."""
    schema = _arrow_schema(_BLOCKS)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(tokenizer_a, tokenizer_b), TaskContext.get().partitionId() << 32
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for low, high in row_ranges(offsets, BLOCK_BYTES):
                made = _block(aligner, batch.column("text")[low:high])
                yield _batch({"block": block, "docs": batch.column("doc_id")[low:high].to_pylist(), **made}, schema)
                block += 1

    # Rows are long. By default Parquet looks at sizes only every 100 rows and holds all until then.
    (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(aligned, _BLOCKS).write
     .options(**{"parquet.block.size": GROUP_BYTES, "parquet.page.size.row.check.min": 1,
                 "parquet.block.size.row.check.min": 1}).parquet(path))


def pair_counts(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """In how many documents pairs are linked: (pair, n) of irregular groups, where pair is
    A's id times 2**32 plus B's, and (a, n) on the identity map."""

    def summed(name: str, ids: str, held: str) -> DataFrame:
        return (blocks.select(F.inline(F.arrays_zip(F.col(ids).alias(name), F.col(held).alias("held"))))
                .groupBy(name).agg(F.sum("held").alias("n")))

    return summed("pair", "pairs", "held"), summed("a", "same", "same_held")


def aligned_documents(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """For every document its tokens, groups and links, how common its links are, and how many
    of them are the commonest of their id of A."""
    spark = docs.sparkSession
    run = new_run_dir(spark, "alignment")
    write_blocks(docs, f"{run}/blocks", tokenizer_a, tokenizer_b)
    blocks = spark.read.parquet(f"{run}/blocks")
    irregular, same = pair_counts(blocks)
    irregular.write.parquet(f"{run}/pairs")
    irregular = spark.read.parquet(f"{run}/pairs")
    # Vectors with a place for each id of A.
    size = Tokenizer.from_file(tokenizer_a).get_vocab_size()
    counts, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for a, n in same.collect():
        counts[a] = best[a] = n
    for a, n in irregular.groupBy(F.shiftright("pair", 32)).agg(F.max("n")).collect():
        best[a] = max(best[a], n)
    shared = spark.sparkContext.broadcast((counts, best))
    # A block asks once for each of its pairs, so that no pair is hot.
    asked = (blocks.select("block", F.explode("pairs").alias("pair")).join(irregular, "pair")
             .groupBy("block").agg(F.collect_list("pair").alias("names"), F.collect_list("n").alias("counts")))
    schema = _arrow_schema(_RESULT)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            for row in range(len(batch)):
                own = {n: batch.column(n)[row].values if batch.column(n)[row].is_valid else pa.array([], pa.int64())
                       for n in batch.schema.names if n != "block"}
                yield pa.RecordBatch.from_arrays(_totals(own, counts, best), schema=schema)

    # The counts of a block are few, so that its long rows need no sorting.
    rows = blocks.drop("held", "same", "same_held").join(asked.hint("shuffle_hash"), "block", "left")
    return rows.mapInArrow(added, _RESULT)


def _totals(own: dict[str, pa.Array], counts: np.ndarray, best: np.ndarray) -> list[pa.Array]:
    """The result's columns for the documents of one block."""
    pairs, names, links, starts, words, sizes = (
        own[n].to_numpy() for n in ("pairs", "names", "links", "starts", "words", "sizes"))
    found = own["counts"].to_numpy()[np.argsort(names)][np.argsort(np.argsort(pairs))]
    # Counts of the other pairs, then those on the identity map from the end backwards.
    n = np.concatenate([found, counts[::-1]])[links]
    top = np.concatenate([found == best[pairs >> 32], (counts == best)[::-1]])[links]

    def total(values: np.ndarray) -> pa.Array:
        upto = np.append(0, np.cumsum(values))
        by_word = (upto[starts[1:]] - upto[starts[:-1]])[words]
        upto = np.append(0, np.cumsum(by_word))
        ends = np.append(0, np.cumsum(sizes))
        return pa.array((upto[ends[1:]] - upto[ends[:-1]]).astype(np.int64))

    return [own["docs"], own["n_a"], own["n_b"], own["n_groups"], total(np.ones(len(links), np.int64)),
            total(top.astype(np.int64)), total(n), own["groups"]]


def document_alignment(spark: SparkSession, folder: str, tokenizer_a: str | None = None,
                       tokenizer_b: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    The files default to those in the folder that the environment variable TOKENIZER_DIR names.
    """
    files = os.environ.get("TOKENIZER_DIR", "")
    return aligned_documents(read_table(spark, folder, "documents"),
                             tokenizer_a or os.path.join(files, "byte_bpe_50k.json"),
                             tokenizer_b or os.path.join(files, "piece_bpe_32k.model"))
