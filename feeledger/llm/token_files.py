"""Token files: the ids of a whole corpus, in order, in checksummed blocks.

Documents are dealt out by ranges of their keys, encoded with a tokenizer of the
``tokenizers`` library, and closed with an end id. Every task packs whole documents into
blocks and codes each block with :mod:`feeledger.llm.id_coder`. The blocks are rows of a
Parquet table, so Spark commits them as one, and a lost task is simply done again:

====== ============ ==========================================================
part   int          number of the range of keys; ranges ascend
block  int          number of the block within the part
first  bigint       ids before the block within the part
keys   array        keys of the block's documents, ascending
sizes  array        number of ids of each document, with the end id
body   binary       the coded ids
====== ============ ==========================================================

Defined cases: a null or empty text holds the end id alone. An empty table gives a table
without blocks.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feeledger.llm.id_coder import decode_ids, encode_ids
from feeledger.session import new_run_dir
from feeledger.sources.tables import read_table

BLOCK_IDS = 1 << 19
_CACHED = 300_000  # pieces of text that an encoder keeps, twice
_MARKS = string.punctuation.replace("'", "")
_PAST_LATIN = "\u0250"
_SCHEMA = "part int, block int, first bigint, keys array<bigint>, sizes array<int>, body binary"
_tokenizers: dict[str, tuple] = {}


class TextEncoder:
    """Encodes texts as the tokenizer does, but every distinct piece of text only once.

    Texts are cut at single spaces and line ends. That is exact for tokenizers that drop
    white space and never join across it; ``separable`` tells whether one does so, and
    others, as well as texts holding a special token, are encoded whole. If case makes no
    difference and words of Latin letters stand alone (``plain_words``), such words go to
    the tokenizer's model directly, without its normaliser, and the marks after them are
    encoded once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.model, self.letters = self.tokenizer.model, {}
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.separable = all(
            self._whole(a + b) == self._whole(a) + self._whole(b.strip())
            for a in ("Word", "x1,", "é's") for b in (" word", "\nX", " 's", "  ..."))
        self.plain_words = self.separable and self._stand_alone(
            ("Word", "encyclopaedias", "QZXJ", "a", "ÉTÉ", "größen", "Ñandúes"))

    def _stand_alone(self, words: tuple[str, ...]) -> bool:
        """Whether words go to the model as the characters that stand for each letter."""
        if self.tokenizer.pre_tokenizer is not None:
            for letter in filter(str.isalpha, map(chr, range(ord(_PAST_LATIN)))):
                cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)
                self.letters[ord(letter)] = "".join(part for part, _ in cut)
        return all(self._whole(w) == self._word(w.lower()) and all(
            self._whole(w + mark) == self._whole(w) + self._whole(mark) for mark in (*_MARKS, _MARKS))
            for w in words)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32).tobytes()

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that were not seen before."""
        known, older, odd = self.known, self.older, []
        for piece in pieces:
            found = older.get(piece)
            if found is not None:
                known[piece] = found
                continue
            core = piece.rstrip(_MARKS)
            low = core.lower()
            if not (self.plain_words and low.isalpha() and (low.isascii() or max(low) < _PAST_LATIN)):
                odd.append(piece)
                continue
            found = known.get(low) or older.get(low)
            if found is None:
                found = self._word(low)
            known[low] = found
            if len(core) < len(piece):
                found += self._mark(piece[len(core):])
            known[piece] = found
        for low in range(0, len(odd), 10_000):
            some = odd[low:low + 10_000]
            for piece, made in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[piece] = np.array(made.ids, np.uint32).tobytes()

    def _mark(self, mark: str) -> bytes:
        if mark not in self.known:
            self.known[mark] = self._whole(mark)
        return self.known[mark]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as unsigned 32-bit integers."""
        if not self.separable:
            return [self._whole(t) for t in texts]
        if len(self.known) > _CACHED:
            self.older, self.known = self.known, {"": b""}
        cut = [None if self.special.search(t) else t.replace("\n", " ").split(" ") for t in texts]
        self._learn({piece for pieces in cut if pieces for piece in pieces} - self.known.keys())
        get = self.known.__getitem__
        return [self._whole(t) if pieces is None else b"".join(map(get, pieces))
                for t, pieces in zip(texts, cut)]


def _encoder(path: str) -> TextEncoder:
    """One encoder for each worker process."""
    if path not in _tokenizers:
        _tokenizers[path] = TextEncoder(path)
    return _tokenizers[path]


def _packer(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.uint32(end_id).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        keys, bodies, held = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(bodies), np.uint32)
            columns = [[part], [block], [first], [keys], [[len(b) // 4 for b in bodies]],
                       [encode_ids(ids, encode.vocabulary)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["part", "block", "first", "keys", "sizes", "body"])

        for batch in batches:
            for low in range(0, len(batch), 256):
                some = batch.slice(low, 256)
                texts = [t or "" for t in some.column("text").to_pylist()]
                for key, body in zip(some.column("key").to_pylist(), encode(texts)):
                    keys.append(key)
                    bodies.append(body + end)
                    held += len(body) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield closed()
                        block, first, keys, bodies, held = block + 1, first + held, [], [], 0
        if keys:
            yield closed()

    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` with the tokenizer file ``tokenizer`` and write all ids to ``path``,
    in ascending order of ``key``."""
    (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(_packer(tokenizer, end_id), _SCHEMA).write.parquet(path))


def _unpack(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            own = {name: batch.column(name)[row] for name in batch.schema.names}
            ids = decode_ids(own["body"].as_py()).astype("<u4")
            sizes = np.array(own["sizes"].as_py(), np.int64)
            ends = np.cumsum(sizes)
            raw = ids.tobytes()
            sums = [zlib.crc32(raw[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), sizes.tolist())]
            columns = [pa.array(np.full(len(sizes), own["part"].as_py(), np.int32)),
                       pa.array(own["keys"].as_py(), pa.int64()),
                       pa.array(own["first"].as_py() + ends - sizes), pa.array(sizes),
                       pa.array(sums, pa.int64())]
            names = ["part", "key", "place", "n_tokens", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = True
                     ) -> DataFrame:
    """The documents of token files: ``key``, start (ids of all documents before it),
    n_tokens, ids_crc32 (of the ids as little-endian 32-bit integers) and the ids."""
    blocks = spark.read.parquet(path)
    # One row for each part: where its ids begin.
    sizes = sorted((r["part"], r["n"]) for r in blocks.groupBy("part").agg(F.sum(F.aggregate(
        "sizes", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n")).collect())
    starts = [(part, sum_before) for (part, _), sum_before in zip(
        sizes, np.cumsum([0] + [n for _, n in sizes]).tolist())]
    schema = "part int, key bigint, place bigint, n_tokens bigint, ids_crc32 bigint"
    rows = blocks.mapInArrow(lambda b: _unpack(b, with_ids), schema + ", ids array<int>" * with_ids)
    return (rows.join(F.broadcast(spark.createDataFrame(starts, "part int, before bigint")), "part")
            .select(F.col("key").alias(key), (F.col("before") + F.col("place")).alias("start"),
                    "n_tokens", "ids_crc32", *["ids"] * with_ids))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None,
                    end_id: int = 2) -> DataFrame:
    """Write the token files of all documents, read them back, and list what they hold.

    ``tokenizer`` defaults to the word tokenizer in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = new_run_dir(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return read_token_files(spark, path, with_ids=False)
