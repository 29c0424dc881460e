"""SentencePiece encoding and decoding with vectorised merge rounds.

A text becomes words, a word becomes symbols, and neighbouring symbols are merged by the
ranks of the model's pieces. All distinct words of a batch are merged side by side in flat
numpy arrays: each round finds the pair of smallest rank in every word, merges all its places
from the left, and closes the gaps, until no word has a pair left. Where a merge could open
a pair of smaller rank, only the leftmost place is merged in that round. Characters without a piece become bytes. The result equals the library's, whose
model file is read for its pieces.

Defined cases: a null text counts as empty and has no ids. Models must be of the BPE kind
with byte fallback and without text normalisation; others are refused.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from feeledger.sources.tables import read_table

SPACE = "▁"
_CACHED = 300_000
_FAR = np.iinfo(np.int64).max


def _one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each_byte", _one_byte)


class PieceCodec:
    """Encodes and decodes texts by the pieces of one model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        special = {i for i in range(count) if model.is_control(i) or model.is_unknown(i)}
        self.bytes = [i for i in range(count) if model.is_byte(i)]
        plain = {model.id_to_piece(i): i for i in range(count)
                 if i not in special and not model.is_byte(i)}
        if (len(self.bytes) != 256 or any(SPACE in p.lstrip(SPACE) for p in plain)
                or model.decode(model.encode(" ﬁ  x ")) != " ﬁ  x " or model.encode("a")[0] != plain.get(SPACE + "a", -1)):
            raise ValueError("this kind of SentencePiece model is not supported")
        self.size = count
        # Every way to put a piece together from two pieces or single characters.
        extra = {c: count + ord(c) for p in plain for c in p if c not in plain}
        symbols = plain | extra
        ranked = sorted((p for p in plain if len(p) > 1), key=lambda p: -model.get_score(plain[p]))
        joins = sorted((symbols[p[:k]] << 32 | symbols[p[k:]], rank, plain[p])
                       for rank, p in enumerate(ranked) for k in range(1, len(p))
                       if p[:k] in symbols and p[k:] in symbols)
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*joins))
        # Whether no pair with the merged piece ranks before the merge itself.
        earliest = np.full(count, _FAR)
        for side in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            np.minimum.at(earliest, side[side < count], self.ranks[side < count])
        self.settled = np.zeros(len(ranked), bool)
        self.settled[self.ranks] = earliest[self.merged] > self.ranks
        self.single = {ord(p): i for p, i in plain.items() if len(p) == 1}
        # Texts are cut before each run of spaces, and at line ends if no piece has one.
        breaks = "" if any("\n" in p for p in plain) else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + "|\n" * bool(breaks))
        self.known: dict[str, bytes] = {}
        self.opening = {i for p, i in plain.items() if p.startswith(SPACE)}
        self.texts = [b" \xe2\x81\x87 " if model.is_unknown(i) else b"" if i in special else
                      bytes([self.bytes.index(i)]) if model.is_byte(i) else
                      model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(count)]

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        known = self.pairs[at] == keys
        return np.where(known, self.ranks[at], _FAR), self.merged[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of every word, which must not be empty, as 32-bit integers."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        kinds, back = np.unique(points, return_inverse=True)
        symbols = np.array([self.single.get(c, self.size + c) for c in kinds.tolist()], np.int64)[back]
        lengths = np.array([len(w) for w in words])
        owner = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_owner = [], []

        def ranks_at(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            after = np.minimum(at + 1, len(symbols) - 1)
            rank, merged = self._ranked(symbols[at], symbols[after])
            rank[(owner[at] != owner[after]) | (after == at)] = _FAR
            return rank, merged

        rank, merged = ranks_at(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            open_word = np.repeat(least < _FAR, sizes)
            if not open_word.all():
                done_symbols.append(symbols[~open_word])
                done_owner.append(owner[~open_word])
                symbols, owner, rank, merged = (x[open_word] for x in (symbols, owner, rank, merged))
                sizes, least = sizes[least < _FAR], least[least < _FAR]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(least, sizes))
            first = np.append(True, owner[hits[1:]] != owner[hits[:-1]])
            # Places in a row overlap, so that every second one of them is merged.
            place = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(first | np.append(True, np.diff(hits) > 1), place, 0))
            hits = hits[first | self.settled[rank[hits]] & ((place - run) % 2 == 0)]
            symbols[hits] = merged[hits]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            symbols, owner, rank, merged = (x[kept] for x in (symbols, owner, rank, merged))
            hits -= np.arange(len(hits))
            near = np.concatenate([hits, hits[hits > 0] - 1])
            rank[near], merged[near] = ranks_at(near)
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        symbols, owner = symbols[order], owner[order]
        ends = np.searchsorted(owner, np.arange(len(words) + 1))
        if symbols.max() < self.size:
            raw = symbols.astype(np.int32).tobytes()
            return [raw[4 * a:4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return [np.array([i for s in symbols[a:b].tolist() for i in self._bytes(s)], np.int32).tobytes()
                for a, b in zip(ends[:-1], ends[1:])]

    def _bytes(self, symbol: int) -> list[int]:
        if symbol < self.size:
            return [symbol]
        return [self.bytes[b] for b in chr(symbol - self.size).encode()]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as 32-bit integers."""
        if len(self.known) > _CACHED:
            self.known = {}
        cut = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for words in cut for w in words} - self.known.keys())
        plain = [w for w in new if w.isascii() or w.lstrip(SPACE).isalpha()]
        for some in (plain, list(set(new) - set(plain))):  # odd characters take a slower way
            for low in range(0, len(some), 20_000):
                part = some[low:low + 20_000]
                self.known.update(zip(part, self.merge(part)))
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of one list of ids."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "each_byte")
        return text[1:] if ids and ids[0] in self.opening else text


@cache
def codec(path: str) -> PieceCodec:
    """One codec for each model file and worker process."""
    return PieceCodec(path)


def piece_ids(text: str | Column, model: str) -> Column:
    """The ids of a text column under the model file ``model``."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(column: pa.Array) -> pa.Array:
        own = codec(model)
        found = []
        for low in range(0, len(column), 256):
            found += own.encode([t or "" for t in column[low:low + 256].to_pylist()])
        ends = np.cumsum([0] + [len(b) // 4 for b in found]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return encode(text)


def piece_text(ids: str | Column, model: str) -> Column:
    """The text of a column of ids under the model file ``model``."""

    @F.arrow_udf(StringType())
    def decode(column: pa.Array) -> pa.Array:
        own = codec(model)
        return pa.array([own.decode(x.as_py() or []) for x in column], pa.string())

    return decode(ids)


def encoded_and_back(docs: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """Encode every document's text, decode the ids again, and return digests of both."""

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(column: pa.Array) -> pa.Array:
        own, rows = codec(model), []
        for low in range(0, len(column), 256):
            for raw in own.encode([t or "" for t in column[low:low + 256].to_pylist()]):
                ids = np.frombuffer(raw, np.int32).tolist()
                rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             sha256(own.decode(ids).encode()).hexdigest()))
        counts, *shown = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), *[pa.array(x, pa.string()) for x in shown]],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(key, digests("text").alias("d")).select(key, "d.*")


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Ids of every document and the text they stand for, as digests."""
    return encoded_and_back(read_table(spark, folder, "documents"), model or default_model())
