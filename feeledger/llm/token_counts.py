"""Exact token counts at every prefix of a text.

How many tokens a text has, where to cut it so that it fits a model's window, how much of
the window a prompt leaves: all are questions about prefixes. A dynamic program answers them
at once. The encoding of a prefix is the encoding of a shorter one plus one last token, and
byte-pair encoding allows only one such token: the one that stays apart from the last token
before it. So

    count(end) = count(start of the last token) + 1,

and one pass over a text gives the count at every character, without encoding any prefix.

Byte-level tokenizers cut texts into pieces before they merge bytes. The program runs once
for every different piece of a task, and the tables of a text's pieces are added up. Where a
prefix would be cut into other pieces than the whole text (within white space, within a
contraction, within a special token), its count follows the prefix.

Defined cases: a null text counts as empty and has no tokens. A special token's own text
counts as that one token, as is the library's default. Tokenizers that are not byte-level
BPE with the usual pattern are refused.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer, pre_tokenizers

from feeledger.llm.words import row_ranges, text_bytes
from feeledger.sources.tables import read_table

WINDOW = 512
_CACHED = 400_000
_SOME_BYTES = 1 << 20
# White space as the tokenizers library sees it.
_BLANK = "\t-\r \x85\xa0  -     　"
_CUT = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
_WIDE = re.compile(f"[{_BLANK}]{{2,}}(?=[^{_BLANK}])")
# The pieces within a run of other characters.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+")
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounter:
    """Counts the tokens of all prefixes under one tokenizer file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        cut, model = told["pre_tokenizer"] or {}, told["model"]
        if (cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True)
                or told["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in told["added_tokens"])):
            raise ValueError("this kind of tokenizer is not supported")
        special = [t["content"] for t in told["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.model = tokenizer.model
        # The character that stands for each byte; UTF-8 never holds the few that are left out.
        by_char = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = {}
        for code in (*range(0x800), *range(0x800, 0x110000, 0x1000)):
            if not 0xD800 <= code < 0xE000:
                shown = by_char.pre_tokenize_str(chr(code))[0][0]
                self.signs.update(zip(chr(code).encode(), shown))
        self.table = str.maketrans({chr(b): s for b, s in self.signs.items()})
        self.tokens = frozenset(model["vocab"])
        self.longest: dict[str, int] = {}
        for token in self.tokens:
            self.longest[token[-1]] = max(len(token), self.longest.get(token[-1], 0))
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.latest = "", [""], [0]  # a piece, and of each prefix the last token and their number

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens in a row are left as they are by the model."""
        made = self.model.tokenize(left + right)
        found = self.apart[left, right] = len(made) == 2 and made[0].value == left
        return found

    def _piece(self, piece: str) -> list[int]:
        """Tokens of a piece's prefixes, one number for each character."""
        word = piece.removeprefix(" ")
        if word.isascii() and word.isalpha():
            signs = piece.replace(" ", self.signs[32])
        else:
            signs = piece.encode().decode("latin-1").translate(self.table)
        before, last, counts = self.latest
        tokens, apart, same = self.tokens, self.apart, 0
        for a, b in zip(before, signs):  # what a piece shares with the one before it is known
            if a != b:
                break
            same += 1
        del last[same + 1:], counts[same + 1:]
        for end in range(same + 1, len(signs) + 1):
            # Only one last token is possible, so the likeliest is tried first: the one before
            # with one more character.
            start = end - 1 - len(last[-1])
            token = signs[start:end]
            if token not in tokens or start and not (
                    apart[pair] if (pair := (last[start], token)) in apart else self._stay_apart(*pair)):
                for start in range(end - 1, max(0, end - self.longest[signs[end - 1]]) - 1, -1):
                    token = signs[start:end]
                    if token in tokens and (not start or (
                            apart[pair] if (pair := (last[start], token)) in apart else self._stay_apart(*pair))):
                        break
            last.append(token)
            counts.append(counts[start] + 1)
        self.latest = signs, last, counts
        if len(signs) == len(piece):
            return counts[1:]
        return [n for n, after in zip(counts[1:], [*piece.encode()[1:], 0]) if after & 0xC0 != 0x80]

    def _chunk(self, chunk: str) -> bytes:
        """The same for a run of characters that white space ends, as 32-bit integers."""
        if chunk.removeprefix(" ").isalpha():
            return array("i", self._piece(chunk)).tobytes()
        counts, before = [], 0
        for piece in _PIECE.findall(chunk):
            own = self._piece(piece)
            if piece in _LONG_CONTRACTIONS:
                own[1] = 2  # an apostrophe and one letter
            counts += [before + n for n in own] if before else own
            before = counts[-1]
        return array("i", counts).tobytes()

    def cut(self, texts: list[str]) -> list[list[str]]:
        """The texts in runs that can be counted apart, whose counts are known from now on."""
        cut = [_CUT.findall(text) for text in texts]
        for chunk in sorted(set().union(*cut) - self.known.keys()):
            self.known[chunk] = self._chunk(chunk)
        return cut

    def _plain(self, text: str, chunks: list[str]) -> np.ndarray:
        """Counts after 0, 1, ... characters of a text in which nothing is special."""
        if not text:
            return np.zeros(1, np.int64)
        own = np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        totals = own[np.cumsum(lengths) - 1].astype(np.int64)
        counts = np.append(0, own + np.repeat(np.cumsum(totals) - totals, lengths))
        for run in _WIDE.finditer(text):  # a prefix may end here, and then the run is one piece
            counts[run.end()] = counts[run.start()] + self._piece(run[0])[-1]
        return counts

    def counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For every text, the number of tokens of ``text[:n]`` for n from 0 to its length."""
        if len(self.known) > _CACHED:
            self.known, self.apart = {}, {}
        for text, chunks in zip(texts, self.cut(texts)):
            if not self.special.search(text):
                yield self._plain(text, chunks)
                continue
            found, low, before = [np.zeros(1, np.int64)], 0, 0
            for hit in self.special.finditer(text):
                parts = [text[low:hit.end()], text[low:hit.start()]]
                whole, short = map(self._plain, parts, self.cut(parts))
                before += int(short[-1]) + 1
                whole[-1] = before
                whole[:-1] += before - int(short[-1]) - 1
                found.append(whole[1:])
                low = hit.end()
            rest = text[low:]
            found.append(self._plain(rest, *self.cut([rest]))[1:] + before)
            yield np.concatenate(found)


@cache
def _counter(path: str) -> PrefixCounter:
    """One counter for each tokenizer file and worker process."""
    return PrefixCounter(path)


def prefix_counts(text: str | Column, tokenizer: str) -> Column:
    """Tokens after 0, 1, ... characters of a text, as an array to keep beside it."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def counts(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        return pa.array([c.astype(np.int32) for c in _counter(tokenizer).counts(texts)], pa.list_(pa.int32()))

    return counts(text)


def tokens_of(counts: str | Column, characters: str | Column | None = None) -> Column:
    """Tokens of the first ``characters`` of a text (default: all), by its prefix counts."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    at = F.size(counts) - 1 if characters is None else F.least(characters, F.size(counts) - 1)
    return F.get(counts, at)


def longest_within(counts: str | Column, tokens: int | Column) -> Column:
    """Characters of the longest prefix with at most ``tokens`` tokens, by its prefix counts."""
    fits = F.transform(counts, lambda n, at: F.when(n <= tokens, at))
    return F.array_max(fits)


def token_counts(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """doc_id, n_bytes, n_tokens and ``fitting``, the characters of the longest prefix that
    has at most ``window`` tokens.

    The prefix counts stay within the task; ``prefix_counts`` gives them as a column.
    """

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for low, high in row_ranges(offsets, _SOME_BYTES):
                tokens, fitting = [], []
                texts = [t or "" for t in batch.column("text")[low:high].to_pylist()]
                for counts in counter.counts(texts):
                    tokens.append(int(counts[-1]))
                    fitting.append(len(counts) - 1 if counts[-1] <= window else
                                   int(np.flatnonzero(counts <= window)[-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[low:high], pa.array(np.diff(offsets[low:high + 1])),
                     pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens", "fitting"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        answered, f"doc_id {key}, n_bytes bigint, n_tokens bigint, fitting bigint")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than the window.

    ``tokenizer`` defaults to the byte-level tokenizer in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts(read_table(spark, folder, "documents"), path)
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > WINDOW).alias("over_limit"), "fitting")
