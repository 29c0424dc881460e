"""Hashing the words of many texts at once.

Inside a task, an Arrow string column is one long byte buffer with row offsets. The
functions here hash all words of such a buffer with numpy, without building a Python
string for any of them.

A word is a run of ASCII letters, ASCII digits and bytes of non-ASCII characters; ASCII
letters are lower-cased first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_LETTERS = np.zeros(256, np.uint64)
for _b in range(256):
    _c = chr(_b)
    if _b >= 128 or _c.isalnum():
        _LETTERS[_b] = ord(_c.lower()) if _b < 128 else _b
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of every 64-bit value over all of its bits."""
    x = x ^ (x >> np.uint64(32))
    x *= _MIX
    x ^= x >> np.uint64(29)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and row offsets of a string column; a null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    offsets = offsets.astype(np.int64)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_ranges(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows holding at most ``most`` entries, or one row."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + most, side="right")) - 1
        high = min(max(high, low + 1), n)
        yield low, high
        low = high


def distinct_words(column: pa.Array, odd: str, cut: Callable[[str], list[str]]
                   ) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts at single spaces: (different words, word of each place, words of each row).

    Rows that match the expression ``odd`` are cut by ``cut`` instead. Only those and the
    different words become Python strings.
    """
    column = column.fill_null("")
    strange = pc.match_substring_regex(column, odd).to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(column, " ")
    if strange.any():
        own = pa.array([cut(t) for t in column.filter(pa.array(strange)).to_pylist()], lists.type)
        places = np.concatenate([np.flatnonzero(~strange), np.flatnonzero(strange)])
        lists = pa.concat_arrays([lists.filter(pa.array(~strange)), own]).take(pa.array(np.argsort(places)))
    flat = lists.flatten().dictionary_encode()
    return flat.dictionary.to_pylist(), flat.indices.to_numpy(), pc.list_value_length(lists).to_numpy()


def word_hashes(raw: np.ndarray, offsets: np.ndarray, prefixes: tuple[int, ...] = ()
                ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(hash of every word, word offsets of the rows, hashes of each word's first bytes).

    For every length in ``prefixes`` there is one array with the hash of each word's
    first so many bytes; a shorter word has its whole hash there. The bytes are read in
    pieces, and the sums of a word that spans several are added up, so that a word's hash
    never depends on what stands before it.
    """
    firsts = np.zeros(len(raw) + 1, bool)
    firsts[offsets[:-1]] = True
    sums, places, stems = [], [], [[] for _ in prefixes]
    begun, spanning = -1, []  # start of a word that reaches the piece's end; parts to add up
    for low in range(0, len(raw), PIECE_BYTES):
        high = min(low + PIECE_BYTES, len(raw))
        codes = _LETTERS[raw[low:high]]
        inside = codes > 0
        start = inside.copy()
        start[1:] &= ~inside[:-1] | firsts[low + 1:high]
        starts = np.flatnonzero(start)
        if not len(starts):
            begun = -1
            continue
        at = np.zeros(len(codes), np.int64)
        at[starts] = starts
        at = np.arange(len(codes)) - np.maximum.accumulate(at)
        goes_on = begun >= 0 and inside[0] and not firsts[low]
        if goes_on:
            at[:starts[1] if len(starts) > 1 else len(at)] += low - begun
            spanning.append(sum(map(len, places)))
        if not inside[-1]:
            begun = -1
        elif not goes_on or len(starts) > 1:
            begun = low + int(starts[-1])
        codes *= _POWERS[at & 4095]
        sums.append(np.add.reduceat(codes, starts))
        places.append(starts + low)
        for keep, length in zip(stems, prefixes):
            keep.append(np.add.reduceat(np.where(at < length, codes, np.uint64(0)), starts))
    joined = [np.concatenate(x) if x else np.empty(0, np.uint64) for x in (sums, *stems)]
    places = np.concatenate(places) if places else np.empty(0, np.int64)
    if spanning:
        words = np.delete(np.arange(len(places)), spanning)
        joined, places = [np.add.reduceat(x, words) for x in joined], places[words]
    joined = [mixed(x) for x in joined]
    return joined[0], np.searchsorted(places, offsets), joined[1:]


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and their row offsets.

    A row with fewer words, but not none, has one shorter run with all of them.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    where = np.concatenate([[0], np.cumsum(counts)])
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(where[-1]) - where[rows] + offsets[rows]
    short = lengths[rows] < size
    out = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[first + k]
        if short.any():
            part[short & (first + k >= offsets[rows + 1])] = 0
        out += part * _POWERS[k]
    return mixed(out), where
