"""Word hashes of very long texts."""

import random

import numpy as np
import pyarrow as pa

from feeledger.llm.words import PIECE_BYTES, text_bytes, word_hashes


def test_hashes_do_not_depend_on_the_rows_before():
    random.seed(6)
    long = "".join(random.choices("abcdefgh", k=2 * PIECE_BYTES + 77))
    text = f"some words {long} and more"
    alone, _, (stems,) = word_hashes(*text_bytes(pa.array([text])), (4,))
    assert len(alone) == 5
    for before in ("", "x", "y z " * 70_000, "w" * (PIECE_BYTES - 13), "w" * PIECE_BYTES):
        found, at, (firsts,) = word_hashes(*text_bytes(pa.array([before, text, long, long])), (4,))
        assert np.array_equal(found[at[1]:at[2]], alone) and np.array_equal(firsts[at[1]:at[2]], stems)
        assert found[at[2]:].tolist() == [alone[2]] * 2
