"""Token files and subword ids against the libraries, and exact round trips."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feeledger.llm.id_coder import decode_ids, encode_ids
from feeledger.llm.pieces import PieceCodec, encoded_and_back, piece_ids, piece_text
from feeledger.llm.token_files import TextEncoder, read_token_files, write_token_files
from feeledger.session import new_run_dir


def odd_texts(n: int) -> list[str]:
    random.seed(n)
    signs = ["a", "b", " ", "  ", "\n", ".", "é", "漢", "▁", "1", "😀", "the ", "The", "'s", "\t", "<s>", "e\u0301"]
    return ["".join(random.choices(signs, k=random.randrange(50))) for _ in range(n)]


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 3] * 500, list(range(3000)), [7] * 9999])
def test_id_blocks_round_trip(ids):
    assert decode_ids(encode_ids(np.array(ids, np.int64), 3000)).tolist() == ids


def test_damaged_block_is_refused():
    block = bytearray(encode_ids(np.arange(1000), 1000))
    block[-40] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(block))


def test_token_files_hold_what_the_library_gives(spark, texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    values = [None, "", *odd_texts(300), "x<|endoftext|>y", "word " * 50_000]
    out = new_run_dir(spark, "token-test")
    write_token_files(texts(values), out, path, end_id=2)
    rows = read_token_files(spark, out).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, values, strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert row.ids == want and (row.start, row.n_tokens) == (start, len(want))
        assert row.ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_tokenizers_that_keep_spaces_get_whole_texts(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    values = ["a b  c", " x", "Two words.\nA line", ""]
    library = Tokenizer.from_file(path)
    want = [np.array(library.encode(v).ids, np.uint32).tobytes() for v in values]
    assert TextEncoder(path)(values) == want


def test_pieces_equal_the_library(texts, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    values = [None, "", " ", *odd_texts(500), "longword" * 200]
    rows = texts(values).withColumn("ids", piece_ids("text", path)).withColumn("back", piece_text("ids", path))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    digests = {r.doc_id: r for r in encoded_and_back(texts(values), path).collect()}
    for row in rows.collect():
        want = library.encode(row.text or "")
        assert row.ids == want and row.back == library.decode(want)
        own = digests[row.doc_id]
        assert own.n_tokens == len(want) and own.ids_sha256 == sha256(",".join(map(str, want)).encode()).hexdigest()
        assert own.decoded_sha256 == sha256(row.back.encode()).hexdigest()
    assert encoded_and_back(texts([]), path).count() == 0


def test_very_long_words(tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    random.seed(4)
    words = ["a" * 9999, "".join(random.choices("abcdefghinorst", k=40_000)), "abc" * 5000, "".join(random.choices("aé1.", k=9000))]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [np.frombuffer(b, np.int32).tolist() for b in PieceCodec(path).encode(words)] == library.encode(words)


def test_any_ids_decode_as_the_library_does(tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    own, library = PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    random.seed(3)
    for _ in range(1000):
        ids = random.choices([*range(270), *random.sample(range(32000), 50)], k=8)
        assert own.decode(ids) == library.decode(ids)
