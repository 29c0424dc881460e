"""Alignments against one that compares all tokens of both sides."""

import glob
import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer

from feeledger.llm import token_alignment


def direct(texts: dict[int, str | None], files: tuple[str, str]) -> dict[int, list]:
    aligner = token_alignment.Aligner(*files)  # only for the bytes of tokens
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    links, shown, held = {}, {}, Counter()
    for doc, text in texts.items():
        links[doc], shown[doc] = [], (0, 0, 0, "")
        if not text:
            continue
        sides = []
        for ids, names in ((a.encode(" " + text, add_special_tokens=False).ids, aligner.bytes_a),
                           (b.encode(text), aligner.bytes_b)):
            end, side = 0, []
            for i in ids:
                side.append((i, end, end := end + len(names[i])))
            sides.append(side)
            if b"".join(names[i] for i in ids) != (" " + text).encode():
                break
        else:
            links[doc] = [(x, y) for x, low, high in sides[0] for y, start, end in sides[1] if low < end and start < high]
            cuts = sorted({x[2] for x in sides[0]} & {x[2] for x in sides[1]})
            groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in sides)
                      for low, high in zip([0, *cuts], cuts)]
            shown[doc] = len(sides[0]), len(sides[1]), len(groups), sha256(";".join(groups).encode()).hexdigest()
            held.update(set(links[doc]))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return {doc: [*shown[doc][:3], len(own), sum(held[p] == best[p[0]] for p in own), sum(held[p] for p in own),
                  shown[doc][3]] for doc, own in links.items()}


def test_alignment_equals_a_direct_one(spark, texts, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 2000)
    random.seed(8)
    signs = ["a", "b", "aa", " ", " ", "  ", "\n", "\n ", ".", "é", "漢", "1", "😀", " the", " antidisestablishment", "'s", "\t",
             "<|endoftext|>", "<s>", "<0x41>", "\x00", "\r\n", "\x1c", "\xa0 "]
    values = [None, "", " ", "a b", "a b", "same▁sign", "ends with a space ", "x" * 3000, "  two  spaces", "a\n b \n c"]
    values += ["".join(random.choices(signs, k=random.randrange(60))) for _ in range(300)]
    files = tuple(os.path.join(tokenizers, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    rows = token_alignment.aligned_documents(texts(values).repartition(3), *files).collect()
    want = direct(dict(enumerate(values)), files)
    assert len(rows) == len(values)
    for r in rows:
        assert list(r)[1:] == want[r.doc_id], values[r.doc_id]
    assert token_alignment.aligned_documents(texts([]), *files).count() == 0


def test_files_hold_long_rows_in_small_groups(spark, texts, tokenizers, monkeypatch, tmp_path):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(token_alignment, "GROUP_BYTES", 200_000, raising=False)
    random.seed(3)
    values = ["".join(random.choices("abcdefgh ", k=20_000)) for _ in range(40)]
    files = (os.path.join(tokenizers, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    token_alignment.write_blocks(texts(values).coalesce(1), f"{tmp_path}/blocks", *files)
    footer = pq.ParquetFile(*glob.glob(f"{tmp_path}/blocks/*.parquet")).metadata
    assert footer.num_rows == 40
    assert max(footer.row_group(n).num_rows for n in range(footer.num_row_groups)) < 10
