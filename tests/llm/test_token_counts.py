"""Prefix counts against encoding every prefix with the library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feeledger.llm.token_counts import PrefixCounter, longest_within, prefix_counts, token_counts, tokens_of

TEXTS = ["", " ", "a  b", "They'll say we're   here\n\n\tnow, don't they've?  ", "x\r\n\r\n y\x1c z　　w\x85 \x85q",
         "one<|endoftext|> two  <|endoftext|><|endoftext|>", "naïve 漢字かな 😀😀 é Größe", "''s 'restless 'll'd 12345,678 ...!!! ----",
         "internationalisation of antidisestablishmentarianism", "        deep\n        code = {'a': 1}", "<|endof text|>"]


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


def sizes(library: Tokenizer, texts: list[str]) -> list[int]:
    return [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]


def test_every_prefix_equals_the_library(path):
    random.seed(2)
    signs = ["a", "b", "th", "ing", " ", " ", "  ", "\n", ".", "é", "漢", "1", "😀", " the", "'s", "'re", "'", "\t", "<|endoftext|>", "\xa0"]
    texts = TEXTS + ["".join(random.choices(signs, k=random.randrange(40))) for _ in range(400)]
    library, counter = Tokenizer.from_file(path), PrefixCounter(path)
    for text, counts in zip(texts, counter.counts(texts), strict=True):
        assert counts.tolist() == sizes(library, [text[:n] for n in range(len(text) + 1)]), text


def test_answers_for_documents(spark, odd, texts, path):
    library = Tokenizer.from_file(path)
    for docs in (odd, texts(TEXTS), texts(["y" * 30_000])):
        rows = {r.doc_id: r for r in docs.join(token_counts(docs, path, window=3), "doc_id").collect()}
        assert len(rows) == docs.count()
        for r in rows.values():
            text = r.text or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), sizes(library, [text])[0])
            fits = [n for n, size in enumerate(sizes(library, [text[:n] for n in range(min(len(text), 60) + 1)])) if size <= 3]
            assert r.fitting == fits[-1] or r.fitting > 60
    assert token_counts(texts([]), path).count() == 0


def test_stored_counts_answer_later_questions(texts, path):
    docs = texts(TEXTS).withColumn("counts", prefix_counts("text", path))
    library = Tokenizer.from_file(path)
    for r in docs.select("text", tokens_of("counts").alias("all"), tokens_of("counts", F.lit(5)).alias("five"),
                         longest_within("counts", 4).alias("cut")).collect():
        assert [r.all, r.five] == sizes(library, [r.text, r.text[:5]])
        assert max(n for n in range(len(r.text) + 1) if sizes(library, [r.text[:n]])[0] <= 4) == r.cut


def test_other_tokenizers_are_refused(tokenizers):
    with pytest.raises(ValueError):
        PrefixCounter(os.path.join(tokenizers, "word_bpe_49k.json"))
