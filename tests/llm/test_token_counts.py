"""Counts equal the tokenizer's on whole texts, also when they are cut into chunks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm import packing, token_counts

BYTES = packing.default_tokenizer("byte_bpe_50k.json")
TEXTS = [None, "", " ", "a  b\n\n c ", "don't stop. 3.14!  ", "x <|endoftext|> y\xa0 z\x1c w", "é　ü " * 40, "w" * 3000, "\n" * 900 + "x"]


def test_counts(spark, documents):
    texts = [*TEXTS, "The cat, the hat. " * 9000]
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(None, "a b"), (0, None)]).withColumn("n_tokens", F.lit("x"))
    plain = Tokenizer.from_file(BYTES)
    want = [(len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for t in [*texts, "a b", None]]
    assert sorted((r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, BYTES).collect()) == sorted(want)
    assert token_counts.count_tokens(documents([]), BYTES).collect() == []


def test_chunks_splice_to_the_whole():
    plain, counts, r = Tokenizer.from_file(BYTES), token_counts.UnitCounts(BYTES), random.Random(1)
    for _ in range(300):
        text = "".join(r.choice(["ab", " ", "  ", "\n", "the", ".", "'s", "é", "12", "\xa0"]) for _ in range(r.randrange(150)))
        whole = len(plain.encode(text, add_special_tokens=False).ids)
        assert counts.of_text(text, chunk=r.randrange(1, 30), overlap=r.randrange(1, 9)) == whole, text
