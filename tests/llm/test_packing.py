"""Packing keeps every token once, fills sequences without gaps, and wastes little room."""

from __future__ import annotations

import random
import struct
import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm import packing

WORDS = packing.default_tokenizer("word_bpe_49k.json")


def test_token_ids_equal_the_tokenizer(spark, documents):
    texts = ["The cat's hat, THE CAT!", None, "", "  x y\x1cz ", "J̌A é É.", "<|endoftext|> a <|ENDOFTEXT|>b", "don't. ... 3.14, x9."]
    texts += ["word " * 3000, "q" * 20000, "größe ciónos élève, æsir ŉa ıı ºª ƻ ﬁn ça it's ÉTÉ straße. ſs " + " ".join(f"x{chr(c)}y" for c in range(0xA0, 0x300))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "odd row"), (0, texts[0])]
    docs = documents(rows).withColumn("length", F.lit("x")).withColumn("piece", F.lit(None).cast("int"))
    got = packing.token_pieces(docs, WORDS, capacity=1000, keep_ids=True).orderBy("doc_id", "piece").collect()
    plain = Tokenizer.from_file(WORDS)
    for key, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = [r for r in got if r.doc_id == key][:: 2 if key == 0 else 1]
        assert [i for r in pieces for i in r.ids] == ids
        assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) and r.start == r.piece * 1000 for r in pieces)
    assert sum(r.doc_id is None for r in got) == 1


def check_packed(rows, capacity):
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values(), default=0) <= capacity
    return len(at)


def test_packed_sequences(spark):
    r = random.Random(4)
    lengths = [r.randrange(1, 101) for _ in range(700)] + [37] * 600 + [100] * 40 + [1] * 30
    pieces = spark.createDataFrame([(i // 2, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    rows = packing.pack(pieces, capacity=100, buckets=7).collect()
    assert sorted(x.length for x in rows) == sorted(lengths)
    assert check_packed(rows, 100) <= 684  # at least 648 by linear programming duality
    assert packing.pack(pieces.where("false"), capacity=100).collect() == []


def test_patterns_cover_each_length_exactly():
    r = random.Random(8)
    for _ in range(30):
        capacity = r.randrange(1, 60)
        histogram = {r.randrange(1, capacity + 1): r.randrange(1, 2000) for _ in range(r.randrange(1, 12))}
        used = packing.patterns(histogram, capacity)
        assert all(sum(n * c for n, c in p) <= capacity for p in used)
        assert {n: sum(t * c for p, t in used.items() for k, c in p if k == n) for n in histogram} == histogram
