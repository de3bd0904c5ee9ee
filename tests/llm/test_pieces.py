"""Merging by agenda gives the library's ids, and decoding gives the library's texts."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlake.llm import jobs, packing, pieces

MODEL = packing.default_tokenizer("piece_bpe_32k.model")
# Made-up parts of texts that meet the encoder's odd cases.
PARTS = [" ", "  ", "\n", "\t", "a", "the", "▁", "▁▁▁", "<s>", "<0x0A>", "é", "字", "😀", "́", "\x00", "12", "...", "\r", "\xa0", "ing"]


def test_ids_and_texts_equal_the_library():
    r = random.Random(1)
    ours, library = pieces.Pieces(MODEL), SentencePieceProcessor(model_file=MODEL)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randrange(14))) for _ in range(5000)]
    texts += ["".join(chr(r.randrange(0xE000, 0x110000) if r.random() < 0.2 else r.randrange(0xD800)) for _ in range(9)) for _ in range(5000)]
    ids = [x.tolist() for x in ours.encode(texts)]
    assert ids == library.encode(texts) and ours.corrected == 0
    ids += [[r.randrange(300) if r.random() < 0.6 else r.randrange(32000) for _ in range(r.randrange(9))] for _ in range(5000)]
    assert ours.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == library.decode(ids)


def test_documents(spark, documents):
    texts = [None, "", " ", "One two  two.", "x" * 50_000, "word " * 30_000, "One two  two."]
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(None, "odd row")])
    clashing = docs.withColumn("ids", F.lit("own")).withColumn("decoded", F.lit(1))
    found = pieces.decode_ids(pieces.encode_texts(clashing, MODEL), MODEL).collect()
    library = SentencePieceProcessor(model_file=MODEL)
    assert len(found) == len(texts) + 1
    for r in found:
        text = "odd row" if r.doc_id is None else texts[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.decoded == text and r.lang is None
    assert pieces.decode_ids(pieces.encode_texts(docs.where("false"), MODEL), MODEL).collect() == []


def test_digests(spark, documents, workdir):
    documents([(1, "Some text"), (2, None)]).write.parquet(f"{workdir}/documents.parquet")
    ids = SentencePieceProcessor(model_file=MODEL).encode("Some text")
    rows = {r.doc_id: r for r in jobs.encoded_pieces(spark, workdir).collect()}
    assert rows[1].n_tokens == len(ids) and rows[2].n_tokens == 0
    assert rows[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"Some text").hexdigest()
    assert rows[2].ids_sha256 == rows[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
