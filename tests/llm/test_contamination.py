"""Benchmark windows found by the index agree with a plain search of every text."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from eventlake.llm import contamination


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items, window):
    have, hit, found = words(text), set(), set()
    for item, t in items:
        codes = words(t)
        for i in range(max(1, len(codes) - window + 1)) if codes and item is not None else ():
            phrase = codes[i : i + window]
            for at in range(len(have) - len(phrase) + 1):
                if have[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 200])
def test_leaks(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    r = random.Random(2)
    vocabulary = ["Aa", "b9", "çé", "dd", "ee-ff", "g", "Hh", "ii"]
    text = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    items = [(i, text(12)) for i in range(12)] + [(20, "aa b9"), (21, ""), (22, None), (None, "dd ee"), (23, text(12)), (23, "G, g! g")]
    rows = [(i, text(r.randrange(0, 80))) for i in range(25)] + [(30 + i, f"x y {t}; z {text(5)}. {t}") for i, t in enumerate(t for _, t in items[:8])]
    rows += [(40, None), (41, ""), (None, items[3][1]), (43, items[1][1] * 300), (43, items[1][1] * 300), (44, "other words only")]
    docs = documents(rows).withColumn("spans", F.lit(1)).withColumn("code", F.lit("x"))
    found = contamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), window=5, clean=True).collect()
    source = {(k, t): plain(t, items, 5) for k, t in rows}
    assert sorted((str(x.doc_id), x.n_words, x.n_hit, x["items"]) for x in found) == sorted((str(k), *source[k, t]) for k, t in rows)
    for x in found:
        assert not x.n_hit or len(words(x.text)) == x.n_words - x.n_hit
        assert x.n_hit or x.text in [t or "" for k, t in rows if k == x.doc_id]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_leaks(documents([]), none).collect() == []
    assert contamination.find_leaks(documents([(1, "a b")]), none).first().n_hit == 0
