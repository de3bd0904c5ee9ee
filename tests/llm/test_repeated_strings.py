"""Repeated strings of bytes agree with a plain count of every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import fm_index, repeated_strings, tables


def plain(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (key, _), t in zip(rows, texts):
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((str(key), len(t), len(gone), spans, bytes(b for i, b in enumerate(t) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("most_regions", [2000, 1])
def test_against_plain_count(spark, documents, monkeypatch, most_regions):
    monkeypatch.setattr(tables, "GROUP_BYTES", 900)
    monkeypatch.setattr(repeated_strings, "MOST_REGIONS", most_regions)
    r = random.Random(11)
    text = lambda n: "".join(r.choice("ab é") for _ in range(n))
    passages = [text(r.randrange(30, 90)) for _ in range(6)]
    rows = [(i, f"{text(r.randrange(60))}{r.choice(passages)}{text(9)}{r.choice(passages)[3:]}") for i in range(60)]
    rows += [(70, rows[0][1]), (71, rows[0][1]), (0, rows[0][1]), (90, None), (91, ""), (92, "ab " * 200), (93, "x"), (None, text(50))]
    docs = documents(rows).repartition(5).withColumn("bucket", F.lit("x"))
    for length in (25, 40):
        got = repeated_strings.drop_repeated_strings(docs, length).collect()
        assert sorted((str(x.doc_id), x.n_bytes, x.n_removed, x.n_spans, bytes(x.data)) for x in got) == plain(rows, length)
    assert repeated_strings.drop_repeated_strings(documents([])).collect() == []


@pytest.mark.parametrize("most_regions", [2000, 1])
def test_first_copies_stay(spark, documents, monkeypatch, most_regions):
    monkeypatch.setattr(tables, "GROUP_BYTES", 400)
    monkeypatch.setattr(repeated_strings, "PART_BYTES", 150)
    monkeypatch.setattr(repeated_strings, "MOST_REGIONS", most_regions)
    r = random.Random(12)
    text = lambda n: "".join(r.choice("ab é") for _ in range(n))
    passages = [text(r.randrange(30, 90)) for _ in range(5)]
    rows = [(i, f"{text(r.randrange(60))}{r.choice(passages)}{text(9)}{r.choice(passages)[3:]}") for i in range(40)]
    rows += [(40, rows[0][1]), (41, "ab " * 100), (42, ""), (43, "ab " * 90)]
    seen, expected = set(), []
    for key, t in rows:
        data, gone = t.encode(), set()
        for i in range(len(data) - 24):
            if data[i : i + 25] in seen:
                gone.update(range(i, i + 25))
            seen.add(data[i : i + 25])
        expected.append((key, bytes(b for i, b in enumerate(data) if i not in gone)))
    # Rows of one partition are in the order of their ids.
    got = repeated_strings.drop_repeated_strings(documents(rows).coalesce(1), 25, keep_first=True).collect()
    assert sorted((x.doc_id, bytes(x.data)) for x in got) == expected


def test_a_shared_passage_survives_once(spark, documents):
    shared = "".join(map(chr, range(97, 122))) * 2
    docs = documents([(i, f"{i}{shared}{i}") for i in range(3)]).repartition(3).withColumn("row", F.lit("own")).withColumn("left", F.col("doc_id"))
    got = repeated_strings.cut_repeated_strings(docs, 40, keep_first=True).collect()
    assert sorted(len(x.text) for x in got) == [2, 2, 52] and sum(shared in x.text for x in got) == 1
    assert all(x.row == "own" and x.left == x.doc_id for x in got)


def test_cut_texts_keep_whole_characters(spark, documents):
    shared = "é" * 20
    rows = [(1, f"one \ufffd é{shared}"), (2, f"{shared}ü two"), (3, "three \ufffd"), (4, None), (4, "")]
    # The first byte of ü ends a repeated string (19 times é and that byte), so all of ü goes.
    got = repeated_strings.cut_repeated_strings(documents(rows), 39).collect()
    assert sorted((x.doc_id, x.text or "", x.text is None) for x in got) == [
        (1, "one \ufffd ", False), (2, " two", False), (3, "three \ufffd", False), (4, "", False), (4, "", True)
    ]


def test_long_prefixes():
    r = random.Random(2)
    for _ in range(50):
        codes = np.array([r.choice([0, 1, 2, 2]) for _ in range(r.randrange(1, 80))] + [0])
        order = fm_index.suffix_array(codes)
        suffix = [codes[i:].tolist() for i in order]
        common = [0] + [next((n for n, (x, y) in enumerate(zip(a, b)) if x != y or x == 0), 0) for a, b in zip(suffix, suffix[1:])]
        for least in (1, 2, 4):
            assert fm_index.long_prefixes(codes[order - 1], least).tolist() == [n >= least for n in common]
