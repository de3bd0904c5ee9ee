"""Repeated passages agree with a plain search of every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from eventlake.llm import repeated_windows, tables


def plain(rows, window):
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i : i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        out.append((str(key), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def test_against_plain_search(spark, documents, monkeypatch):
    monkeypatch.setattr(tables, "GROUP_BYTES", 700)
    r = random.Random(6)
    text = lambda n: " ".join(r.choice(["a", "Bb", "é", "d.", "ee"]) for _ in range(n))
    passages = [text(r.randrange(15, 45)) for _ in range(6)]
    rows = [(i, f"{text(r.randrange(30))} {r.choice(passages)}\n{text(9)}  {r.choice(passages)[3:]}") for i in range(60)]
    rows += [(i, rows[0][1]) for i in range(60, 80)] + [(90, None), (91, ""), (92, "x " * 500), (93, "x"), (None, rows[1][1]), (5, rows[5][1])]
    r.shuffle(rows)
    docs = documents(rows).repartition(5).withColumn("group", F.lit("x"))
    for window in (20, 5):
        got = repeated_windows.drop_repeated_passages(docs, window).collect()
        assert sorted((str(x.doc_id), x.n_words, x.n_removed, x.text) for x in got) == plain(rows, window)
    assert repeated_windows.drop_repeated_passages(documents([])).collect() == []


def test_covers_have_every_difference():
    for period, places in repeated_windows.COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))
