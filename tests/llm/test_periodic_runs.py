"""Runs found through suffix trees are those that trying every period finds."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import periodic_runs
from eventlake.llm.suffix_tree import Extensions


def runs_by_trying(words, min_length=6, min_times=4):
    found = []
    for period in range(1, len(words) // min_times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(min_length, min_times * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(r):
    words = [r.randrange(r.choice([1, 2, 3, 30])) for _ in range(r.randrange(60))]
    for _ in range(r.randrange(3)):
        start, period = r.randrange(60), r.randrange(1, 6)
        words[start:] = [words[start + i % period] for i in range(len(words) - start)] if start + period < len(words) else words[start:]
        words += [r.randrange(4) for _ in range(r.randrange(8))]
    return words


def test_common_extensions():
    r = random.Random(2)
    for _ in range(200):
        codes = [r.randrange(1, 4) for _ in range(r.randrange(1, 30))]
        common = Extensions(np.array(codes), 3)
        for a in range(len(codes)):
            for b in range(a + 1, len(codes) + 1):
                shared = next((i for i in range(len(codes) - b) if codes[a + i] != codes[b + i]), len(codes) - b)
                assert common.of(np.array([a]), np.array([b])) == [shared]


def test_runs_of_sequences():
    r = random.Random(3)
    for _ in range(2000):
        words = made_up_words(r)
        assert list(map(tuple, periodic_runs.runs_of(np.array(words, np.int64)).tolist())) == runs_by_trying(words)


def test_documents(spark, documents):
    r = random.Random(5)
    texts = [" ".join(f"w{w}" for w in made_up_words(r)) for _ in range(300)]
    texts += [None, "", " \t\n", "a a a a a", "a a\ta\na  a a ", "x y " * 20_000, "é é é é é é", "a b a b a b a b", texts[0]]
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(None, "b b b b b b")]).withColumn("runs", F.lit(1)).repartition(3)
    found = periodic_runs.find_runs(docs).collect()
    reported = {x.doc_id: x for x in periodic_runs.report_runs(docs, ["doc_id"]).collect()}
    assert len(found) == len(texts) + 1 == len(reported)
    for row in found:
        words = ("b b b b b b" if row.doc_id is None else texts[row.doc_id] or "").split()
        runs = runs_by_trying(words) if len(words) < 1000 else [(0, 40_000, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert list(map(tuple, row.runs)) == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        report = reported[row.doc_id]
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        assert (report.n_runs, report.start, report.length, report.period) == (len(runs), *best)
        assert report.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert report.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert report.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()
    assert periodic_runs.find_runs(docs.where("false")).collect() == []
    with pytest.raises(ValueError):
        periodic_runs.find_runs(docs, min_times=2)
