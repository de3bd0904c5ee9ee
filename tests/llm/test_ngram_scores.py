"""Unigram scores are exact; the model tells held-out texts from shuffled ones."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import ngram_scores, tables


@pytest.mark.parametrize("most_grams", [2_000_000, 40])
def test_exact_scores(spark, documents, monkeypatch, most_grams):
    monkeypatch.setattr(tables, "GROUP_BYTES", 900)
    monkeypatch.setattr(ngram_scores, "MOST_GRAMS", most_grams)
    r = random.Random(4)
    words = [f"W{i}é" for i in range(60)]
    rows = [(i, " ".join(words[min(59, int(r.expovariate(0.1)))] for _ in range(r.randrange(40)))) for i in range(80)]
    rows += [(100, None), (101, ""), (3, rows[3][1]), (None, "w1é new")]
    docs = documents(rows).repartition(4).withColumn("learned", F.col("doc_id") % 5 != 1).withColumn("keys", F.lit(1))
    tokens = [((t or "").replace("W", "w").split() + [None]) for _, t in rows]
    counts = Counter(w for (k, _), t in zip(rows, tokens) if k is not None and k % 5 != 1 for w in t)
    total, bottom = counts.total(), math.log10(counts.total() + 0.5 * (len(counts) + 1))
    want = sorted((str(k), len(t), sum(counts[w] > 0 for w in t), total, sum(math.log10(counts[w] + 0.5) - bottom for w in t)) for (k, _), t in zip(rows, tokens))
    got = sorted((str(x.doc_id), x.n_tokens, x.n_known, x.train_tokens, x.base_score) for x in ngram_scores.score_texts(docs, "learned").collect())
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want], rtol=1e-12)
    assert ngram_scores.score_texts(docs.where("false"), "learned").collect() == []
    assert ngram_scores.score_texts(docs.withColumn("learned", F.lit(False)), "learned").count() == len(rows)


def test_word_order_matters_on_held_out_texts(spark, documents):
    r = random.Random(5)

    def chain(n):
        at = [r.randrange(200)]
        for _ in range(n):
            at.append((at[-1] * 7 + r.choice([1, 1, 1, 5])) % 200)
        return [f"w{x}" for x in at]

    rows = [(i, " ".join(chain(60))) for i in range(400)]
    rows += [(1000 + i, " ".join(r.sample(t.split(), 61))) for i, t in rows[::8]]
    docs = documents(rows).withColumn("learned", (F.col("doc_id") < 1000) & (F.col("doc_id") % 8 != 0))
    found = {x.doc_id: x.score for x in ngram_scores.score_texts(docs, "learned").collect()}
    assert all(found[k - 1000] > found[k] + 20 for k in found if k >= 1000)


def test_rare_sequences_count_however_much_is_learned(spark, documents, monkeypatch):
    rows = [(i, "common words " * 50 + f"rare{i} pair{i}") for i in range(60)] + [(100, "rare7 pair7"), (101, "pair7 rare7"), (102, "new7 word7")]
    docs = documents(rows).repartition(3).withColumn("learned", F.col("doc_id") < 100)

    def scores():
        return {x.doc_id: x.score for x in ngram_scores.score_texts(docs, "learned").collect()}

    whole = scores()
    assert whole[100] > whole[101] > whole[102]
    monkeypatch.setattr(ngram_scores, "MOST_GRAMS", 40)
    assert scores() == pytest.approx(whole)
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", 150, raising=False)
    assert scores() == pytest.approx(whole)


def test_blocks_share_the_tokens_out():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 1000, np.uint64)
    blocks = [(0, 2), (3, 3), (4, 9), (10, 13)]
    words, pairs = zip(*[ngram_scores.held(keys, ends, 7) for ends in blocks])
    assert sorted(np.concatenate(words)) == sorted(np.concatenate(pairs)) == list(range(1000))


def test_filter_gives_counts_back():
    r = np.random.default_rng(1)
    keys, counts = r.integers(0, 1 << 63, 5000, np.uint64), r.integers(1, 3000, 5000)
    row = type("Row", (), {"part": 0, "filter": ngram_scores.log_filter(keys, counts).tobytes()})
    filters = ngram_scores.Filters([row], 1)
    ratio = ngram_scores.counts_at(filters.levels(keys, 0)) / counts
    assert (ratio > 0.7).all() and (ratio < 1.5).mean() > 0.97
    assert (filters.levels(r.integers(0, 1 << 63, 5000, np.uint64), 0) > 0).mean() < 0.03
