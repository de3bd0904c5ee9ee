"""Languages are told apart on held-out texts, and odd texts have defined results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventlake.llm import jobs, language
from eventlake.llm.tables import table
from tests.conftest import sample_dir


def test_held_out_accuracy(spark):
    truth = table(spark, sample_dir("sf0.01"), "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sample_dir("sf0.01")).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert sum(r.rejected for r in rows) / len(rows) < 0.02


def test_odd_texts(spark, documents):
    english, german = "the cat and the dog sat on that mat ", "der hund und die katze sind nicht im haus "
    rows = [(1, english * 3, "en"), (2, german * 3, "de"), (3, None, None), (4, "", None), (5, "12 34 !?", None)]
    rows += [(6, english.upper(), None), (None, german, None), (8, german * 20000, None), (8, german * 20000, None)]
    docs = documents(rows).withColumn("lang_pred", F.lit(7)).withColumn("data", F.lit("x"))
    samples = language.language_samples(docs)
    assert set(samples) == {"de", "en"}
    got = sorted((r.doc_id or 0, r.lang_pred, r.rejected) for r in language.identify(docs, samples).collect())
    assert got == [(0, "de", False), (1, "en", False), (2, "de", False), (3, "und", True), (4, "und", True), (5, "und", True)] + [
        (6, "en", False), (8, "de", False), (8, "de", False)
    ]
    assert all(0 <= r.score <= 1 for r in language.identify(docs, samples).collect())


def test_unlearned_languages_are_rejected(spark, documents):
    r = random.Random(1)
    # Made-up texts: random letters, and Finnish words in random order.
    finnish = "talo on suuri ja vanha mutta ihmiset asuvat siellä edelleen koska kaupunki kasvaa nopeasti eikä uusia asuntoja rakenneta".split()
    rows = [(i, " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(200))) for i in range(50)]
    rows += [(i, " ".join(r.choices(finnish, k=200))) for i in range(50)]
    samples = language.language_samples(table(spark, sample_dir("sf0.01"), "documents"))
    assert language.identify(documents(rows), samples).where("rejected").count() >= 95


def test_copies_do_not_crowd_out_a_language(spark, documents):
    rows = [(i, "dieselbe notiz steht hier immer wieder", "de") for i in range(20000)]
    rows += [(i, f"der hund nummer{i} und die katze", "de") for i in range(30)] + [(1, "the cat and the dog", "en")]
    samples = language.language_samples(documents(rows))
    assert samples["de"].count(b"hund") == 30 and b"notiz" in samples["de"]
    assert set(language.language_samples(documents(rows), texts=0)) == {"de", "en"}


def test_nothing_to_learn_from(spark, documents):
    assert language.language_samples(documents([])) == {}
    assert language.identify(documents([]), {}).collect() == []
    assert language.identify(documents([(1, "some words")]), {}).first().lang_pred == "und"
