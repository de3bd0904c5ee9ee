"""What each stage of the corpus pipeline keeps and changes; all documents are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SYLLABLES = {"en": "the and ing tion er on at en re or st wh".split(), "de": "sch ein und ich der heit ung ver lich ge tz pf".split()}
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "score", "items", "row", "my.own"]


def prose(r, lang, n=120):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randrange(1, 4))) for _ in range(n))


def with_further_columns(docs):
    """Columns named as those that the stages' operators add or use."""
    extra = docs.withColumn("score", F.lit(7)).withColumn("items", F.lit("own")).withColumn("row", F.col("doc_id"))
    return extra.withColumn("my.own", F.lit(True))


def kept(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r.score == 7 and r.items == "own" and r.row == r.doc_id and r["my.own"] for r in rows)
    assert all(r.text is None or r.n_chars == len(r.text) for r in rows)
    assert stage(spark, docs.where("false"), folder).collect() == []
    return {r.doc_id: r.text for r in rows}


def test_stages(spark, documents, workdir):
    r = random.Random(9)
    stages = dict(pipeline.STAGES)
    texts = {i: prose(r, "en" if i % 2 else "de") for i in range(40)}
    item = prose(r, "en", 14)
    spark.createDataFrame([("b1", item), (None, None)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")

    def table(rows):
        full = [(i, t, None if i > 49 else "en" if i % 2 else "de", "made up", len(t or "")) for i, t in rows]
        return with_further_columns(documents(full).repartition(3))

    odd = [(50, None), (51, ""), (52, "12 34"), (53, " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(200)))]
    assert kept(stages["language identification"], spark, table([*texts.items(), *odd]), workdir) == texts

    copies = [(60, texts[1]), (61, texts[1].upper()), (62, None), (63, "")]
    assert kept(stages["near-duplicate removal"], spark, table([*texts.items(), *copies]), workdir) == texts | {62: None}

    passage = prose(r, "en", 90)
    sharing = {i: f"{texts[i]} {passage} {texts[i + 1][:150]}" for i in (0, 10, 20)}
    left = kept(stages["repeated text removal"], spark, table([*sharing.items(), (5, texts[5]), (6, None)]), workdir)
    assert sum(passage in t for t in left.values() if t) == 1 and left[5] == texts[5] and left[6] is None
    assert all(texts[i] in left[i] for i in sharing)

    left = kept(stages["benchmark decontamination"], spark, table([(1, f"{texts[1]} {item} {texts[3]}"), (3, texts[3]), (4, None)]), workdir)
    assert item not in left[1] and texts[1] in left[1] and left[3] == texts[3] and left[4] == ""

    packed = stages["sequence packing"](spark, table([*texts.items(), (7, texts[7]), (50, None)]), workdir).collect()
    assert Counter(p.doc_id for p in packed) == Counter([*texts, 7, 50])


def test_run(spark, documents, workdir):
    r = random.Random(10)
    rows = [(i, prose(r, "en"), "en", "made up", 0) for i in range(20)]
    documents([*rows, (30, rows[3][1], "en", None, 0)]).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert {p.doc_id for p in pipeline.run(spark, workdir).collect()} == set(range(20))
