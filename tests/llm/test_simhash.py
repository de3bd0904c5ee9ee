"""SimHash fingerprints and groups agree with a plain computation on every pair."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from eventlake.llm import simhash


def plain_fingerprint(text, k=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, documents):
    r = random.Random(3)
    base = [" ".join(r.choice("Über a bb Ccc ddd éé fff\x0bg".split(" ")) for _ in range(60)) for _ in range(30)]
    texts = base + [b + " tail" for b in base] + base[:5] + [None, "", " \t\n", "one", "One  two", "x " * 5000]
    rows = [(None if i == 7 else i, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    got = simhash.near_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    smallest = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    want = sorted(((i, p, smallest.get(g)) for (i, _), p, g in zip(rows, prints, group)), key=str)
    assert sorted(((x.doc_id, x.fp % 2**64, x.component_id) for x in got), key=str) == want


def test_pairs_of_close_fingerprints(spark):
    r = random.Random(9)
    seeds = [r.getrandbits(64) for _ in range(40)]
    values = {s ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for s in seeds for _ in range(12)} | set(seeds)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    for bits, segments in ((2, None), (3, None), (2, 4), (0, None)):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
        found = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), bits, segments)
        rows = [tuple(x) for x in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == want


def test_empty_table_and_clashing_columns(spark, documents):
    assert simhash.near_duplicates(documents([])).collect() == []
    odd = documents([(1, "a b c d"), (2, "a b c d")]).withColumn("fp", F.lit("x")).withColumn("data", F.lit(1)).withColumn("component", F.lit(0))
    assert {x.component_id for x in simhash.near_duplicates(odd).collect()} == {1}


def test_one_row_of_each_group_stays(spark, documents):
    rows = [(5, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (None, "p q r s"), (7, "k l m n o p")]
    kept = simhash.drop_near_duplicates(documents(rows).withColumn("fp", F.lit(1)))
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("2", rows[0][1]), ("7", rows[5][1]), ("None", "p q r s")]
    assert kept.columns[-1] == "fp"
