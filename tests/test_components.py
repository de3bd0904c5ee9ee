"""Connected components agree with a union-find on random and awkward graphs."""

from __future__ import annotations

import random

import pytest

from eventlake.operators.components import connected_components


def _expected(links):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1), (None, 2), (3, None)],
        [(i, i + 1) for i in range(300)],
        [(0, i) for i in range(1, 200)] + [(500, i) for i in range(150, 260)],
        [tuple(random.Random(7).sample(range(400), 2)) for _ in range(1)]
        + [(r.randrange(400), r.randrange(400)) for r in [random.Random(5)] for _ in range(260)],
    ],
)
def test_components(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _expected(links)
