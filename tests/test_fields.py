"""The field profile equals one made with Python's json module, also for odd made-up lines."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from eventlake import runs, schemas
from eventlake.operators.fields import _shape, raw_field_profile
from eventlake.sources.archive import select_hours

from tests.conftest import sample_dir

KINDS = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}


def fields_of(value, path=""):
    inner = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for key, child in inner:
        below = path + "[]" if isinstance(value, list) else f"{path}.{key}" if path else key
        yield below, KINDS[type(child)]
        yield from fields_of(child, below)


def profile(rows):
    counts, batches = Counter(), defaultdict(set)
    for batch, line in rows:
        try:
            event = json.loads(line.strip(" \t\n\x0b\f\r"))
        except ValueError:
            continue
        if isinstance(event, dict):
            own = event.get("type") if isinstance(event.get("type"), str) else None
            for path, kind in set(fields_of(event)):
                counts[own, path, kind] += 1
                batches[own, path, kind].add(batch)
    return {key: (n, min(batches[key]), max(batches[key])) for key, n in counts.items()}


def found(lines):
    return {(r.type, r.path, r.kind): (r.line_count, r.first_batch, r.last_batch) for r in raw_field_profile(lines).collect()}


def test_odd_lines(spark):
    deep = '{"a":' * 60 + "1" + "}" * 60
    lines = [
        '{"type":"A","x":{"y":[1,"s",null,{"z":true},[],{}]},"n":NaN,"e":{},"l":[]}',
        '{"type":"A","x":{"y":[1,2]},"":{"":1},"a.b":1,"a":{"b":1}}',
        '{"type":1,"x":"{\\"y\\":1}","t":"true","d":1.5,"big":123456789012345678901234567890123456789012345}',
        '{"k":1,"k":"last"}', "{}", deep, "[1]", "{", "", '{"a":1} x', '{"a":1}, {"b":2}', "null",
    ]
    rows = [(datetime(2024, 1, 1, i % 3), line) for i, line in enumerate(lines)]
    table = spark.createDataFrame([(f"2024-01-01-{b.hour}.json.gz", line) for b, line in rows] + [("x.gz", "{}")], schemas.ARCHIVE_LINES)
    expected = profile(rows)
    assert found(table) == expected


def test_sample_archive(spark):
    lines = runs.archive_lines(spark, sample_dir("sf0.001"))
    rows = [(datetime.fromisoformat(r.date) + timedelta(hours=r.hour), r.line) for r in select_hours(lines).collect()]
    assert found(lines) == profile(rows)


def test_lines_that_differ_in_values_share_a_shape(spark):
    # Made-up lines: quotes, colons, commas, brackets and digits inside of values and keys.
    same = ['{"k1, ":[ "a\\"b:" , -1.5e+3,{"x 2":":c,"}],"n":null}', '{"k1, ":[ "" , 7,{"x 2":"[1,{\\\\"}],"n":null}']
    others = ['{"k\\"1":"a"}', '{"k\\"2":"a"}', '{"k1":1}', '{"k2":1}', '{"k1":"1"}', '{"":{"":-0}}', '{"a":NaN,"b" : "x"}']
    table = spark.createDataFrame([(line,) for line in same + others], "line string")
    assert table.select(_shape(table["line"])).distinct().count() == 1 + len(others)
    batch = datetime(2024, 1, 1)
    lines = spark.createDataFrame([("2024-01-01-0.json.gz", line) for line in same + others], schemas.ARCHIVE_LINES)
    assert found(lines) == profile([(batch, line) for line in same + others])
