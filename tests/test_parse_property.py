"""The JVM line parse agrees with a plain-Python reading of the same rules on random lines."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime

from eventlake import schemas
from eventlake.operators import bronze as B

TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


def expected(line: str):
    """(reason, bronze fields) by the parsing rules, with Python's json module."""
    if line.strip() == "":
        return "blank", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    for k in ("actor", "repo", "org"):
        if obj.get(k) is not None and not isinstance(obj[k], dict):
            return "malformed", None
    if obj.get("public") is not None and not isinstance(obj["public"], bool):
        return "malformed", None
    i = obj.get("id")
    if i is not None and not (isinstance(i, str) or (isinstance(i, int) and not isinstance(i, bool))):
        return "malformed", None
    ca, ts = obj.get("created_at"), None
    if ca is not None:
        if not isinstance(ca, str):
            return "malformed", None
        try:
            ts = datetime.strptime(ca, "%Y-%m-%dT%H:%M:%SZ") if TS.match(ca) else None
        except ValueError:
            ts = None
        if ts is None:
            return "bad_timestamp", None

    def text(v):
        return v if v is None or isinstance(v, str) else json.dumps(v)

    return None, (
        None if i is None else str(i),
        text(obj.get("type")),
        text((obj.get("actor") or {}).get("login")),
        text((obj.get("repo") or {}).get("name")),
        ts,
        obj.get("public", True),
        text((obj.get("org") or {}).get("login")),
    )


def random_line(rng: random.Random) -> str:
    """A made-up archive line: mostly events, with every kind of damage mixed in."""
    def value():
        return rng.choice(['"x"', '""', "1", "-7", "1.5", "true", "null", "NaN", "[1]", '{"a":1}', '"ü🙂"'])

    fields = []
    if rng.random() < 0.9:
        fields.append('"id":' + rng.choice(['"40001"', "40002", "null", "1.0", "true", '"a b"']))
    if rng.random() < 0.9:
        fields.append('"type":' + rng.choice(['"PushEvent"', '"pushevent"', '"WatchEvent"', "5", "null"]))
    if rng.random() < 0.9:
        fields.append('"actor":' + rng.choice(['{"login":"ana"}', '{"login":""}', '{"login":7}', '{}', "null",
                                                '"bob"', '[1]', '{"login":"a","login":"b"}']))
    if rng.random() < 0.9:
        fields.append('"repo":' + rng.choice(['{"name":"o/r"}', '{"name":"solo"}', '{"name":"a/b/c"}', "null", "3"]))
    if rng.random() < 0.8:
        fields.append('"created_at":' + rng.choice(['"2024-03-10T14:00:00Z"', '"2024-03-10 14:00:00"',
                                                     '"2024-02-30T00:00:00Z"', '"2024-03-10T14:00:00.5Z"', "null", "12"]))
    if rng.random() < 0.7:
        fields.append('"public":' + rng.choice(["true", "false", "null", "1", '"yes"']))
    if rng.random() < 0.5:
        fields.append('"org":' + rng.choice(['{"login":"acme"}', "{}", "null", '"acme"']))
    if rng.random() < 0.3:
        fields.append('"payload":{"v":' + value() + ',"w":[' + value() + "]}")
    if rng.random() < 0.1 and fields:
        fields.append(rng.choice(fields))
    rng.shuffle(fields)
    line = "{" + ",".join(fields) + "}"
    damage = rng.random()
    if damage < 0.04:
        line = line[: rng.randrange(1, len(line))]
    elif damage < 0.07:
        line += rng.choice([" x", " {}", ",", "]"])
    elif damage < 0.09:
        line = line.replace('"', "'")
    elif damage < 0.11:
        line = rng.choice(["", "   ", "\t", "[]", "null", '"s"', "42", "[" + line + "]"])
    elif damage < 0.13:
        line = "  " + line + "  "
    return line


def test_parse_matches_python_reading_on_random_lines(spark):
    rng = random.Random(20240310)
    lines = [random_line(rng) for _ in range(3000)]
    df = spark.createDataFrame([("2024-03-10-14.json.gz", line) for line in lines], schemas.ARCHIVE_LINES)
    cols = ["line", "reason", "id", "type", "actor_login", "repo_name", "created_at", "public", "org"]
    got = B.classify_archive(df).select(*cols).collect()
    assert len(got) == len(lines)
    mismatches = []
    for r in got:
        reason, fields = expected(r["line"])
        actual = tuple(r[c] for c in cols[2:])
        if reason != r["reason"] or (fields is not None and fields != actual):
            mismatches.append((r["line"], reason, r["reason"], fields, actual))
    assert not mismatches, mismatches[:5]
