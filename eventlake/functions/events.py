"""Column expressions for archive events.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An archive file is named for its batch hour, with the hour not zero-padded:
# 2024-03-10-4.json.gz. Any other name (2024-03-09-05.json.gz, a .part
# leftover, notes.txt) is not an archive file.
CANONICAL_FILE_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz(?![\s\S])"

# The only timestamp shape accepted for created_at.
CREATED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"

# Event types of each category, matched exactly and case-sensitively; any other
# type falls in "other".
EVENT_CATEGORIES = {
    "code": ["PushEvent", "CreateEvent", "DeleteEvent"],
    "review": ["PullRequestEvent", "PullRequestReviewEvent", "PullRequestReviewCommentEvent"],
    "issues": ["IssuesEvent", "IssueCommentEvent"],
    "social": ["WatchEvent", "ForkEvent", "PublicEvent"],
}
OTHER_CATEGORY = "other"
CATEGORIZED_TYPES = [t for types in EVENT_CATEGORIES.values() for t in types]

# Login suffix of automation accounts.
BOT_SUFFIX = "[bot]"

# The fields bronze keeps from an event object. Fields whose JSON type must be
# checked are read as VARIANT, which keeps an explicit null (VOID) apart from an
# absent key (SQL NULL). The line is parsed as the first of two array elements;
# the second is there only if the line was one whole value and nothing more.
RECORD_SCHEMA = (
    "array<struct<id variant, type string, actor variant, repo variant, "
    "created_at variant, public variant, org variant, `end of line` boolean>>"
)
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
_INTEGER_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def file_date(file_name: Column) -> Column:
    """Batch date (YYYY-MM-DD string) of a canonical archive file name, else null."""
    d = F.regexp_extract(file_name, CANONICAL_FILE_PATTERN, 1)
    return F.when((d != "") & d.try_cast("date").isNotNull(), d)


def file_hour(file_name: Column) -> Column:
    """Batch hour (0-23) of a canonical archive file name, else null."""
    h = F.regexp_extract(file_name, CANONICAL_FILE_PATTERN, 2)
    return F.when(file_date(file_name).isNotNull(), h.cast("int"))


def file_name_for(date: Column, hour: Column) -> Column:
    """Canonical archive file name of a batch hour."""
    return F.concat(date, F.lit("-"), hour.cast("string"), F.lit(".json.gz"))


def batch_hour(date: Column, hour: Column) -> Column:
    """The batch (date, hour) as a zoneless timestamp at the start of the hour."""
    return F.to_timestamp_ntz(date) + F.make_dt_interval(hours=hour)


def hour_start(ts: Column) -> Column:
    """A zoneless timestamp truncated to its clock hour, staying zoneless.

    ``date_trunc`` would turn a TIMESTAMP_NTZ into a zoned timestamp, so the
    hour is rebuilt from the date and hour fields instead.
    """
    return F.to_timestamp_ntz(F.to_date(ts)) + F.make_dt_interval(hours=F.hour(ts))


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def parse_record(line: Column, schema: str = RECORD_SCHEMA) -> Column:
    """Parse one line, white space around it aside, into an array of the event object and an end mark."""
    trimmed = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.from_json(F.concat(F.lit("["), trimmed, F.lit(', {"end of line": true}]')), schema, JSON_OPTIONS)


def _object_or_null(v: Column, struct_type: str) -> tuple[Column, Column]:
    """(value as struct, type is ok) for a field that must be an object or null."""
    s = F.try_variant_get(v, "$", struct_type)
    ok = v.isNull() | F.is_variant_null(v) | s.isNotNull()
    return s, ok


def classify_record(parsed: Column, line: Column) -> dict[str, Column]:
    """Typed bronze fields of a parsed line and whether the line is a valid event.

    Returns expressions for ``id, type, actor_login, repo_name, created_at_text,
    created_at, public, org`` plus ``valid``: the line is one event object whose
    fields have allowed JSON types. A valid line whose ``created_at_text`` is
    set but whose ``created_at`` is null has a timestamp of another shape.
    """
    rec = F.get(parsed, 0)
    is_object = F.coalesce((F.size(parsed) == 2) & rec.isNotNull() & F.get(parsed, 1)["end of line"], F.lit(False))

    id_type = F.schema_of_variant(rec["id"])
    # Integers beyond 64 bits share their types with numbers such as 1.0; only
    # for those rare ids is the line parsed again, for the number as text.
    other_number = id_type.rlike("^(DECIMAL|DOUBLE|FLOAT)")
    id_text = F.when(other_number, F.from_json(line, "id string", JSON_OPTIONS)["id"]).otherwise(
        F.variant_get(rec["id"], "$", "string")
    )
    id_ok = (
        rec["id"].isNull()
        | id_type.isin("VOID", "STRING", *_INTEGER_VARIANT_TYPES)
        | (other_number & id_text.rlike(r"^-?\d+\z"))
    )
    actor, actor_ok = _object_or_null(rec["actor"], "struct<login string>")
    repo, repo_ok = _object_or_null(rec["repo"], "struct<name string>")
    org, org_ok = _object_or_null(rec["org"], "struct<login string>")

    public_type = F.schema_of_variant(rec["public"])
    public_ok = rec["public"].isNull() | public_type.isin("VOID", "BOOLEAN")
    public = F.when(rec["public"].isNull(), F.lit(True)).otherwise(F.variant_get(rec["public"], "$", "boolean"))

    ts_type = F.schema_of_variant(rec["created_at"])
    ts_ok = rec["created_at"].isNull() | ts_type.isin("VOID", "STRING")
    ts_text = F.variant_get(rec["created_at"], "$", "string")
    created_at = F.when(
        ts_text.rlike(CREATED_AT_PATTERN), F.substring(ts_text, 1, 19).try_cast("timestamp_ntz")
    )

    valid = is_object & F.coalesce(id_ok & actor_ok & repo_ok & org_ok & public_ok & ts_ok, F.lit(False))
    return {
        "id": id_text,
        "type": rec["type"],
        "actor_login": actor["login"],
        "repo_name": repo["name"],
        "created_at_text": ts_text,
        "created_at": created_at,
        "public": public,
        "org": org["login"],
        "valid": valid,
    }


def event_category(type_col: Column) -> Column:
    expr = None
    for category, types in EVENT_CATEGORIES.items():
        cond = type_col.isin(*types)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(OTHER_CATEGORY)


def repo_owner(repo_name: Column) -> Column:
    """Text before the first '/', or the whole name when there is none."""
    return F.substring_index(repo_name, "/", 1)


def repo_short_name(repo_name: Column) -> Column:
    """Text between the first and second '/'; '' when nothing follows; null without '/'."""
    return F.get(F.split(repo_name, "/"), 1)


def day_of_week(ts: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7, of a zoneless timestamp."""
    return F.weekday(ts) + 1


def is_bot_login(login: Column) -> Column:
    return login.endswith(BOT_SUFFIX)


def is_human_contributor(login: Column) -> Column:
    """Non-empty login without the automation suffix."""
    return (login != "") & ~login.endswith(BOT_SUFFIX)


def sketch_key(value: Column) -> Column:
    """A value as a sketch input: sketches skip empty strings, and an empty login is an actor."""
    return F.concat(F.lit("k:"), value)


def epoch_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp, read as UTC wall time.

    Built from the timestamp's fields with an explicit UTC zone, because
    ``timestamp_diff`` on zoneless values goes through the session time zone
    and shifts times that fall in a daylight-saving gap.
    """
    instant = F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"),
    )
    return F.unix_micros(instant)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one zoneless timestamp to another, independent of the session zone."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000)).cast("bigint")
