"""Which fields the raw event objects hold, by event type and kind of value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import events as E
from eventlake.sources.archive import select_hours

FOUND = "array<struct<path: string, kind: string>>"
OPEN = "array<struct<path: string, value: variant>>"


def _kind(value: Column) -> Column:
    """The JSON kind of a VARIANT value that is no object or array."""
    scalar = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(scalar == "BOOLEAN", "boolean")
        .when(scalar == "STRING", "string")
        .otherwise("number")
    )


def _inside(field: Column) -> Column:
    """The fields of an object, or the elements of an array, with their paths; none for other values."""
    path, value = field["path"], field["value"]
    prefix = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
    members = F.transform(
        F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")),
        lambda entry: F.struct(F.concat(prefix, entry["key"]).alias("path"), entry["value"].alias("value")),
    )
    elements = F.transform(
        F.try_variant_get(value, "$", "array<variant>"), lambda element: F.struct(F.concat(path, F.lit("[]")).alias("path"), element.alias("value"))
    )
    return F.coalesce(members.cast(OPEN), elements.cast(OPEN), F.array().cast(OPEN))


def _described(field: Column) -> Column:
    value = field["value"]
    kind = (
        F.when(F.try_variant_get(value, "$", "map<string, variant>").isNotNull(), "object")
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
        .otherwise(_kind(value))
    )
    return F.struct(field["path"].alias("path"), kind.alias("kind"))


def _shape(line: Column) -> Column:
    """A line of JSON with the same fields and kinds, but with empty strings and zeros for values.

    Escapes are masked first, so that a quote always starts or ends a string;
    then marks stand for quotes, which tell keys from values. A line with
    escapes in its keys, or with characters used as marks, is its own shape.
    """
    masked = F.regexp_replace(line, r"\\(?s:.)", "\x01")
    marked = F.regexp_replace(masked, r'"([^"]*+)"', "\x02$1\x03")
    no_strings = F.regexp_replace(marked, r"\x02[^\x03]*+\x03(?!\s*+:)", '""')
    # Keys are matched too, and kept, so that digits in them are no numbers.
    no_values = F.regexp_replace(no_strings, r"(\x02[^\x03]*+\x03)|-?[0-9][0-9.eE+-]*+", "$1\x04")
    shape = no_values
    for mark, text in (("\x03\x04", '"'), ("\x02", '"'), ("\x04", "0")):
        shape = F.replace(shape, F.lit(mark), F.lit(text))
    own = line.rlike(r"[\x01-\x04]")
    # Through an array, so that the shape is made once.
    return F.get(F.transform(F.array(shape), lambda made: F.when(own | made.contains("\x01"), line).otherwise(made)), 0)


def _parsed(rows: DataFrame) -> DataFrame:
    """The rows whose ``line`` is one JSON value, with it as ``event``."""
    parsed = rows.select("*", F.inline(F.array(F.struct(E.parse_record(F.col("line"), "array<variant>").alias("record")))))
    ended = F.coalesce(F.try_variant_get(F.get("record", 1), '$["end of line"]', "boolean"), F.lit(False))
    return parsed.where((F.size("record") == 2) & ended).select(*rows.columns, F.get("record", 0).alias("event"))


def raw_field_profile(lines: DataFrame, start=None, end=None) -> DataFrame:
    """One row per event type, field path and kind of value in the lines of [start, end] (default all).

    A path joins the keys from the top with '.', and adds '[]' for the elements
    of an array. ``line_count`` counts lines, however often a field occurs in
    one; ``first_batch`` and ``last_batch`` are batch hours. Lines that are no
    JSON object are left out.

    Lines that differ in their values alone have the same fields, so lines are
    counted by shape, and each shape is walked once, level by level. It has no
    more levels than opening brackets.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    read = select_hours(lines, start, end).select(E.batch_hour(F.col("date"), F.col("hour")).alias("batch"), "line")
    own_type = F.try_variant_get("event", "$.type", "variant")
    events = _parsed(read).select(
        "batch",
        F.when(F.schema_of_variant(own_type) == "STRING", F.variant_get(own_type, "$", "string")).alias("type"),
        _shape(F.col("line")).alias("line"),
    )
    shapes = events.groupBy("type", "line").agg(F.count(F.lit(1)).alias("lines"), F.min("batch").alias("first"), F.max("batch").alias("last"))
    top = F.array(F.struct(F.lit("").alias("path"), F.col("event").alias("value"))).cast(OPEN)
    start_state = F.struct(F.array().cast(FOUND).alias("found"), _inside(F.get(top, 0)).alias("open"))

    def go_deeper(state: Column, _: Column) -> Column:
        found = F.array_union(state["found"], F.transform(state["open"], _described).cast(FOUND))
        return F.struct(found.alias("found"), F.flatten(F.transform(state["open"], _inside)).cast(OPEN).alias("open"))

    levels = F.regexp_count("line", F.lit(r"[\[{]"))
    walked = F.reduce(F.sequence(F.lit(1), levels), start_state, go_deeper, lambda state: state["found"])
    objects = _parsed(shapes).where(F.try_variant_get("event", "$", "map<string, variant>").isNotNull())
    fields = objects.select("type", "lines", "first", "last", F.inline(walked))
    return fields.groupBy("type", "path", "kind").agg(
        F.sum("lines").alias("line_count"), F.min("first").alias("first_batch"), F.max("last").alias("last_batch")
    )
