"""The tables the operators read, and how texts reach the Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Texts are worked on in groups of about this many bytes, so that the arrays a
# group needs stay small however many texts one Arrow batch brings.
GROUP_BYTES = 4_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """The columns ``keep`` and the text as ``data``, its UTF-8 bytes (null: none)."""
    return docs.select(*keep, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data"))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``GROUP_BYTES`` in ``column``, or a single row."""
    sizes = pa.compute.binary_length(batch.column(column)).to_pylist()
    at = 0
    while at < len(sizes):
        end, room = at, GROUP_BYTES
        while end < len(sizes) and (end == at or room >= sizes[end]):
            room -= sizes[end]
            end += 1
        yield batch.slice(at, end - at)
        at = end


def annotate(
    docs: DataFrame,
    added: str,
    start: Callable[[], Callable[..., dict[str, Sequence]]],
    keep: list[str],
    text: str = "text",
    also: Sequence[str] = (),
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the ``added`` ones, computed from the texts.

    ``start`` runs once in each task and gives the function that turns the
    UTF-8 bytes of some texts (null: none), and their values in the columns
    ``also``, into the added columns. A column of ``docs`` with an added
    column's name gives way to it.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in keep if c not in new.names]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(f.dataType) for f in new.fields]
        compute = start()
        for batch in batches:
            for part in slices(batch, "_data"):
                found = compute(part.column("_data").to_pylist(), *[part.column(f"_also{i}").to_pylist() for i in range(len(also))])
                columns = [part.column(c) for c in kept] + [pa.array(found[f.name], t) for f, t in zip(new.fields, types)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *new.names])

    others = [F.col(c).alias(f"_also{i}") for i, c in enumerate(also)]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], *others, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_data"))
    return source.mapInArrow(run, schema)
