"""Documents packed into groups, and exchanges of what many groups have in common.

A group is one row with some megabytes of texts. Its tasks work on whole
arrays, send only their distinct keys to others, packed by bucket, and get
back the places that matter. A key that fills a third of the data is thus sent
once by each group, never once by each occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import slices
from eventlake.session import stored

GROUPS = "group long, ids array<long>, flags binary, sizes binary, texts binary"
NO_ID = np.iinfo(np.int64).max


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", flag: str | None = None) -> DataFrame:
    """``docs`` as stored rows of ``GROUPS``; documents of a group are in the order of their ids, null last.

    The boolean column ``flag`` goes along, null as false.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        pack = zstandard.ZstdCompressor(level=5).compress
        for batch in batches:
            for part in slices(batch, "data"):
                rows = sorted(zip(*[part.column(c).to_pylist() for c in ("id", "data", "flag")]), key=lambda r: (r[0] is None, r[0]))
                ids, texts, flags = zip(*rows)
                sizes = np.fromiter(map(len, texts), np.int64, len(texts)).tobytes()
                columns = [pa.array([group]), pa.array([ids], pa.list_(pa.int64())), pa.array([bytes(flags)]), pa.array([sizes]), pa.array([pack(b"".join(texts))])]
                yield pa.RecordBatch.from_arrays(columns, names=["group", "ids", "flags", "sizes", "texts"])
                group += 1

    flagged = F.coalesce(F.col(flag), F.lit(False)) if flag else F.lit(False)
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data"), flagged.alias("flag"))
    return stored(source.mapInArrow(run, GROUPS), "packed-documents")


class Group:
    """One row of ``GROUPS``: the joined ``data`` and its documents' ids and bounds."""

    def __init__(self, row):
        self.number = row.group
        self.ids = [None if x is None or x != x else int(x) for x in row.ids]
        self.flags = np.frombuffer(row.flags, bool)
        self.data = zstandard.ZstdDecompressor().decompress(row.texts)
        self.bounds = np.concatenate(([0], np.cumsum(np.frombuffer(row.sizes, np.int64))))
        marks = getattr(row, "marks", None)
        self.marks = np.concatenate([np.frombuffer(m, np.uint32) for m in marks]) if marks is not None and len(marks) else np.zeros(0, np.uint32)

    def texts(self) -> list[bytes]:
        return [self.data[a:b] for a, b in zip(self.bounds, self.bounds[1:])]

    def order(self) -> np.ndarray:
        return np.array([NO_ID if x is None else x for x in self.ids], np.int64)


def each_group(packed: DataFrame, work: Callable[[Group], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``work`` gives for each group."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame(list(work(Group(row))), columns=names)

    return packed.mapInPandas(run, schema)


def with_marks(packed: DataFrame, marks: DataFrame) -> DataFrame:
    """``packed`` with the places ``marks`` holds for each group; there are at most as many as the group has bytes."""
    return packed.join(marks.groupBy("group").agg(F.collect_list("places").alias("marks")), "group", "left")


def by_bucket(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """``columns`` cut by the bucket of their row's key, as bytes."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    ordered = [c[order] for c in columns]
    for n in np.flatnonzero(np.diff(edges)).tolist():
        yield n, [c[edges[n] : edges[n + 1]].tobytes() for c in ordered]


def bucket_count(packed: DataFrame, bytes_each: int = 64_000_000) -> int:
    """Buckets for exchanges about the texts: one for each ``bytes_each`` of them, and for each shuffle partition."""
    size = packed.agg(F.sum(F.length("texts"))).first()[0] or 0
    return max(int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * size // bytes_each)


def exchange(sent: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``work`` makes of the rows of each bucket; rows a group sends to itself pass unchanged.

    Those have the bucket of :func:`own_bucket`, so that one pass over the
    texts serves both and nothing has to be stored on the way.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[names] if rows["bucket"].iloc[0] < 0 else work(rows)

    return sent.groupBy("bucket").applyInPandas(run, schema)


def own_bucket(group: Group) -> int:
    return -1 - group.number


def joined(parts: pd.Series, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of ``parts`` as one, and for each value the part it came from."""
    arrays = [np.frombuffer(x, kind) for x in parts]
    return np.concatenate(arrays), np.repeat(np.arange(len(arrays)), list(map(len, arrays)))


def same_as_before(*sorted_keys: np.ndarray) -> np.ndarray:
    """Whether each row of keys, which are sorted, equals the row before it."""
    same = np.zeros(len(sorted_keys[0]), bool)
    same[1:] = np.logical_and.reduce([k[1:] == k[:-1] for k in sorted_keys])
    return same
