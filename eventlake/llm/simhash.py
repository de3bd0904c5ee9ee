"""Near-duplicate documents by SimHash fingerprints.

A document's words (lower-cased A-Z, cut at ASCII white space) give shingles
of consecutive words; every shingle is hashed to 64 bits, and a fingerprint
bit is set when more than half of the hashes have it. Documents link when
their fingerprints differ in at most ``max_bits`` bits.

Candidates come from the pigeonring principle. The fingerprint is a ring of
``segments`` segments. If two fingerprints differ in at most t bits, there is
a start on the ring from which the first l segments differ in at most
l * t / segments bits, for every l. The chains whose budget is below one bit
must be equal, so they are the join key; the longer ones are checked on the
pair, and the full distance last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import free_name, utf8
from eventlake.operators.components import connected_components
from eventlake.session import stored

BITS = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one text; 0 when it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    ends = ends[len(words) - n :].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[i:j], 42) for i, j in zip(starts, ends)], ">u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, of every row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(x, shingle_words) for x in batch["data"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": np.array(prints, np.uint64).view(np.int64)})

    source = utf8(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), "doc_id")
    return source.mapInPandas(hashed, "doc_id long, fp long")


def ring_masks(segments: int) -> list[int]:
    """One mask for each segment of the ring, from the highest bits down."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [((1 << (b - a)) - 1) << (BITS - b) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)


def close_fingerprints(prints: DataFrame, max_bits: int = 2, segments: int | None = None) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct ``fp`` values that differ in at most ``max_bits`` bits.

    A pair is kept from its first start on the ring alone, so it comes once.
    """
    segments = segments or 2 * max_bits + 1
    masks = ring_masks(segments)
    equal = max(n for n in range(1, segments + 1) if (n - 1) * max_bits < segments and (n == 1 or n * max_bits < segments))

    def chain(start: int, length: int) -> int:
        return sum(masks[(start + i) % segments] for i in range(length))

    keys = F.array(*[F.struct(F.lit(s).alias("start"), F.col("fp").bitwiseAND(_signed(chain(s, equal))).alias("key")) for s in range(segments)])
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.start", "k.key")
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def holds(start: int) -> Column:
        steps = [F.bit_count(differ.bitwiseAND(_signed(chain(start, n)))) <= n * max_bits // segments for n in range(equal, segments)]
        out = F.lit(True)
        for step in steps:
            out = out & step
        return out

    first = F.lit(segments)
    for s in reversed(range(segments)):
        first = F.when(holds(s), F.lit(s)).otherwise(first)
    left, right = keyed.withColumnRenamed("fp", "a"), keyed.withColumnRenamed("fp", "b")
    return (
        left.join(right, ["start", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits) & (F.col("start") == first))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row's ``doc_id``, ``fp`` and ``component_id``, the smallest id it reaches by links.

    Rows of equal fingerprint are one node of the graph, so thousands of
    copies add a single node. Null and wordless texts have fingerprint 0 and
    link as any other; a row without an id belongs to its group but never
    names it (a group of such rows only has a null ``component_id``). Repeated
    rows stay repeated, other columns are ignored, an empty table gives none.
    """
    prints = stored(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    groups = connected_components(close_fingerprints(nodes, max_bits)).withColumnRenamed("node", "fp")
    labelled = nodes.join(groups, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(smallest, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest id.

    Of rows with the same smallest id any one stays; rows without an id come last.
    """
    # Stored row numbers tell rows apart even where ids repeat or are null.
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    prints = stored(fingerprints(rows, shingle_words, row, text).withColumnRenamed("doc_id", row), "fingerprints")
    ids = rows.select(row, F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), F.col(row).alias("row")).alias("order"))
    nodes = stored(prints.join(ids, row).groupBy("fp").agg(F.min("order").alias("order")), "fingerprint-nodes")
    groups = connected_components(close_fingerprints(nodes, max_bits)).withColumnRenamed("node", "fp")
    first = nodes.join(groups, "fp", "left").groupBy(F.coalesce("component", "fp").alias("component")).agg(F.min("order").alias("order"))
    return rows.join(first.select(F.col("order.row").alias(row)), row, "left_semi").select(*docs.columns)
