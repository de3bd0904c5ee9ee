"""Packing tokenized documents into training sequences of fixed capacity.

Only the histogram of piece lengths decides which lengths share a sequence,
and it has at most as many rows as a sequence has places. The driver solves
the packing on it (see :func:`patterns`); Spark then numbers the pieces of
each length and looks up the place of every number.

The histogram's configuration linear program asks for amounts of patterns
(multisets of lengths that fit a sequence) that cover all pieces with the
fewest sequences. Multiplicative weights solve it: a knapsack dynamic program
prices the best pattern around every length at the present weights, the
patterns are used in proportion, and weights fall where pieces are covered
more than asked. Whole parts of the amounts are kept; what rounding leaves is
packed by best fit, longest first. The rounding that needs the fewest
sequences over the course of the rounds is the packing, unless best fit alone
needs fewer.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.encoding import word_ids
from eventlake.llm.tables import utf8
from eventlake.session import stored

Pattern = tuple[tuple[int, int], ...]  # (length, copies), longest first


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    Gives ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, with
    ``keep_ids``, the ``ids``. Null and empty texts are ``end_id`` alone.
    Repeated rows and null ids stay, other columns are ignored.
    """
    tail = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer_file)
        for batch in batches:
            out = []
            for key, data in zip(batch["doc_id"], batch["data"]):
                ids = words.of_text(data) + tail
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row = (None if pd.isna(key) else int(key), n, at // 4, len(part) // 4, zlib.crc32(part))
                    out.append((*row, np.frombuffer(part, np.int32)) if keep_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
            frame = pd.DataFrame(out, columns=names)
            yield frame.astype({"doc_id": "Int64"})

    source = utf8(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), "doc_id")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return source.mapInPandas(encode, schema)


def _priced(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to ``capacity``, the length to take next in its best filling, and the filling's weight."""
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        if n := fits[room]:
            totals = best[room - lengths[:n]] + weights[:n]
            i = n - 1 - int(np.argmax(totals[::-1]))  # of equals the longest, for few pieces a sequence
            best[room], take[room] = totals[i], lengths[i]
    return take, best


def _best_fit(left: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Best-fit decreasing on counts: sequences of equal content are handled as one group."""
    rooms: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            room = next((r for r in range(length, capacity) if rooms.get(r)), capacity)
            if room == capacity:
                most = capacity // length
                whole, rest = divmod(n, most)
                for copies, times in ((most, whole), (rest, 1)):
                    if copies and times:
                        rooms[capacity - copies * length].append((((length, copies),), times))
                break
            content, times = rooms[room].pop()
            copies = min(room // length, max(1, n // times))
            used = min(times, n // copies)
            if used < times:
                rooms[room].append((content, times - used))
            rooms[room - copies * length].append(((*content, (length, copies)), used))
            n -= used * copies
    out: Counter[Pattern] = Counter()
    for group in rooms.values():
        for content, times in group:
            out[content] += times
    return out


def patterns(histogram: dict[int, int], capacity: int, rounds: int = 16, rate: float = 0.5) -> Counter[Pattern]:
    """How often each pattern is used so that every piece of ``histogram`` has one place."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return Counter()
    asked = np.array([histogram[int(n)] for n in lengths], float)
    index = np.zeros(capacity + 1, np.int64)
    index[lengths] = np.arange(len(lengths))
    weights, covered = lengths / capacity, np.zeros(len(lengths))
    amounts: Counter[Pattern] = Counter()
    best: Counter[Pattern] | None = None
    for done in range(1, rounds + 1):
        take, _ = _priced(lengths, weights, capacity)
        found = []
        for length in lengths:
            copies = Counter({int(length): 1})
            room = capacity - int(length)
            while take[room]:
                n = room // int(take[room]) if take[room % int(take[room])] == 0 and room < 2 * take[room] else 1
                copies[int(take[room])] += n
                room -= n * int(take[room])
            found.append(tuple(sorted(copies.items(), reverse=True)))
        # A round serves each length's share once: what other patterns bring of it counts first.
        share = np.zeros(len(lengths))
        for i in np.argsort(-lengths):
            need = asked[i] * done - covered[i] - share[i]
            if need > 0:
                pattern = found[i]
                use = need / dict(pattern)[int(lengths[i])]
                amounts[pattern] += use
                for length, copies in pattern:
                    share[index[length]] += use * copies
        covered += share
        over = covered / asked / done - 1
        weights = weights * np.exp(-rate * np.clip(over, -1, 1))
        if done & (done - 1) == 0:
            rounded = _rounded(amounts, done, histogram, capacity)
            best = rounded if best is None or rounded.total() < best.total() else best
    plain = _best_fit(histogram, capacity)
    return plain if plain.total() < best.total() else best


def _rounded(amounts: Counter[Pattern], rounds: int, histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """The whole parts of the amounts of ``rounds`` rounds, and best fit for the pieces they leave."""
    left = dict(histogram)
    out: Counter[Pattern] = Counter()
    for pattern, amount in sorted(amounts.items(), key=lambda x: (-x[1], x[0])):
        times = min([int(amount / rounds), *(left[length] // copies for length, copies in pattern)])
        if times:
            out[pattern] += times
            for length, copies in pattern:
                left[length] -= times * copies
    out.update(_best_fit({k: n for k, n in left.items() if n}, capacity))
    return out


def pack(pieces: DataFrame, capacity: int = 4096, buckets: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its gapless place in that sequence.

    Pieces need a ``length`` from 1 to ``capacity``. A common length, be it a
    third of all pieces, is numbered in ``buckets`` parts and never in one task.
    """
    spark = pieces.sparkSession
    buckets = buckets or max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [c for c in pieces.columns if c != "ids"]
    rows = stored(pieces.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")), "pieces")
    counts = rows.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("n")).persist()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, first, next_sequence = [], Counter(), 0
    for pattern, times in sorted(patterns(histogram, capacity).items()):
        offset = 0
        for length, copies in pattern:
            places.append((length, first[length], first[length] + times * copies, copies, next_sequence, offset))
            first[length] += times * copies
            offset += length * copies
        next_sequence += times
    names = ["length", "_from", "_to", "_copies", "_sequence", "_offset"]
    table = spark.createDataFrame(pd.DataFrame(places, columns=names).astype("int64"), ", ".join(f"{n} long" for n in names))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*keys)) - 1
    numbered = rows.withColumn("_number", number).join(before, ["length", "_bucket"]).withColumn("_number", F.col("_number") + F.col("_before"))
    # The table of places is bounded by the number of lengths, not by the data.
    placed = numbered.join(F.broadcast(table), "length").where("_number >= _from and _number < _to")
    step = F.col("_number") - F.col("_from")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(step / F.col("_copies"))).alias("sequence_id"),
        (F.col("_offset") + step % F.col("_copies") * F.col("length")).alias("offset"),
    )


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
