"""Dense numbers for the rows of a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import stored

# monotonically_increasing_id keeps the partition above these bits and the row below them.
ROW_BITS = 33


def numbered(rows: DataFrame, name: str = "number", start: int = 0) -> DataFrame:
    """``rows`` with ``name``, consecutive numbers from ``start`` in the order of the partitions.

    Only the partitions' row counts meet in one task; the rows stay where they are.
    """
    placed = stored(rows.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", ROW_BITS).alias("_part")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n")).select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    row = F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    # One row a partition.
    joined = placed.select("*", part).join(F.broadcast(before), "_part")
    return joined.select(*rows.columns, (F.lit(start) + F.col("_before") + row).alias(name))
