"""A dense zero-based index that never funnels all rows through one sort task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelrail.session import materialize

#: ``monotonically_increasing_id`` holds the partition above these bits, the row below.
ROW_BITS = 33


def dense_index(df: DataFrame, key: str, n_partitions: int | None = None, out: str = "idx") -> DataFrame:
    """Add ``out`` = number of rows with a smaller ``key`` (keys unique, of any type that sorts).

    Rows are range-partitioned by key and stored once, each with its place in its
    partition; the partitions' row counts, added up in order, say where each one starts.
    Being stored, rows keep their partition when an executor is lost."""
    ranges = df.repartitionByRange(n_partitions, key) if n_partitions else df.repartitionByRange(key)
    placed = materialize(ranges.sortWithinPartitions(key).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", ROW_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    # One row per partition, at any size of the input.
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return numbered.withColumn(out, F.col("_start") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)).drop("_part", "_place", "_start")
