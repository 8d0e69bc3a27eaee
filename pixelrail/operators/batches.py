"""Fixed-size padded batches that lose no row.

Rows are numbered by key (``dense_index``), grouped by ``idx div size``; each
group holds at most ``size`` rows, so no group is unbounded. Only the last
batch is padded, with zero features and zero labels, and ``n_real`` says how
many rows are real so padding never enters a loss or a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelrail.operators.common import dense_index


def make_batches(rows: DataFrame, size: int, key: str, n_in: int, n_out: int) -> DataFrame:
    if size <= 0:
        raise ValueError("batch size must be positive")
    indexed = dense_index(rows.select(key, "features", "labels"), key)
    grouped = indexed.groupBy(F.floor(F.col("idx") / size).cast("long").alias("batch_id")).agg(
        F.sort_array(F.collect_list(F.struct("idx", "features", "labels"))).alias("rows")
    )
    n_real = F.size("rows")
    n_pad = F.lit(size) - n_real
    zero_in = F.array_repeat(F.lit(0.0).cast("float"), n_in)
    zero_out = F.array_repeat(F.lit(0.0).cast("float"), n_out)
    feats = F.concat(F.transform("rows", lambda r: r["features"]), F.array_repeat(zero_in, n_pad))
    labels = F.concat(F.transform("rows", lambda r: r["labels"]), F.array_repeat(zero_out, n_pad))
    return grouped.select(
        "batch_id",
        feats.alias("features"),
        labels.alias("labels"),
        n_real.cast("int").alias("n_real"),
        n_pad.cast("int").alias("n_pad"),
    )
