"""Deal records over weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pixelrail.session import materialize


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``.

    Every shard draws ``-weight / ln(u)`` with ``u`` in (0, 1) from a hash of key and
    shard number; the largest draw wins. A shard's draws don't depend on the other
    shards, so a new one takes records only into itself, and a removed one gives up
    only its own. Null keys hash like any other value."""
    draws = [F.struct((-F.lit(float(w)) / F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + F.lit(0.5)) / F.lit(float(1 << 53)))).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    if not draws or min(weights) <= 0:
        raise ValueError("at least one shard, and weights above 0")
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def _local_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each shard within this partition."""
    import numpy as np

    part = TaskContext.get().partitionId()
    seen: dict[int, int] = {}
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        local = np.empty(len(shard), np.int64)
        for s in np.unique(shard).tolist():
            at = np.flatnonzero(shard == s)
            local[at] = seen.get(s, 0) + np.arange(len(at))
            seen[s] = seen.get(s, 0) + len(at)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(shard), part, np.int32)), pa.array(local)], names=[*batch.schema.names, "_part", "_local"])


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """``rows`` plus ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard`` (the shard under the weights ``grown``, null if not given).

    Rows stay in the partition they are in: each partition numbers its own rows, and
    the counts per partition and shard, summed in partition order, give where it
    starts. So no shard, however large, meets in one task. Pass small columns; the
    rows are stored once, so that their partitions are the same in both steps."""
    dealt = rows.withColumn("shard", rendezvous_shard(F.col(key), weights)).withColumn("grown_shard", rendezvous_shard(F.col(key), grown) if grown else F.lit(None).cast("int"))
    dealt = materialize(dealt.mapInArrow(_local_slots, StructType([*dealt.schema, StructField("_part", IntegerType()), StructField("_local", LongType())])))
    counts = dealt.groupBy("_part", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return dealt.join(starts, ["_part", "shard"]).withColumn("slot", F.col("start") + F.col("_local")).drop("_part", "_local", "start")
