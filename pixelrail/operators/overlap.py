"""What lists have in common, estimated from one small stored summary per list.

A summary is a theta sketch: it keeps a fixed number of the smallest hashes of a list's
values. Summaries of parts of a list add up to that of the whole, so new lines are
summarised alone and stored beside what is there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Base-2 logarithm of the hashes that a summary keeps: 256 KB at most, and a standard
#: error of 0.6% of the larger of two lists.
LOG_HASHES = 15


def add_to_summaries(lines: DataFrame, store: str, name: str = "list_name", value: str = "value") -> None:
    """Summarise ``lines`` by list and append the result to the table at ``store``."""
    sketch = F.theta_sketch_agg(F.col(value), LOG_HASHES).alias("summary")
    lines.groupBy(F.col(name).alias("list_name")).agg(sketch).write.mode("append").parquet(store)


def list_summaries(spark: SparkSession, store: str) -> DataFrame:
    """``list_name, summary, distinct_values``: one row per list, whatever number of times lines were added."""
    whole = spark.read.parquet(store).groupBy("list_name").agg(F.theta_union_agg("summary", LOG_HASHES).alias("summary"))
    return whole.withColumn("distinct_values", F.theta_sketch_estimate("summary"))


def list_overlap(summaries: DataFrame) -> DataFrame:
    """``list_a, list_b, distinct_a, distinct_b, common`` for each two lists.

    The result has a row for every pair, so its size is that of the lists squared; null
    values and lists without a name don't count."""
    a, b = summaries.alias("a"), summaries.alias("b")
    common = F.theta_sketch_estimate(F.theta_intersection("a.summary", "b.summary"))
    return a.join(b, F.col("a.list_name") < F.col("b.list_name")).select(
        F.col("a.list_name").alias("list_a"),
        F.col("b.list_name").alias("list_b"),
        F.col("a.distinct_values").alias("distinct_a"),
        F.col("b.distinct_values").alias("distinct_b"),
        common.alias("common"),
    )
