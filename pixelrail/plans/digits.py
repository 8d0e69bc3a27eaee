"""Jobs over stored digit feature/label pairs (``digit_pairs``): validation and
ingest, split access, indexing and batching, and nearest-class-mean scoring."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelrail.functions.vectors import (
    DIGIT_CLASSES,
    DIGIT_FEATURES,
    cosine_error,
    digit_of,
    fit_width as fit_width_col,
    is_valid_pair,
    pair_reject_reason,
)
from pixelrail.operators.batches import make_batches as batch_rows
from pixelrail.operators.common import dense_index
from pixelrail.session import work_path
from pixelrail.sources.tables import read_named

log = logging.getLogger(__name__)

# Digit-pair validity, written for DuckDB.
VALID_PAIR_SQL = """(features IS NOT NULL AND len(features) = 784 AND list_count(features) = 784
  AND labels IS NOT NULL AND len(labels) = 10 AND list_count(labels) = 10
  AND len(list_filter(labels, lambda x: x = 1)) = 1 AND len(list_filter(labels, lambda x: x = 0)) = 9)"""
VALID_PAIRS_SQL = f"""
SELECT pair_id, split, CAST(list_position(labels, 1::FLOAT) - 1 AS INTEGER) AS digit, features, labels
FROM digit_pairs WHERE {VALID_PAIR_SQL}
"""
SELF_LABEL_SQL = "SELECT pair_id, features, features AS labels FROM digit_pairs WHERE features IS NOT NULL"
FIT_WIDTH_SQL = """
SELECT pair_id, CASE WHEN features IS NULL THEN NULL
  ELSE list_transform(range(1, 785), lambda i: coalesce(features[i], 0::FLOAT) * (CASE WHEN i <= len(features) THEN 1 ELSE 0 END)) END AS features
FROM digit_pairs
"""
DIGIT_PAIR_SPLIT_SQL = """
SELECT pair_id, features, labels AS target FROM digit_pairs
WHERE split = 'train' AND features IS NOT NULL AND labels IS NOT NULL
"""
SPLIT_DIGIT_COUNTS_SQL = f"""
SELECT split, CASE WHEN {VALID_PAIR_SQL} THEN CAST(list_position(labels, 1::FLOAT) - 1 AS INTEGER) END AS digit,
       count(*) AS rows
FROM digit_pairs GROUP BY ALL
"""
ROW_INDEX_SQL = f"SELECT pair_id, row_number() OVER (ORDER BY pair_id) - 1 AS idx FROM digit_pairs WHERE {VALID_PAIR_SQL}"
CLASS_MEANS_SQL = f"""
SELECT digit, list(m ORDER BY i) AS mean FROM (
  SELECT digit, i, avg(f) AS m FROM (
    SELECT list_position(labels, 1::FLOAT) - 1 AS digit, unnest(features)::DOUBLE AS f, unnest(range(784)) AS i
    FROM digit_pairs WHERE split = 'train' AND {VALID_PAIR_SQL}) GROUP BY digit, i)
GROUP BY digit
"""
COSINE_ROWS_SQL = f"""
SELECT t.pair_id, t.digit,
  CASE WHEN list_dot_product(t.f, t.f) = 0 OR list_dot_product(m.mean, m.mean) = 0 THEN 2.0
       ELSE 1 - list_cosine_similarity(t.f, m.mean) END AS error
FROM (SELECT pair_id, CAST(list_position(labels, 1::FLOAT) - 1 AS INTEGER) AS digit,
             list_transform(features, lambda x: x::DOUBLE) AS f
      FROM digit_pairs WHERE split = 'test' AND {VALID_PAIR_SQL}) t
JOIN ({CLASS_MEANS_SQL}) m ON t.digit = m.digit
"""
COSINE_SUM_SQL = f"""
SELECT count(*) AS rows, sum(error) AS total, sum(error) / nullif(count(*), 0) AS mean FROM ({COSINE_ROWS_SQL})
"""
COSINE_BATCH_MEAN_SQL = f"""
SELECT count(*) AS batches, avg(e) AS error FROM (
  SELECT b, avg(error) AS e FROM (
    SELECT error, (row_number() OVER (ORDER BY pair_id) - 1) // 100 AS b FROM ({COSINE_ROWS_SQL})) GROUP BY b)
"""
NEAREST_MEAN_SQL = f"""
SELECT actual, predicted, count(*) AS n FROM (
  SELECT t.pair_id, any_value(t.digit) AS actual,
         arg_max(m.digit, CASE WHEN list_dot_product(t.f, t.f) = 0 OR list_dot_product(m.mean, m.mean) = 0 THEN -1.0
                               ELSE list_cosine_similarity(t.f, m.mean) END * 1e12 - m.digit) AS predicted
  FROM (SELECT pair_id, CAST(list_position(labels, 1::FLOAT) - 1 AS INTEGER) AS digit,
               list_transform(features, lambda x: x::DOUBLE) AS f
        FROM digit_pairs WHERE split = 'test' AND {VALID_PAIR_SQL}) t,
       ({CLASS_MEANS_SQL}) m
  GROUP BY t.pair_id)
GROUP BY actual, predicted
"""
CLASS_STATS_SQL = f"""
WITH c AS ({NEAREST_MEAN_SQL}),
d AS (SELECT actual AS digit FROM c UNION SELECT predicted FROM c),
s AS (SELECT d.digit,
        coalesce((SELECT sum(n) FROM c WHERE actual = d.digit AND predicted = d.digit), 0)::BIGINT AS tp,
        coalesce((SELECT sum(n) FROM c WHERE predicted = d.digit AND actual <> d.digit), 0)::BIGINT AS fp,
        coalesce((SELECT sum(n) FROM c WHERE actual = d.digit AND predicted <> d.digit), 0)::BIGINT AS fn
      FROM d)
SELECT digit, tp, fp, fn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       CASE WHEN tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0) > 0
            THEN 2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0)) / (tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0)) END AS f1
FROM s
"""
ACCURACY_SUMMARY_SQL = f"""
WITH c AS ({NEAREST_MEAN_SQL}), s AS ({CLASS_STATS_SQL})
SELECT (SELECT sum(n) FROM c)::BIGINT AS rows, (SELECT coalesce(sum(n), 0) FROM c WHERE actual = predicted)::BIGINT AS correct,
       (SELECT sum(n) FILTER (WHERE actual = predicted) / sum(n) FROM c) AS accuracy,
       (SELECT avg(precision) FROM s) AS macro_precision, (SELECT avg(recall) FROM s) AS macro_recall,
       (SELECT avg(f1) FROM s) AS macro_f1
"""


def digit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "digit_pairs")


def valid_pairs(pairs: DataFrame) -> DataFrame:
    """Valid pairs with ``digit``, the index of the 1 in ``labels``."""
    return pairs.where(is_valid_pair(F.col("features"), F.col("labels"))).withColumn("digit", digit_of(F.col("labels")))


REJECT_REASONS = ("features_null", "features_width", "labels_width", "labels_not_one_hot")


def ingest_digit_pairs(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate pairs and write them as train and test tables (one table per
    ``split`` value, replacing earlier output) in a single pass; rejected rows
    are counted by reason during the same pass."""
    out_path = out_path or work_path(spark, "digit_pairs")
    pairs = digit_pairs(spark, tables_dir).withColumn("_reason", pair_reject_reason(F.col("features"), F.col("labels")))
    rejected = Observation("rejected_pairs")
    pairs = pairs.observe(rejected, *[F.count(F.when(F.col("_reason") == r, 1)).alias(r) for r in REJECT_REASONS])
    valid = pairs.where(F.col("_reason").isNull()).select(
        "pair_id", "split", digit_of(F.col("labels")).alias("digit"), "features", "labels"
    )
    valid.write.mode("overwrite").partitionBy("split").parquet(out_path)
    log.info("rejected digit pairs by reason: %s", rejected.get)
    return spark.read.parquet(out_path).select("pair_id", "split", "digit", "features", "labels")


def digit_pair_split(spark: SparkSession, tables_dir: str, split: str = "train", target: str = "labels") -> DataFrame:
    """Pairs of one split with the stored labels, or the features, as target."""
    pairs = digit_pairs(spark, tables_dir).where((F.col("split") == split) & F.col("features").isNotNull())
    if target == "labels":
        return pairs.where(F.col("labels").isNotNull()).select("pair_id", "features", F.col("labels").alias("target"))
    if target == "features":
        return pairs.select("pair_id", "features", F.col("features").alias("target"))
    raise ValueError("target must be 'labels' or 'features'")


def self_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = digit_pairs(spark, tables_dir).where(F.col("features").isNotNull())
    return pairs.select("pair_id", "features", F.col("features").alias("labels"))


def fit_width(spark: SparkSession, tables_dir: str, n: int = DIGIT_FEATURES) -> DataFrame:
    return digit_pairs(spark, tables_dir).select("pair_id", fit_width_col(F.col("features"), n).alias("features"))


def split_digit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = digit_pairs(spark, tables_dir)
    digit = F.when(is_valid_pair(F.col("features"), F.col("labels")), digit_of(F.col("labels")))
    return pairs.groupBy("split", digit.alias("digit")).agg(F.count(F.lit(1)).alias("rows"))


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pairs numbered 0..n-1 in pair_id order without a global sort task."""
    return dense_index(valid_pairs(digit_pairs(spark, tables_dir)).select("pair_id"), "pair_id")


def make_batches(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Valid pairs in fixed-size batches, pair_id order, last batch padded."""
    rows = valid_pairs(digit_pairs(spark, tables_dir)).select("pair_id", "features", "labels")
    return batch_rows(rows, size, "pair_id", DIGIT_FEATURES, DIGIT_CLASSES)


# ---- nearest class mean -------------------------------------------------

def class_means(train: DataFrame) -> DataFrame:
    """``(digit, mean)``: element-wise mean feature vector per digit, as a
    partial aggregate (no per-element explode)."""
    vec = train.select("digit", array_to_vector(F.col("features")).alias("v"))
    means = vec.groupBy("digit").agg(Summarizer.mean(F.col("v")).alias("m"))
    return means.select("digit", vector_to_array(F.col("m")).alias("mean"))


def _split(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    return valid_pairs(digit_pairs(spark, tables_dir)).where(F.col("split") == split)


def cosine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine error of each valid test pair against its digit's train mean."""
    means = F.broadcast(class_means(_split(spark, tables_dir, "train")))
    test = _split(spark, tables_dir, "test")
    scored = test.join(means, "digit")
    return scored.select("pair_id", "digit", cosine_error(F.col("features"), F.col("mean")).alias("error"))


def cosine_batch_mean(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Mean error per batch of ``size`` rows in pair_id order, then the plain
    mean of the batch means."""
    rows = dense_index(cosine_rows(spark, tables_dir), "pair_id")
    per_batch = rows.groupBy(F.floor(F.col("idx") / size).alias("batch")).agg(F.avg("error").alias("e"))
    return per_batch.agg(F.count(F.lit(1)).alias("batches"), F.avg("e").alias("error"))


def cosine_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cosine_rows(spark, tables_dir)
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("error").alias("total")).select(
        "rows", "total", F.when(F.col("rows") > 0, F.col("total") / F.col("rows")).alias("mean")
    )


def nearest_mean_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pair_id, actual, predicted)`` for valid test pairs: the digit whose
    train mean has the largest cosine with the features (ties and zero vectors
    go to the smallest digit). The class means (one row per class) are shared
    with every task as a broadcast matrix."""
    rows = class_means(_split(spark, tables_dir, "train")).collect()
    rows.sort(key=lambda r: r["digit"])
    digits = np.array([r["digit"] for r in rows], dtype=np.int32)
    means = np.array([r["mean"] for r in rows], dtype=np.float64).reshape(len(rows), -1)
    norms = np.linalg.norm(means, axis=1) if len(rows) else np.zeros(0)
    shared = spark.sparkContext.broadcast((digits, means, norms))

    @F.pandas_udf(T.IntegerType())
    def nearest(features: pd.Series) -> pd.Series:
        ds, ms, ns = shared.value
        if len(ds) == 0:
            return pd.Series([None] * len(features), dtype="Int32")
        x = np.stack(features.to_numpy()).astype(np.float64)
        xn = np.linalg.norm(x, axis=1)
        denom = xn[:, None] * ns[None, :]
        with np.errstate(invalid="ignore", divide="ignore"):
            cos = np.where(denom > 0, (x @ ms.T) / np.where(denom > 0, denom, 1.0), -1.0)
        return pd.Series(ds[np.argmax(cos, axis=1)], dtype="Int32")

    test = _split(spark, tables_dir, "test")
    return test.select("pair_id", F.col("digit").alias("actual"), nearest(F.col("features")).alias("predicted"))


def evaluate_nearest_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts ``(actual, predicted, n)``."""
    preds = nearest_mean_predictions(spark, tables_dir)
    return preds.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def class_counts(confusion: DataFrame, *by: str) -> DataFrame:
    """``(*by, digit, tp, fp, fn)`` from confusion counts ``(*by, actual, predicted, n)``."""
    hit, none = F.col("actual") == F.col("predicted"), F.lit(0).cast("long")
    tp, miss = F.when(hit, F.col("n")).otherwise(0), F.when(hit, 0).otherwise(F.col("n"))
    sides = F.array(
        F.struct(F.col("actual").alias("digit"), tp.alias("tp"), none.alias("fp"), miss.alias("fn")),
        F.struct(F.col("predicted").alias("digit"), none.alias("tp"), miss.alias("fp"), none.alias("fn")),
    )
    parts = confusion.select(*by, F.explode(sides).alias("p")).select(*by, "p.*")
    return parts.groupBy(*by, "digit").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1; null where their denominator is zero."""
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    return out.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def class_stats_from(confusion: DataFrame) -> DataFrame:
    """Per-class tp, fp, fn, precision, recall and F1 from confusion counts."""
    return with_rates(class_counts(confusion))


def class_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_stats_from(evaluate_nearest_mean(spark, tables_dir))


def accuracy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    confusion = evaluate_nearest_mean(spark, tables_dir)
    totals = confusion.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))), F.lit(0)).alias("correct")
    )
    macro = class_stats_from(confusion).agg(
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"), F.avg("f1").alias("macro_f1")
    )
    t, m = totals.first(), macro.first()
    rows, correct = t["rows"], t["correct"]
    return spark.createDataFrame(
        [(rows, correct, (correct / rows) if rows else None, m["macro_precision"], m["macro_recall"], m["macro_f1"])],
        "rows long, correct long, accuracy double, macro_precision double, macro_recall double, macro_f1 double",
    )
