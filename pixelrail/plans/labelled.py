"""Jobs over labelled image folders (``image_sets``) and the thumbnail content
store (``image_blobs``): counts, splits, label lookup, decoding and the
classifier / autoencoder example tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pixelrail.functions.text import folder_of, normalize_term
from pixelrail.functions.vectors import split_of
from pixelrail.operators import labels as L
from pixelrail.operators.images import colour_features, colour_sums, content_status, grey_features, image_info, resized_info
from pixelrail.plans.terms import LABEL_DICTIONARY_SQL, TERM_OF_VALUE_SQL, label_dictionary
from pixelrail.session import small_batches
from pixelrail.sources.tables import read_named

CLASSIFIER_SIDE = 22
AUTOENCODER_SIDE = 28

DATASET_ROW_COUNTS_SQL = """
SELECT dataset, count(*) AS rows FROM image_sets GROUP BY dataset
UNION ALL SELECT NULL, count(*) FROM image_sets
"""
UNION_ALL_DATASETS_SQL = "SELECT image_id, dataset, category, image FROM image_sets"
DROP_INCOMPLETE_SQL = (
    "SELECT image_id, dataset, category, image FROM image_sets WHERE category IS NOT NULL AND image IS NOT NULL"
)
_CATEGORY_TERM_SQL = TERM_OF_VALUE_SQL.replace("value", "category")
ATTACH_LABEL_SQL = f"""
SELECT i.image_id, i.label, d.label_idx FROM
  (SELECT image_id, {_CATEGORY_TERM_SQL} AS label FROM image_sets WHERE category IS NOT NULL AND image IS NOT NULL) i
  JOIN ({LABEL_DICTIONARY_SQL}) d ON i.label = d.label
"""
UNKNOWN_LABELS_SQL = f"""
SELECT label, count(*) AS rows FROM
  (SELECT {_CATEGORY_TERM_SQL} AS label FROM image_sets WHERE category IS NOT NULL AND image IS NOT NULL) i
WHERE label NOT IN (SELECT label FROM ({LABEL_DICTIONARY_SQL}))
GROUP BY label
"""
ONE_HOT_SQL = f"""
SELECT image_id, list_transform(range(0, (SELECT count(*) FROM ({LABEL_DICTIONARY_SQL}))),
       lambda i: CASE WHEN i = label_idx THEN 1.0 ELSE 0.0 END::FLOAT) AS labels
FROM ({ATTACH_LABEL_SQL})
"""
SPLIT_ROWS_SQL = """
SELECT image_id, CASE WHEN ('0x' || substr(md5('0:' || CAST(image_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 25
       THEN 'test' ELSE 'train' END AS split
FROM image_sets
"""
SPLIT_COUNTS_SQL = f"SELECT split, count(*) AS rows FROM ({SPLIT_ROWS_SQL}) GROUP BY split"


def image_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "image_sets")


def dataset_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per folder plus a total row (``dataset`` null), also for an empty table."""
    counts = image_sets(spark, tables_dir).groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    return counts.unionByName(total.select(F.lit(None).cast("string").alias("dataset"), "rows"))


def union_datasets(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Rows of the named folders as one table with their ``dataset``.

    ``names`` must be non-empty; when omitted every folder present is taken.
    """
    df = image_sets(spark, tables_dir).select("image_id", "dataset", "category", "image")
    if names is None:
        return df
    if not names:
        raise ValueError("union_datasets needs at least one dataset name")
    return df.where(F.col("dataset").isin(list(dict.fromkeys(names))))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.drop_incomplete(image_sets(spark, tables_dir)).select("image_id", "dataset", "category", "image")


def folder_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.folder_labels(image_sets(spark, tables_dir))


def attach_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = L.with_label(image_sets(spark, tables_dir))
    return L.attach_label(labelled, label_dictionary(spark, tables_dir)).select("image_id", "label", "label_idx")


def unknown_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = L.with_label(image_sets(spark, tables_dir))
    return L.unknown_labels(labelled, label_dictionary(spark, tables_dir))


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    dictionary = label_dictionary(spark, tables_dir)
    n = dictionary.count()
    rows = L.with_label(image_sets(spark, tables_dir)).join(dictionary, "label")
    return L.with_one_hot(rows, n).select("image_id", "labels")


def split_rows(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Seeded MD5 split of image ids, about 25% test; stable under repartitioning."""
    return image_sets(spark, tables_dir).select("image_id", split_of(F.col("image_id"), seed).alias("split"))


def split_counts(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return split_rows(spark, tables_dir, seed).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def decode_images(spark: SparkSession, tables_dir: str, observation: Observation | None = None) -> DataFrame:
    """Size and channels of every decodable image; dropped rows are counted by
    reason (null, empty, undecodable) when an ``observation`` is given."""
    df = image_sets(spark, tables_dir).select("image_id", "image")
    df = df.withColumn("info", image_info(F.col("image"))).withColumn("status", content_status(F.col("image"), F.col("info")))
    if observation is not None:
        df = df.observe(observation, *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("null", "empty", "undecodable")])
    return df.where(F.col("status") == "ok").select("image_id", "info.height", "info.width", "info.channels")


def resize_images(spark: SparkSession, tables_dir: str, side: int = CLASSIFIER_SIDE) -> DataFrame:
    """Size and channels after fitting each decodable image into ``side x side``."""
    df = image_sets(spark, tables_dir).select("image_id", resized_info(F.col("image"), side).alias("info"))
    return df.where(F.col("info.height").isNotNull()).select("image_id", "info.height", "info.width", "info.channels")


def grey_vectors(spark: SparkSession, tables_dir: str, side: int = CLASSIFIER_SIDE) -> DataFrame:
    df = image_sets(spark, tables_dir).select("image_id", grey_features(F.col("image"), side).alias("features"))
    return df.where(F.col("features").isNotNull())


def colour_vectors(spark: SparkSession, tables_dir: str, side: int = CLASSIFIER_SIDE) -> DataFrame:
    df = image_sets(spark, tables_dir).select("image_id", colour_features(F.col("image"), side).alias("features"))
    return df.where(F.col("features").isNotNull())


def labelled_rows(images: DataFrame, dictionary: DataFrame, side: int = CLASSIFIER_SIDE, by_folder: bool = False) -> tuple[DataFrame, int]:
    """Every image row with ``reason`` (first failure or 'accepted'), label index
    and grey features, but without its image.

    A small dictionary is sent to the images, and only those with a known label are
    decoded. With a larger one, images become vectors first, so that the join moves
    these and never the stored images."""
    n, size = dictionary.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("label") + 16), F.lit(0))).first()
    if by_folder:
        base = images.withColumn("label", normalize_term(folder_of(F.col("origin"))))
        missing = F.col("image").isNull()
    else:
        base = images.withColumn("label", normalize_term(F.col("category")))
        missing = F.col("category").isNull() | F.col("image").isNull()
    own = F.when(missing, "null_input").when(F.length("image") == 0, "empty_image")
    base = base.withColumn("own_reason", own)
    # Rejected rows hand a null to the decoder.
    if size <= SENT_LABEL_BYTES:
        base = base.join(F.broadcast(dictionary), "label", "left")
        rows = base.withColumn("features", grey_features(F.when(F.col("own_reason").isNull() & F.col("label_idx").isNotNull(), F.col("image")), side)).drop("image")
    else:
        rows = base.withColumn("features", grey_features(F.when(F.col("own_reason").isNull(), F.col("image")), side)).drop("image").join(dictionary, "label", "left")
    reason = (
        F.when(F.col("own_reason") == "null_input", "null_input")
        .when(F.col("label_idx").isNull(), "unknown_label")
        .otherwise(F.coalesce("own_reason", F.when(F.col("features").isNull(), "undecodable"), F.lit("accepted")))
    )
    return rows.withColumn("reason", reason).drop("own_reason"), n


#: Bytes of a label dictionary that is sent to every task.
SENT_LABEL_BYTES = 32 << 20
REJECT_REASONS = ("null_input", "unknown_label", "empty_image", "undecodable")


def classification_examples(
    spark: SparkSession,
    tables_dir: str,
    by_folder: bool = False,
    side: int = CLASSIFIER_SIDE,
    observation: Observation | None = None,
) -> DataFrame:
    """Accepted rows as ``(image_id, label_idx, features, labels)``: grey vector
    of the fitted image and a one-hot label as wide as the dictionary. Rejected
    rows are counted by reason into ``observation`` when one is given."""
    rows, n = labelled_rows(image_sets(spark, tables_dir), label_dictionary(spark, tables_dir), side, by_folder)
    if observation is not None:
        rows = rows.observe(observation, *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS])
    accepted = rows.where(F.col("reason") == "accepted")
    return L.with_one_hot(accepted, n).select("image_id", "label_idx", "features", "labels")


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = labelled_rows(image_sets(spark, tables_dir), label_dictionary(spark, tables_dir))
    return rows.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = labelled_rows(image_sets(spark, tables_dir), label_dictionary(spark, tables_dir))
    accepted = rows.where(F.col("reason") == "accepted")
    return accepted.groupBy("dataset", "label", "label_idx").agg(F.count(F.lit(1)).alias("rows"))


def autoencoder_rows(images: DataFrame, datasets: Sequence[str] | None = None, side: int = AUTOENCODER_SIDE, scale: str = "sum") -> DataFrame:
    if datasets:
        images = images.where(F.col("dataset").isin(list(datasets)))
    feats = small_batches(images).select("image_id", grey_features(F.col("image"), side, scale).alias("features"))
    return feats.where(F.col("features").isNotNull()).withColumn("labels", F.col("features"))


def autoencoder_examples(spark: SparkSession, tables_dir: str, datasets: Sequence[str] | None = None) -> DataFrame:
    """Grey 28x28 vectors of the chosen folders, each its own target."""
    return autoencoder_rows(image_sets(spark, tables_dir), datasets)


def image_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored thumbnail content by status and decoded size."""
    blobs = read_named(spark, tables_dir, "image_blobs").select("image")
    info = blobs.withColumn("info", image_info(F.col("image")))
    status = content_status(F.col("image"), F.col("info"))
    ok = status == "ok"
    return info.groupBy(
        status.alias("status"),
        F.when(ok, F.col("info.height")).alias("height"),
        F.when(ok, F.col("info.width")).alias("width"),
        F.when(ok, F.col("info.channels")).alias("channels"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population standard deviation of each colour channel (0 to 1) over
    all pixels of a photo folder. Folders without usable photos count 0 and have nulls.

    Whole-number sums per photo are added up, so the result is the same in any order."""
    photos = read_named(spark, tables_dir, "photo_sets").select("dataset", colour_sums(F.col("image")).alias("s"))
    names = ("red", "green", "blue")
    # Sums of squares over a large folder pass 64 bits, so they are added as decimals.
    sums = [F.sum(F.col(f"s.{n}{end}").cast("decimal(20,0)")).cast("double").alias(f"{n}{end}") for n in names for end in ("", "_sq")]
    totals = photos.groupBy("dataset").agg(
        F.count("s.pixels").alias("images"), F.coalesce(F.sum("s.pixels"), F.lit(0)).alias("pixels"), *sums
    )
    mean = {n: F.col(n) / F.nullif(F.col("pixels"), F.lit(0)) for n in names}
    spread = {n: F.sqrt(F.greatest(F.col(f"{n}_sq") / F.nullif(F.col("pixels"), F.lit(0)) - mean[n] * mean[n], F.lit(0.0))) for n in names}
    return totals.select(
        "dataset",
        "images",
        "pixels",
        *[(mean[n] / 255).alias(f"{n}_mean") for n in names],
        *[F.when(F.col("pixels") > 0, spread[n] / 255).alias(f"{n}_std") for n in names],
    )
