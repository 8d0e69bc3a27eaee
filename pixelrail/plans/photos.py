"""Jobs over scraped photo folders (``photo_sets``), where one photo is often stored many
times: a split that keeps copies together, and a clean training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelrail.functions.text import normalize_term
from pixelrail.functions.vectors import split_of
from pixelrail.operators.copies import photo_groups
from pixelrail.operators.wanted import maybe_wanted
from pixelrail.plans.terms import label_dictionary
from pixelrail.session import materialize, work_path
from pixelrail.sources.tables import read_named, write_table


def photo_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "photo_sets")


def leak_free_split(spark: SparkSession, tables_dir: str, seed: int = 0, test_percent: int = 25) -> DataFrame:
    """``photo_id, group_id, group_size, split``: copies of a photo, also stored anew in
    another format or folder, are one group, and a seeded hash of the group decides its
    side. A model is then never tested on a picture that it has learned."""
    groups = photo_groups(photo_sets(spark, tables_dir))
    return groups.withColumn("split", split_of(F.col("group_id"), seed, test_percent))


QUARANTINE_REASONS = ("unusable_image", "no_votes", "disputed_label")


def judge_photos(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Groups of copies with the label that more than half of their votes name, and the
    photos set aside, with the reason. A photo votes for its category if that is a known
    label."""
    photos = photo_sets(spark, tables_dir)
    labels = label_dictionary(spark, tables_dir).select("label")
    votes = photos.select("photo_id", normalize_term(F.col("category")).alias("label")).join(labels, "label")
    groups = materialize(photo_groups(photos).join(votes, "photo_id", "left"))
    named = groups.groupBy("group_id", "label").agg(F.count(F.lit(1)).alias("photos"))
    vote = F.when(F.col("label").isNotNull(), F.col("photos"))
    judged = named.groupBy("group_id").agg(
        F.sum("photos").alias("photos"),
        F.coalesce(F.sum(vote), F.lit(0)).alias("all_votes"),
        F.coalesce(F.max(vote), F.lit(0)).alias("votes"),
        F.max_by("label", vote).alias("label"),
    )
    judged = judged.withColumn("clear", F.col("votes") * 2 > F.col("all_votes"))
    reason = F.when(F.col("group_id").isNull(), QUARANTINE_REASONS[0]).when(F.col("all_votes") == 0, QUARANTINE_REASONS[1]).otherwise(QUARANTINE_REASONS[2])
    grouped = groups.select("photo_id", "group_id").join(judged, "group_id")
    aside = photos.select("photo_id").join(grouped, "photo_id", "left").where(~F.coalesce("clear", F.lit(False)))
    clean = judged.where("clear").select(F.col("group_id").alias("photo_id"), "label", "photos", "votes", (F.col("all_votes") - F.col("votes")).alias("against"))
    return clean, aside.select("photo_id", "group_id", reason.alias("reason"))


def clean_photo_set(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Each photo once, with the label that most of its copies agree on: ``photo_id, label,
    photos, votes, against, image``.

    Written under ``out_path`` (by default in the shared work folder) as the table ``clean``;
    the table ``quarantine`` beside it tells which photos were left out, and why."""
    base = out_path or work_path(spark, "clean_photo_set")
    clean, aside = judge_photos(spark, tables_dir)
    images = photo_sets(spark, tables_dir).select(F.col("photo_id").cast("long").alias("photo_id"), "image")
    write_table(clean.join(maybe_wanted(images, clean, "photo_id"), "photo_id"), f"{base}/clean")
    write_table(aside, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/clean")
