"""A stored labelled image table that is kept up to date without being rebuilt.

The table is a folder of two tables that only ever grow: ``rows`` holds images by category,
page and position, and ``pages`` says which change last wrote a result page. A change stores
the altered pages anew, and no other row is touched. Its rows count only once ``pages`` names
the change, so a run that stops before that alters nothing, and the next one does its work.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelrail.operators import pages as G
from pixelrail.operators.wanted import maybe_wanted
from pixelrail.plans.pages import image_table, listed_urls
from pixelrail.session import materialize, work_path
from pixelrail.sources.tables import read_named, write_table

PAGE = ["category", "page"]
PLACE = [*PAGE, "pos"]
FIRST = ""  # the change that all rows of a new table belong to


def store_images(rows: DataFrame, path: str) -> None:
    """Start a stored table at ``path``, which must not exist, with the rows of ``image_table``."""
    spark = rows.sparkSession
    write_table(spark.createDataFrame([], "category string, page int, number long, change string"), f"{path}/pages")
    write_table(rows.withColumn("change", F.lit(FIRST)), f"{path}/rows")


def stored_images(spark: SparkSession, path: str) -> DataFrame:
    """``(category, page, pos, url, image)`` as the table stands now."""
    newest = spark.read.parquet(f"{path}/pages").groupBy(*PAGE).agg(F.max_by("change", "number").alias("newest"))
    rows = spark.read.parquet(f"{path}/rows").join(newest, PAGE, "left")
    return rows.where(F.col("change") == F.coalesce("newest", F.lit(FIRST))).select(*PLACE, "url", "image")


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(category, page, pos, url, change)`` for every place whose URL differs: 'added',
    'removed' (with the old URL) or 'replaced'."""
    both = old.select(*PLACE, F.col("url").alias("old_url")).join(new.select(*PLACE, F.col("url").alias("new_url")), PLACE, "full")
    change = (
        F.when(F.col("old_url").isNull(), "added")
        .when(F.col("new_url").isNull(), "removed")
        .when(F.col("old_url") != F.col("new_url"), "replaced")
    )
    return both.select(*PLACE, F.coalesce("new_url", "old_url").alias("url"), change.alias("change")).where(F.col("change").isNotNull())


def refresh_images(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Bring the table stored at ``path`` up to date with all fetched pages and thumbnails,
    and return the ``differences``. Only one run may do so at a time.

    Thumbnails that the table holds are known to be usable; only others are decoded. Without
    differences nothing is written, so a repeated refresh leaves the table as it is."""
    blobs = read_named(spark, tables_dir, "image_blobs")
    stored = stored_images(spark, path)
    listed = listed_urls(spark, tables_dir)
    known = stored.select("url").distinct()
    fresh = G.usable_content(listed.select("url").distinct().join(known, "url", "left_anti"), blobs)
    current = materialize(listed.join(known.unionByName(fresh.where(F.col("status") == "ok").select("url")), "url"))
    found = materialize(differences(stored, current))
    pages = found.select(*PAGE).distinct()
    if not pages.isEmpty():
        change = uuid.uuid4().hex
        rows = current.join(pages, PAGE, "left_semi")
        rows = rows.join(maybe_wanted(blobs.select("url", "image"), rows, "url"), "url")
        write_table(rows.select(*PLACE, "url", "image", F.lit(change).alias("change")), f"{path}/rows", mode="append")
        last = spark.read.parquet(f"{path}/pages").agg(F.max("number")).first()[0]
        named = pages.select(*PAGE, F.lit((last or 0) + 1).cast("long").alias("number"), F.lit(change).alias("change"))
        write_table(named, f"{path}/pages", mode="append")
    return found


def refresh_image_table(
    spark: SparkSession, tables_dir: str, since: datetime = datetime(2026, 4, 1, tzinfo=timezone.utc), path: str | None = None
) -> DataFrame:
    """Store the image table as it stood before ``since``, bring it up to date with what was
    fetched from then on, and return every row that was added, removed or replaced."""
    path = path or work_path(spark, "refreshed_images")
    store_images(image_table(spark, tables_dir, before=since), path)
    return refresh_images(spark, tables_dir, path)
