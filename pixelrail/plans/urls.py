"""Jobs over the five URL list files (``url_lines``) and the saved-image
folder listing (``saved_files``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pixelrail.functions.text import hash_name, java_hash, thumb_b
from pixelrail.operators import overlap as O
from pixelrail.operators import urls as U
from pixelrail.operators.images import content_status, grey_features, image_info
from pixelrail.operators.wanted import maybe_wanted
from pixelrail.session import materialize, work_path
from pixelrail.sources.tables import path_exists, read_named, write_lines, write_table

log = logging.getLogger(__name__)

# URL line test and thumbnail rewrite, written for DuckDB.
THUMB_LINE_SQL = "(contains(value, 'staticsnap') AND suffix(value, '.jpg') AND contains(value, 'http:'))"
THUMB_URL_SQL = (
    "(substr(value, instr(value, 'http:'), length(value) - instr(value, 'http:') + 1 - 4) || '_s.jpg')"
)

URL_LINE_FILTER_SQL = f"SELECT line_id, value FROM url_lines WHERE {THUMB_LINE_SQL}"
THUMB_B_URLS_SQL = f"SELECT line_id, {THUMB_URL_SQL} AS url FROM url_lines WHERE {THUMB_LINE_SQL}"
FIRST_VALID_URLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY list_name, line_no) - 1 AS INTEGER) AS idx, line_id, value
FROM url_lines WHERE {THUMB_LINE_SQL}
ORDER BY list_name, line_no LIMIT 1000
"""
DISTINCT_URL_LINES_SQL = "SELECT DISTINCT value FROM url_lines"
DISTINCT_URL_COUNT_SQL = "SELECT count(*) AS lines, count(DISTINCT value) AS distinct_values FROM url_lines"
PENDING_URLS_SQL = f"""
SELECT url, count(*) AS lines FROM (SELECT {THUMB_URL_SQL} AS url FROM url_lines WHERE {THUMB_LINE_SQL}) c
WHERE url NOT IN (SELECT source_url FROM saved_files WHERE source_url IS NOT NULL)
GROUP BY url
"""
URL_LIST_QUALITY_SQL = """
SELECT list_name, reason, count(*) AS lines, count(DISTINCT value) AS distinct_values FROM (
  SELECT list_name, value, CASE
    WHEN NOT contains(value, 'staticsnap') THEN 'no_host'
    WHEN NOT suffix(value, '.jpg') THEN 'bad_suffix'
    WHEN NOT contains(value, 'http:') THEN 'no_http'
    WHEN instr(value, 'http:') > 1 THEN 'prefixed'
    WHEN suffix(value, '_s.jpg') THEN 'already_small'
    ELSE 'ok' END AS reason
  FROM url_lines) t
GROUP BY list_name, reason
"""
TOP_URL_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, value COLLATE "C") AS INTEGER) AS rank, value, lines,
       lines / (SELECT count(*) FROM url_lines) AS share
FROM (SELECT value, count(*) AS lines FROM url_lines GROUP BY value)
ORDER BY lines DESC, value COLLATE "C" LIMIT 10
"""
CROSS_LIST_URLS_SQL = """
SELECT value, count(DISTINCT list_name) AS lists, count(*) AS lines
FROM url_lines GROUP BY value HAVING count(DISTINCT list_name) >= 2
"""
STREAM_URL_COUNTS_SQL = """
SELECT value, count(*) AS lines, count(DISTINCT list_name) AS lists FROM url_lines GROUP BY value
"""
STREAM_NEW_URLS_SQL = f"SELECT url FROM ({PENDING_URLS_SQL})"

# The 32-bit string hash over UTF-16 code units, for DuckDB.
URL_HASH_SQL = """
SELECT url,
       CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS hash,
       CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS VARCHAR) || '.jpg' AS name
FROM (
  SELECT url, list_reduce(
      flatten(list_transform(list_filter(string_split(url, ''), lambda ch: ch <> ''), lambda ch:
        CASE WHEN unicode(ch) > 65535
             THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
             ELSE [unicode(ch)] END)),
      lambda acc, c: (acc * 31 + c) % 4294967296, 0::BIGINT) AS h
  FROM image_blobs)
"""

SAVED_PATHS_SQL = "SELECT path FROM saved_files"
SAVED_FILE_AUDIT_SQL = """
SELECT 'no_source' AS kind, path, source_url, 1::BIGINT AS n FROM saved_files WHERE source_url IS NULL
UNION ALL
SELECT 'empty', path, source_url, 1::BIGINT FROM saved_files WHERE size = 0
UNION ALL
SELECT 'repeated', NULL, source_url, count(*) FROM saved_files WHERE source_url IS NOT NULL
GROUP BY source_url HAVING count(*) > 1
"""


def url_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "url_lines")


def url_line_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL list lines naming a thumbnail candidate."""
    return U.url_line_filter(url_lines(spark, tables_dir)).select("line_id", "value")


def thumb_b_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-thumbnail address of every qualifying URL list line."""
    return U.thumb_b_urls(url_lines(spark, tables_dir))


def first_valid_urls(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """First ``n`` qualifying lines in list order."""
    return U.first_valid_urls(url_lines(spark, tables_dir), n)


def merge_url_files(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Distinct lines of all URL lists, written as one text output.

    The distinct count is observed during the write (no second pass) and
    logged. The values themselves are returned: one that holds a line break would
    come back from the text as two.
    """
    out_path = out_path or work_path(spark, "merged_urls")
    seen = Observation("merged")
    merged = materialize(U.merge_distinct(url_lines(spark, tables_dir)).observe(seen, F.count(F.lit(1)).alias("distinct_lines")))
    write_lines(merged, out_path)
    log.info("merged %s distinct URL lines into %s", seen.get["distinct_lines"], out_path)
    return merged


def distinct_url_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.distinct_count(url_lines(spark, tables_dir))


def approx_distinct_url_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.approx_distinct_count(url_lines(spark, tables_dir))


def pending_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thumbnail candidates of the URL lists not yet in the saved folder."""
    return U.pending_urls(url_lines(spark, tables_dir), read_named(spark, tables_dir, "saved_files"))


def url_list_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.url_list_quality(url_lines(spark, tables_dir))


def top_url_lines(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return U.top_values(url_lines(spark, tables_dir), k)


def cross_list_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.cross_list_values(url_lines(spark, tables_dir))


def list_overlap(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """What each two URL lists have in common, from summaries that later lines can be added to.

    ``store`` names the table of summaries; without it, they are made in the work folder."""
    store = store or work_path(spark, "list_summaries")
    O.add_to_summaries(url_lines(spark, tables_dir), store)
    return O.list_overlap(O.list_summaries(spark, store))


def url_name_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved-file name hash of every stored thumbnail URL."""
    blobs = read_named(spark, tables_dir, "image_blobs")
    return blobs.select("url", java_hash(F.col("url")).alias("hash"), hash_name(F.col("url")).alias("name"))


def list_saved_files(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every object path of the saved folder listing, written as text lines."""
    out_path = out_path or work_path(spark, "saved_paths")
    paths = read_named(spark, tables_dir, "saved_files").select("path")
    write_lines(paths, out_path, "path")
    return paths


def saved_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings: objects without source, empty objects, sources saved twice."""
    saved = read_named(spark, tables_dir, "saved_files")
    no_source = saved.where(F.col("source_url").isNull()).select(
        F.lit("no_source").alias("kind"), "path", "source_url", F.lit(1).cast("long").alias("n")
    )
    empty = saved.where(F.col("size") == 0).select(F.lit("empty").alias("kind"), "path", "source_url", F.lit(1).cast("long").alias("n"))
    repeated = (
        saved.where(F.col("source_url").isNotNull())
        .groupBy("source_url")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("repeated").alias("kind"), F.lit(None).cast("string").alias("path"), "source_url", "n")
    )
    return no_source.unionByName(empty).unionByName(repeated)


def _save_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct URL line values with their number of ``lines``, whether they are ``saved``
    already, and for the others the stored ``image`` and its ``status``."""
    lines = url_lines(spark, tables_dir).groupBy(F.col("value").alias("url")).agg(F.count(F.lit(1)).alias("lines"))
    done = read_named(spark, tables_dir, "saved_files").where(F.col("source_url").isNotNull())
    done = done.select(F.col("source_url").alias("url"), F.lit(True).alias("saved")).distinct()
    flagged = materialize(lines.join(done, "url", "left").withColumn("saved", F.coalesce("saved", F.lit(False))))
    blobs = maybe_wanted(read_named(spark, tables_dir, "image_blobs").select("url", "image"), flagged.where(~F.col("saved")), "url")
    found = flagged.join(blobs, "url", "left").withColumn("image", F.when(~F.col("saved"), F.col("image")))
    return found.withColumn("_info", image_info(F.col("image"))).withColumn("status", content_status(F.col("image"), F.col("_info")))


STORE_SCHEMA = "url string, name string, image binary"


def save_new_images(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Append stored images of URL lines not yet saved to the saved-image store.

    URLs already in the saved listing or already in ``store_path`` (from an
    earlier, possibly stopped, run) are skipped, so a rerun saves nothing
    twice. Keys are URLs, never the hash names. Returns the store's content.
    """
    store_path = store_path or work_path(spark, "saved_images")
    new = _save_candidates(spark, tables_dir).where(F.col("status") == "ok").select("url", hash_name(F.col("url")).alias("name"), "image")
    if path_exists(spark, store_path):
        # A run stopped before its first commit leaves a folder without files.
        new = new.join(spark.read.schema(STORE_SCHEMA).parquet(store_path).select("url"), "url", "left_anti")
    seen = Observation("saved")
    new = new.observe(seen, F.count(F.lit(1)).alias("saved"))
    write_table(new, store_path, mode="append")
    lines = url_lines(spark, tables_dir).count()
    log.info("%s lines seen, %s new images saved to %s", lines, seen.get.get("saved", 0), store_path)
    return spark.read.schema(STORE_SCHEMA).parquet(store_path)


def progress_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of a save run from an empty store, as exact aggregates (a
    retried task cannot count twice, unlike an accumulator)."""
    counts = _save_candidates(spark, tables_dir).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.count(F.lit(1)).alias("distinct_urls"),
        F.count_if("saved").alias("already_saved"),
        F.count_if(F.col("status") == "ok").alias("saved"),
    )
    return counts.withColumn("no_content", F.col("distinct_urls") - F.col("already_saved") - F.col("saved"))


URL_EXAMPLE_SIDE = 40


def url_list_examples(spark: SparkSession, tables_dir: str, n: int = 1000, side: int = URL_EXAMPLE_SIDE) -> DataFrame:
    """The first ``n`` qualifying URL lines, in (list_name, line_no) order, whose
    stored thumbnail decodes, as self-labelled grey vectors ``(idx, url,
    features, labels)``: fitted into ``side x side``, ``(r+g+b)/255`` per pixel,
    column-major, zero-padded.

    Only lines whose URL has non-empty stored bytes are candidates (a semi
    join that moves no image bytes). The first ``m`` of them in list order are
    a bounded top-m, and only their URLs are decoded, each once; while fewer
    than ``n`` of those lines decode and more candidates exist, ``m`` grows
    fourfold. So the job decodes about ``n`` images, not the whole store.
    """
    lines = U.url_line_filter(url_lines(spark, tables_dir)).select("list_name", "line_no", thumb_b(F.col("value")).alias("url"))
    blobs = read_named(spark, tables_dir, "image_blobs").select("url", "image")
    stored = blobs.where(F.col("image").isNotNull() & (F.length("image") > 0))
    candidates = lines.join(stored.select("url"), "url", "left_semi")
    m = n
    while True:
        head = materialize(U.first_valid(candidates, m))
        wanted = head.select("url").distinct()
        decoded = stored.join(wanted, "url", "left_semi").select("url", grey_features(F.col("image"), side).alias("features"))
        decoded = materialize(decoded.where(F.col("features").isNotNull()))
        usable = head.join(decoded, "url")
        if usable.count() >= n or head.count() < m:
            break
        m *= 4
    first = usable.orderBy("idx").limit(n)
    w = Window.orderBy("idx")
    return first.select(
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        "url",
        "features",
        F.col("features").alias("labels"),
    )


def weighted_url_images(spark: SparkSession, tables_dir: str, side: int = URL_EXAMPLE_SIDE) -> DataFrame:
    """``(image_id, url, lines, features)``: every address that URL lines lead to and whose
    stored image decodes, once, with the number of its lines. Features are those of
    ``url_list_examples``; ``image_id`` is a hash of the address."""
    lines = U.url_line_filter(url_lines(spark, tables_dir)).groupBy(thumb_b(F.col("value")).alias("url")).agg(F.count(F.lit(1)).alias("lines"))
    lines = materialize(lines)
    blobs = read_named(spark, tables_dir, "image_blobs").where(F.length("image") > 0).select("url", "image")
    features = maybe_wanted(blobs, lines, "url").join(lines, "url").select(F.xxhash64("url").alias("image_id"), "url", "lines", grey_features(F.col("image"), side).alias("features"))
    return features.where(F.col("features").isNotNull())
