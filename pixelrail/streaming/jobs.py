"""Structured Streaming versions of the incremental jobs.

Each job reads its table folder as a file stream, keeps its state in a
checkpoint (so a stopped query resumes where it left off), and writes to a
sink that is exactly-once: the parquet file sink for append outputs, and for
aggregates a change log written by ``foreachBatch`` into one folder per batch
id (a replayed batch overwrites its own folder, never duplicates it). The
returned DataFrame is the final result read back from the sink.

The registered jobs run with ``availableNow`` and wait for completion; pass
``checkpoint``/``sink`` paths to resume an earlier run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelrail.functions.text import thumb_b
from pixelrail.functions.text import is_thumb_line
from pixelrail.operators import pages as G
from pixelrail.operators.labels import with_one_hot
from pixelrail.plans.labelled import REJECT_REASONS, labelled_rows
from pixelrail.plans.runs import BEST_START, valid_score
from pixelrail.plans.terms import label_dictionary
from pixelrail.session import work_path
from pixelrail.sources.tables import is_dir, path_exists, table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` as a file stream, with the schema of its files."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for files of that name.
    folder, file_name = os.path.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def _paths(spark: SparkSession, name: str, checkpoint: str | None, sink: str | None) -> tuple[str, str]:
    base = work_path(spark, f"stream_{name}") if checkpoint is None or sink is None else None
    return checkpoint or f"{base}/checkpoint", sink or f"{base}/sink"


def _append(df: DataFrame, checkpoint: str, sink: str, name: str) -> None:
    q = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _changelog(df: DataFrame, checkpoint: str, sink: str, name: str, mode: str = "update") -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_rows(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """Final state of a change log: for every key, its row of the latest batch."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(sink)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("s"))
    return latest.select(*keys, "s.*")


def _read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    if not path_exists(spark, f"{sink}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink)


def stream_page_urls(spark: SparkSession, tables_dir: str, checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """Tile URLs of every distinct fetch, extracted as fetch rows stream in."""
    checkpoint, sink = _paths(spark, "page_urls", checkpoint, sink)
    # Parsed where it is read: only URLs, no html, go to the task that drops copies.
    urls = G.explode_urls(G.page_urls(read_stream(spark, tables_dir, "result_pages"))).select("fetch_id", "term", "page", F.col("pos").cast("int"), "url")
    _append(urls, checkpoint, sink, "page_urls")
    return _read_sink(spark, sink, "fetch_id long, term string, page int, pos int, url string")


def stream_fetch_dedupe(spark: SparkSession, tables_dir: str, checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """One row per fetch id however often it is delivered; state keeps only the
    fetch ids seen, and no first delivery is ever dropped."""
    checkpoint, sink = _paths(spark, "fetch_dedupe", checkpoint, sink)
    rows = read_stream(spark, tables_dir, "result_pages").dropDuplicates(["fetch_id"])
    _append(rows.select("fetch_id", "term", "page", "html", "fetched_at"), checkpoint, sink, "fetch_dedupe")
    return _read_sink(spark, sink, "fetch_id long, term string, page int, html string, fetched_at timestamp")


def _drop_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch without repeated rows, so that few copies of a frequent value are shuffled."""
    for batch in batches:
        yield batch.drop_duplicates()


def stream_new_urls(spark: SparkSession, tables_dir: str, checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """Thumbnail URLs of new list lines not yet saved, each emitted once."""
    checkpoint, sink = _paths(spark, "new_urls", checkpoint, sink)
    lines = read_stream(spark, tables_dir, "url_lines")
    urls = lines.where(is_thumb_line(F.col("value"))).select(thumb_b(F.col("value")).alias("url"))
    urls = urls.mapInPandas(_drop_repeats, "url string")
    saved = spark.read.parquet(table_path(tables_dir, "saved_files"))
    done = saved.where(F.col("source_url").isNotNull()).select(F.col("source_url").alias("url"), F.lit(True).alias("_saved")).distinct()
    pending = urls.join(done, "url", "left").where(F.col("_saved").isNull()).select("url")
    _append(pending.dropDuplicates(["url"]), checkpoint, sink, "new_urls")
    return _read_sink(spark, sink, "url string")


def stream_image_examples(spark: SparkSession, tables_dir: str, checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """Classifier examples of labelled images as they arrive, with the static
    label dictionary joined to every batch; rejected rows are counted by
    reason per batch into ``<sink>/rejects``."""
    checkpoint, sink = _paths(spark, "image_examples", checkpoint, sink)
    dictionary = label_dictionary(spark, tables_dir)
    n = dictionary.count()
    rows, _ = labelled_rows(read_stream(spark, tables_dir, "image_sets"), dictionary)
    # A row delivered twice is turned into one example only; vectors are moved for that, not images.
    rows = rows.select("image_id", "label_idx", "features", "reason").dropDuplicates(["image_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted = with_one_hot(batch.where(F.col("reason") == "accepted"), n)
        accepted.select("image_id", "label_idx", "features", "labels").write.mode("overwrite").parquet(
            f"{sink}/examples/batch_id={batch_id}"
        )
        counts = batch.where(F.col("reason").isin(list(REJECT_REASONS))).groupBy("reason").count()
        counts.write.mode("overwrite").parquet(f"{sink}/rejects/batch_id={batch_id}")
        batch.unpersist()

    q = (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("image_examples")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    schema = "image_id long, label_idx int, features array<float>, labels array<float>"
    if not path_exists(spark, f"{sink}/examples"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{sink}/examples").select("image_id", "label_idx", "features", "labels")


def stream_best_so_far(spark: SparkSession, tables_dir: str, checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """Best score per run from its epoch log stream. max, min, epoch set and
    latest arrival are all insensitive to repeated rows and arrival order, so
    late and repeated rows need no special handling."""
    checkpoint, sink = _paths(spark, "best_so_far", checkpoint, sink)
    log = read_stream(spark, tables_dir, "train_log")
    v = valid_score(F.col("value"))
    state = log.groupBy("run_id", "metric").agg(
        F.max(v).alias("hi"), F.min(v).alias("lo"), F.collect_set("epoch").alias("epochs"), F.max("logged_at").alias("last_logged")
    )
    _changelog(state, checkpoint, sink, "best_so_far")
    final = latest_rows(
        spark, sink, ["run_id", "metric"], "run_id string, metric string, hi double, lo double, epochs array<int>, last_logged timestamp"
    )
    best = (
        F.when(F.col("metric") == "accuracy", F.greatest(F.lit(BEST_START["accuracy"]), F.col("hi")))
        .when(F.col("metric") == "cosine_error", F.least(F.lit(BEST_START["cosine_error"]), F.col("lo")))
    )
    return final.select("run_id", "metric", best.alias("best"), F.size("epochs").cast("long").alias("epochs"), "last_logged")


def stream_url_counts(spark: SparkSession, tables_dir: str, checkpoint: str | None = None, sink: str | None = None) -> DataFrame:
    """Lines and lists per URL value as lines stream in; the streaming
    aggregate combines a hot value inside each task before the shuffle."""
    checkpoint, sink = _paths(spark, "url_counts", checkpoint, sink)
    lines = read_stream(spark, tables_dir, "url_lines")
    state = lines.groupBy("value").agg(F.count(F.lit(1)).alias("lines"), F.collect_set("list_name").alias("list_names"))
    _changelog(state, checkpoint, sink, "url_counts")
    final = latest_rows(spark, sink, ["value"], "value string, lines long, list_names array<string>")
    return final.select("value", "lines", F.size("list_names").cast("long").alias("lists"))
