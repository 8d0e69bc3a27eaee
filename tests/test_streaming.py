"""Streaming jobs: fed in parts with repeated deliveries, stopped and resumed
from their checkpoint, the final result equals the batch job over the whole
table."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import duck, rows_of_spark, rows_of_sql, sf_dir
from pixelrail.plans import labelled, urls
from pixelrail.streaming import jobs as S

STATIC = ["saved_files", "phrase_lines", "image_blobs"]


def make_folder(tmp_path, name, parts):
    """A tables folder where ``name`` is a directory of part files; the other
    tables are copied whole."""
    src = sf_dir()
    root = tmp_path / "tables"
    root.mkdir(exist_ok=True)
    for t in STATIC:
        if not (root / f"{t}.parquet").exists():
            shutil.copy(os.path.join(src, f"{t}.parquet"), root / f"{t}.parquet")
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    n = table.num_rows
    step = max(1, n // parts)
    chunks = [table.slice(i, step) for i in range(0, n, step)]
    # Re-deliver the first chunk at the end, as a repeated delivery.
    chunks.append(table.slice(0, min(step, n)))
    (root / f"{name}.parquet").mkdir()
    return str(root), chunks


def write_part(folder, name, i, chunk):
    pq.write_table(chunk, os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet"))


def feed_in_two_runs(fn, tmp_path, name, parts=3):
    folder, chunks = make_folder(tmp_path, name, parts)
    ckpt, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")
    half = len(chunks) // 2
    for i, c in enumerate(chunks[:half]):
        write_part(folder, name, i, c)
    fn(folder_spark[0], folder, ckpt, sink)
    for i, c in enumerate(chunks[half:], start=half):
        write_part(folder, name, i, c)
    return fn(folder_spark[0], folder, ckpt, sink)


folder_spark = []


@pytest.fixture(autouse=True)
def _spark(spark):
    folder_spark[:] = [spark]


def test_stream_fetch_dedupe(tmp_path):
    out = feed_in_two_runs(S.stream_fetch_dedupe, tmp_path, "result_pages")
    got = rows_of_spark(out.select("fetch_id"))
    assert len(got) == len(set(got))
    want = rows_of_sql(duck(sf_dir()), "SELECT DISTINCT fetch_id FROM result_pages")
    assert got == want


def test_stream_new_urls(tmp_path):
    out = feed_in_two_runs(S.stream_new_urls, tmp_path, "url_lines")
    assert rows_of_spark(out) == rows_of_sql(duck(sf_dir()), urls.STREAM_NEW_URLS_SQL)


def test_stream_url_counts(tmp_path):
    folder, chunks = make_folder(tmp_path, "url_lines", 3)
    chunks = chunks[:-1]  # counts must see each line once
    ckpt, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")
    write_part(folder, "url_lines", 0, chunks[0])
    S.stream_url_counts(folder_spark[0], folder, ckpt, sink)
    for i, c in enumerate(chunks[1:], start=1):
        write_part(folder, "url_lines", i, c)
    out = S.stream_url_counts(folder_spark[0], folder, ckpt, sink)
    assert rows_of_spark(out) == rows_of_sql(duck(sf_dir()), urls.STREAM_URL_COUNTS_SQL)


def test_stream_best_so_far(tmp_path):
    out = feed_in_two_runs(S.stream_best_so_far, tmp_path, "train_log")
    sql = """
    SELECT run_id, metric,
      CASE metric WHEN 'accuracy' THEN greatest(0.0, coalesce(max(CASE WHEN NOT isnan(value) THEN value END), 0.0))
                  WHEN 'cosine_error' THEN least(2.0, coalesce(min(CASE WHEN NOT isnan(value) THEN value END), 2.0)) END AS best,
      count(DISTINCT epoch) AS epochs, max(logged_at) AS last_logged
    FROM train_log GROUP BY run_id, metric
    """
    assert rows_of_spark(out) == rows_of_sql(duck(sf_dir()), sql)


def test_stream_image_examples(tmp_path):
    out = feed_in_two_runs(S.stream_image_examples, tmp_path, "image_sets")
    got = rows_of_spark(out)
    assert len({r[0] for r in got}) == len(got)
    want = rows_of_spark(labelled.classification_examples(folder_spark[0], sf_dir()))
    assert got == want
