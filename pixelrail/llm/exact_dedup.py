"""Exact duplicates by sorting the texts themselves.

Sampled splitters range-partition the normalised texts, an external sort puts
equal ones side by side, and each row is compared in full with its neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelrail.llm.rows import ROW, as_table, with_row_key, without_rows
from pixelrail.session import materialize

#: Characters of a text that a splitter carries; the text's hash follows them,
#: so texts with a long common head still spread over the partitions.
SPLITTER_CHARS = 24


def normalised(text: Column) -> Column:
    """A text with each run of white space made one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one sorted partition -> one row each, with its run of equal texts.

    Only the keys of the current run are held, never its texts."""
    part = TaskContext.get().partitionId()
    keys: list[tuple] = []  # (row key, doc id) of the current run
    text: str | None = None
    number = 0

    def close(edge: bool) -> pa.RecordBatch:
        n = len(keys)
        return pa.RecordBatch.from_pydict(
            {
                ROW: pa.array([k for k, _ in keys], pa.int64()),
                "doc_id": pa.array([d for _, d in keys], pa.int64()),
                "keep_id": pa.array([keys[0][1]] * n, pa.int64()),
                "group_size": pa.array([n] * n, pa.int64()),
                "kept": pa.array([i == 0 for i in range(n)], pa.bool_()),
                "text_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest()] * n, pa.string()),
                "run": pa.array([(part << 33) + number if edge else None] * n, pa.int64()),
            }
        )

    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        rows, docs, texts = (batch.column(i).to_pylist() for i in range(3))
        for key in zip(rows, docs, texts, strict=True):
            if keys and key[2] == text:
                keys.append(key[:2])
                continue
            if keys:
                waiting.append(close(edge=number == 0))
                held += len(keys)
                number += 1
                if held >= 5_000:
                    yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    waiting, held = [], 0
            keys, text = [key[:2]], key[2]
    if keys:
        waiting.append(close(edge=True))
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def mark_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``_row, doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after white-space runs become one space; a
    null text counts as empty. Of equal texts the row with the smallest id stays
    (null ids last; of rows that repeat an id, one). An empty table gives no rows.

    A group of any size is dealt over many partitions, because the splitters end
    with the document id. A run that touches the border of its partition may go
    on next door; those runs, two per partition at most, are joined by the digest
    of their text."""
    rows = with_row_key(as_table(docs)).select(ROW, F.col(id_col).cast("long").alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    order = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text"), F.col("text"), F.col("doc_id").asc_nulls_last(), F.col(ROW)]
    runs = materialize(
        rows.repartitionByRange(*order[:2], *order[3:])
        .sortWithinPartitions(*order)
        .mapInArrow(_runs, f"{ROW} long, doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, run long")
    )
    borders = runs.where("run is not null").groupBy("run", "text_sha256").agg(F.max("group_size").alias("n"), F.min("keep_id").alias("first"))
    whole = borders.groupBy("text_sha256").agg(F.sum("n").alias("all_n"), F.min("run").alias("first_run"), F.min_by("first", "run").alias("all_keep"))
    # Two border runs per partition at most: small at any size of the input.
    at_border = F.col("run").isNotNull()
    return runs.join(F.broadcast(whole.withColumn("run_known", F.lit(True))), "text_sha256", "left").select(
        ROW,
        "doc_id",
        F.when(at_border, F.col("all_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(at_border, F.col("all_n")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & (~at_border | (F.col("run") == F.col("first_run")))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    docs = as_table(docs)
    return without_rows(docs, mark_copies(docs, text_col, id_col).where("not kept"))
