"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelrail.session import small_batches, work_path

ROW = "_row"


def as_table(docs: DataFrame) -> DataFrame:
    """``docs`` where it reads Parquet files, perhaps only some of their rows and columns.

    Anything else, such as a join or rows from memory, is written to the shared folder
    once and read back, so that its rows have a place in a file as well."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    if plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet":
        return docs
    path = work_path(docs.sparkSession, "tables")
    docs.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def row_key(docs: DataFrame) -> Column:
    """A long that names each row of ``docs``, which comes from ``as_table``.

    It is made of the row's file and its place there, and so is the same in every
    evaluation, however the files are split over tasks. A hash stands for the file's path:
    in a table of a million files with ten thousand rows each, the chance that any two
    rows get the same key is under one in a thousand."""
    place = docs.metadataColumn("_metadata")
    return F.xxhash64(place["file_path"]).bitwiseXOR(place["row_index"])


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs``, which comes from ``as_table``, plus a unique long ``_row``.

    Document ids may be null or repeated, so decisions about single rows are
    joined back by this key."""
    return small_batches(docs).withColumn(ROW, row_key(docs))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row key is not in ``dropped``, in the columns of ``docs``."""
    keyed = small_batches(docs).select(row_key(docs).alias(ROW), F.struct("*").alias("doc"))
    return keyed.join(dropped.select(ROW), ROW, "left_anti").select("doc.*")


def text_bytes(column: pa.Array) -> tuple:
    """One buffer with the bytes of all texts of a string column, and the
    offsets of the texts in it (length n + 1). Nulls take no bytes."""
    import numpy as np

    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return data, offsets - (offsets[0] if len(offsets) else 0)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``max_bytes`` at most.

    A single longer text still comes whole, in a batch of its own."""
    import numpy as np

    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
