"""A stored image table after a refresh, against one built anew."""

import os

import pytest
from conftest import rows_of_spark

from pixelrail.plans import refresh as R


def by_place(rows):
    return {(r.category, r.page, r.pos): (r.url, bytes(r.image)) for r in rows.collect()}


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_differences_of_made_up_tables(spark):
    def table(*rows):
        return spark.createDataFrame(list(rows), "category string, page int, pos int, url string")

    old = table(("a", 1, 1, "u"), ("a", 1, 2, "v"), ("b", 1, 1, "w"))
    new = table(("a", 1, 1, "u"), ("a", 1, 2, "x"), ("a", 2, 1, "u"))
    assert rows_of_spark(R.differences(old, new)) == [("a", 1, 2, "x", "replaced"), ("a", 2, 1, "u", "added"), ("b", 1, 1, "w", "removed")]
    assert R.differences(table(), table()).isEmpty() and R.differences(old, old).isEmpty()
