"""Readers and writers.

Everything reads through ``spark.read`` so that column pruning and filter
push-down reach the file scan. Writers never swallow errors; the default write
mode fails when the output already exists.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One table from one path, with the file's own schema."""
    return spark.read.format(fmt).load(path)


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding ``<name>.parquet`` tables."""
    return read_table(spark, table_path(tables_dir, name))


def file_lines(phrase_lines: DataFrame, file: str) -> DataFrame:
    """Lines of one logical text file of a line table (``file`` column)."""
    return phrase_lines.where(F.col("file") == file)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", n_files: int = 0, fmt: str = "parquet") -> None:
    """Write a table; ``n_files > 0`` fixes the number of output files."""
    out = df.repartition(n_files) if n_files > 0 else df
    out.write.mode(mode).format(fmt).save(path)


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """One text line per row of ``column``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
