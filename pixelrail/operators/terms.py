"""Search terms and the label dictionary, built from raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelrail.functions.text import normalize_term
from pixelrail.operators.common import dense_index


def normalize_lines(lines: DataFrame, value: str = "value", key: str = "line_id") -> DataFrame:
    """``(key, term)``: every line turned into a term by the term rule."""
    return lines.select(F.col(key), normalize_term(F.col(value)).alias("term"))


def distinct_terms(lines: DataFrame, value: str = "value", drop_empty: bool = False) -> DataFrame:
    """Distinct normalised terms; ``''`` is kept unless ``drop_empty``."""
    terms = lines.select(normalize_term(F.col(value)).alias("term")).distinct()
    return terms.where(F.col("term") != "") if drop_empty else terms


def label_index(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(label, label_idx)``: distinct normalised labels ranked by code point from 0."""
    labels = distinct_terms(lines, value).select(F.col("term").alias("label"))
    return dense_index(labels, "label", out="label_idx").select("label", F.col("label_idx").cast("int"))
