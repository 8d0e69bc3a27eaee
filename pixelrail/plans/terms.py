"""Jobs over the phrase and label files: terms, the label dictionary and
search addresses. Each job reads the ``phrase_lines`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelrail.functions.text import DEFAULT_SEARCH_HOST, search_url
from pixelrail.operators import terms as T
from pixelrail.sources.tables import file_lines, read_named

PHRASES = "phrases.txt"
LABELS = "labels.txt"


def _term_sql(expr: str) -> str:
    """The term rule written for DuckDB (independent check of the Spark rule)."""
    head = rf"regexp_extract({expr}, '^[^,\[\]()]*', 0)"
    spaced = rf"regexp_replace({head}, '[ \t\n\x0B\f\r]+', ' ', 'g')"
    kept = rf"regexp_replace({spaced}, '[^A-Za-z0-9\- \\^_`]', '', 'g')"
    return f"lower(trim({kept}, ' '))"


TERM_OF_VALUE_SQL = _term_sql("value")

NORMALIZED_PHRASE_TERMS_SQL = f"""
SELECT line_id, {TERM_OF_VALUE_SQL} AS term
FROM phrase_lines WHERE file = 'phrases.txt'
"""

DISTINCT_PHRASE_TERMS_SQL = f"""
SELECT DISTINCT {TERM_OF_VALUE_SQL} AS term
FROM phrase_lines WHERE file = 'phrases.txt'
"""

LABEL_DICTIONARY_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY label COLLATE "C") - 1 AS INTEGER) AS label_idx
FROM (SELECT DISTINCT {TERM_OF_VALUE_SQL} AS label FROM phrase_lines WHERE file = 'labels.txt')
"""

SEARCH_URLS_SQL = f"""
SELECT term, page, 'https://www.staticsnap.test/search/?text="' || term || '"&page=' || page AS url
FROM ({DISTINCT_PHRASE_TERMS_SQL}) t, (SELECT CAST(range AS INTEGER) AS page FROM range(1, 4)) p
"""


def phrase_file(spark: SparkSession, tables_dir: str, file: str = PHRASES) -> DataFrame:
    return file_lines(read_named(spark, tables_dir, "phrase_lines"), file)


def normalize_terms(spark: SparkSession, tables_dir: str, file: str = PHRASES) -> DataFrame:
    """Every line of one text file as a search term (``line_id, term``)."""
    return T.normalize_lines(phrase_file(spark, tables_dir, file))


def distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct search terms of the phrase file."""
    return T.distinct_terms(phrase_file(spark, tables_dir, PHRASES))


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(label, label_idx)`` from the label file, ranked by code point from 0."""
    return T.label_index(phrase_file(spark, tables_dir, LABELS))


def search_urls(spark: SparkSession, tables_dir: str, pages: int = 3, host: str = DEFAULT_SEARCH_HOST) -> DataFrame:
    """One search address per distinct term and page 1..``pages``."""
    terms = distinct_terms(spark, tables_dir)
    paged = terms.select("term", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page"))
    return paged.select("term", F.col("page").cast("int"), search_url(F.col("term"), F.col("page"), host).alias("url"))
