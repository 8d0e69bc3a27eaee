"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``, with ``docs`` the stored result of the
stage before, and returns what goes on. All but the last return the columns of
``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelrail.llm import exact_dedup, jaccard_join, packing, pii, quality
from pixelrail.llm.queries import DECISION
from pixelrail.llm.rows import ROW, as_table, with_row_key, without_rows
from pixelrail.session import table_path, work_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from all labels."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    docs = as_table(docs)
    keyed = with_row_key(docs).select(ROW, "doc_id", "text")
    scores = quality.score_rows(keyed, labels)
    return without_rows(docs, scores.where(F.col("score") < DECISION))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data masked and lengths, where given, brought up to date."""
    masked = pii.mask_pii(docs)
    lengths = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return masked.withColumns(lengths)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, size=2048)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it.

    The stored results lie under the shared folder of ``spark.checkpoint.dir``, whose
    owner clears them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    base = work_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
