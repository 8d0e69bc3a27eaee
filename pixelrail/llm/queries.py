"""The corpus operators applied to whole tables.

Each function takes the session and the folder with the tables, and returns small
columns derived from the operator's own output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelrail.llm import exact_dedup, jaccard_join, nearest, packing, pii, quality, ranked_search, sentencepiece_fst, sharding, suffix_dedup, toxicity, vector_dedup, whitening
from pixelrail.session import table_path

#: Every this many-th vector is a query of the similarity search.
QUERY_STEP = 50
SHARDS = 24
#: Score from which a text counts as good, or as toxic.
DECISION = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold for each document id; null ids hash as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return suffix_dedup.repeated_passages(_table(spark, tables_dir, "documents"))


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every document, and the text that they decode to."""
    return sentencepiece_fst.decode_ids(sentencepiece_fst.encode_texts(_table(spark, tables_dir, "documents")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of its equal texts that stays."""
    return exact_dedup.mark_copies(_table(spark, tables_dir, "documents")).drop("_row")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), k=5)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents")).drop("_row", "kept")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), size=2048)


def _decided(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _decided(quality.score_quality(_table(spark, tables_dir, "documents"), labels), held_out)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _decided(toxicity.score_toxicity(_table(spark, tables_dir, "documents"), labels), held_out)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.pii_spans(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, its slot there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    dealt = sharding.assign_shards(rows, "doc_id", [1.0] * SHARDS, grown=[1.0] * (SHARDS + 1))
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 leading components, in units of their spread.

    Embeddings are read in steps of 1/64, so that sums over all of them are exact."""
    c = F.col("embedding").cast("array<double>")
    finite = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    grid = F.transform(c, lambda v: F.floor(64 * v) + 1_000_000)
    vectors = _table(spark, tables_dir, "embeddings").where(finite).select("vec_id", grid.alias("vector"))
    # Beyond 64 bits the exact sum has no place in a long column.
    return whitening.whiten(vectors, k=16).withColumn("deviation", F.col("deviation").try_cast("long"))


def near_copies_of_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the group that they form."""
    return vector_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.95)


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)
