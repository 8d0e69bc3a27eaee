"""A toxicity classifier: boosted trees over dense text features, with calibrated scores.

The features are rates: insulting words, insults near a second person, capitals,
punctuation and obfuscated spellings. Insults come from a short English list and
from the labelled examples, which also teach those of other languages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelrail.llm.rows import small_batches
from pixelrail.session import materialize

#: Common English insults, known before any example is seen.
INSULTS = (
    "clown", "coward", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "hate", "idiot", "imbecile", "jerk",
    "liar", "loser", "moron", "pathetic", "pig", "rat", "scum", "shut up", "stupid", "trash", "ugly", "useless", "vermin", "worthless",
)
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos usted ustedes tú ti tus".split())
#: Words on either side of an insult in which a second person counts.
NEAR_WORDS = 6
MARKS = ".,;:!?\"'()[]{}<>#*&%$|~^_=+-/\\"
_LEET = str.maketrans("01345@$!", "oieasasi")
_OBFUSCATED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+")
FEATURES = ("insult_rate", "insults", "addressed_rate", "capitals", "marks", "exclamations", "obfuscated_rate", "disguised_insults", "log_words")

#: Labelled rows learned from at most. The list of learned insults, and so what is
#: broadcast, is bounded by the words of these rows.
MAX_EXAMPLES = 40_000
#: A word is learned if chance would put it into toxic texts alone less often than this, over all words.
CHANCE = 0.01
TREES, DEPTH = 20, 3


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def features(text: str | None, insults: frozenset[str]) -> list[float]:
    """The features of a whole text, in the order of FEATURES; zeros for null and blank texts."""
    words = words_of(text)
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    known = {w: s for w in set(words) if (s := w.strip(MARKS)) in insults}
    odd = {w for w in set(_OBFUSCATED.findall(text.lower()))}
    disguised = sum(w.translate(_LEET).replace("*", "") in insults for w in odd)
    hits = [i for i, w in enumerate(words) if w in known] if known else []
    addressed = sum(any(w.strip(MARKS) in SECOND_PERSON for w in words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    raw = text.encode()
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(raw) - len(raw.translate(None, MARKS.encode()))
    return [
        len(hits) / n,
        math.log1p(len(hits)),
        addressed / n,
        capitals / len(raw),
        marks / len(raw),
        text.count("!") / n,
        len(odd) / n,
        float(disguised),
        math.log1p(n),
    ]


def _toxic_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a text once, with a hash of its first neighbours: copies of a text share
    those, so a word counts as often as texts were written with it, not copied."""
    import zlib

    for batch in batches:
        found = set()
        for text in batch.column(0).to_pylist():
            words = words_of(text)
            own: dict[str, int] = {}
            for a, w, b in zip(["", *words], words, [*words[1:], ""], strict=False):
                if w not in own and len(w) > 2:
                    own[w] = zlib.crc32(f"{a} {b}".encode())
            found.update((w.strip(MARKS), c) for w, c in own.items())
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([c for _, c in found], pa.int64())], names=["word", "context"])


def learn_insults(examples: DataFrame) -> frozenset[str]:
    """Words that mark the toxic texts of ``examples`` (``text, label``).

    A word is taken if it was written in several toxic texts and in at most a
    twentieth as many others, and if chance would hardly do that to any word."""
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return frozenset()
    seen = examples.where("label = 1").select("text").mapInArrow(_toxic_contexts, "word string, context long").distinct().groupBy("word").count()
    rare = math.log(toxic / (toxic + clean))
    least = max(3, math.ceil(math.log(CHANCE / 100_000) / min(rare, -0.1)))
    often = {r["word"]: r["count"] for r in seen.where(F.col("count") >= least).collect()}

    def clean_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys(often, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for w in {w.strip(MARKS) for w in set(words_of(text))}.intersection(counts):
                    counts[w] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    elsewhere = examples.where("label = 0").select("text").mapInArrow(clean_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    others = {r["word"]: r["n"] for r in elsewhere}
    return frozenset(w for w, n in often.items() if w and others.get(w, 0) * toxic <= 0.05 * n * clean)


def toxicity_features(docs: DataFrame, insults: frozenset[str], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``features`` of each document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(t.as_py(), insults) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], names=["doc_id", "features"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(measure, "doc_id long, features array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``docs``.

    Learns from ``labels`` (``doc_id, label``; 1 is toxic), of which a fixed choice by
    hash is taken when there are more than ``max_examples``. Trees learn from four
    fifths of the examples, and the isotonic calibration from the rest. Without
    examples of both classes, a document's score says whether it holds a known insult."""
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    share = min(1.0, max_examples / max(1, labels.count()))
    hashed = F.pmod(F.xxhash64("doc_id", F.lit("examples")), F.lit(1 << 20))
    labels = labels.where(hashed < int(share * (1 << 20)))
    texts = small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # About max_examples small rows, whatever the size of the input.
    examples = texts.join(F.broadcast(labels), "doc_id").select("text", "label")
    insults = learn_insults(examples) | frozenset(INSULTS)
    rows = materialize(toxicity_features(docs, insults, text_col, id_col))
    known = rows.join(F.broadcast(labels), "doc_id").select("doc_id", array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")).cache()
    try:
        if known.select("label").distinct().count() < 2:
            return rows.select("doc_id", F.when(F.col("features")[1] > 0, 0.9).otherwise(0.05).alias("score"))
        fold = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5))
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, minInstancesPerNode=3, cacheNodeIds=False).fit(known.where(fold > 0))
        raw = vector_to_array("probability")[1]
        held = trees.transform(known.where(fold == 0)).select(F.round(raw, 3).alias("raw"), "label").groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
        calibration = IsotonicRegression(featuresCol="raw", weightCol="weight", predictionCol="calibrated").fit(held) if held.take(1) else None
    finally:
        known.unpersist()
    scored = trees.transform(rows.select("doc_id", array_to_vector("features").alias("features"))).select("doc_id", raw.alias("raw"))
    if calibration is None:
        return scored.withColumnRenamed("raw", "score")
    # A little of the trees' own score keeps the order within a level of the calibration.
    return calibration.transform(scored).select("doc_id", (0.98 * F.col("calibrated") + 0.02 * F.col("raw")).alias("score"))
