"""A text-quality classifier: regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed document statistics. Its
covariance is shrunk towards the pooled one and towards a multiple of the identity,
and a document's score comes from the difference of the two log densities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from pixelrail.llm.rows import small_batches
from pixelrail.session import materialize

STATISTICS = (
    "log_words", "word_length", "vocabulary", "repeated_words", "capitals", "digits", "sentence_marks",
    "other_marks", "lines_per_word", "repeated_lines", "top_word", "marked_words",
)
#: Shares of the pooled covariance and of the identity in each class covariance.
POOLED_SHARE, IDENTITY_SHARE = 0.1, 0.01
#: ASCII marks that end or join parts of a sentence; the others count as symbols.
SENTENCE_MARKS = ".,;:'\"()-?"


def statistics(text: str | None) -> list[float]:
    """The statistics of a whole text, each brought near a normal shape by a root or log.

    Null, empty and blank texts have the value of an empty document."""
    import numpy as np

    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = raw.sum()
    marks = raw[33:48].sum() + raw[58:65].sum() + raw[91:97].sum() + raw[123:127].sum()
    plain = sum(raw[ord(c)] for c in SENTENCE_MARKS)
    lines = text.split("\n")
    counts: dict[str, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    ends = sum(not w[-1].isalnum() for w in counts) / len(counts)
    return [
        math.log1p(n),
        math.log(len(text) / n),
        math.log1p(len(counts)) / math.log1p(n),
        math.sqrt(sum(map(eq, words, words[1:])) / n),
        math.sqrt(raw[65:91].sum() / size),
        math.sqrt(raw[48:58].sum() / size),
        math.sqrt(plain / size),
        math.sqrt((marks - plain) / size),
        math.sqrt((len(lines) - 1) / n),
        math.sqrt(1 - len(set(lines)) / len(lines)),
        math.sqrt(max(counts.values()) / n) * (n > 20),
        math.sqrt(ends),
    ]


def document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``stats``, the statistics in the order of STATISTICS, in place of the text."""
    at = docs.columns.index(text_col)
    kept = docs.drop(text_col).schema
    names = kept.names

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array([statistics(t.as_py()) for t in batch.column(at)], pa.list_(pa.float64()))
            rest = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*rest, stats], names=[*names, "stats"])

    return small_batches(docs).mapInArrow(measure, StructType([*kept, StructField("stats", ArrayType(DoubleType()))]))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class means, the inverted Cholesky factors of their covariances, and log weights."""

    means: tuple
    whitening: tuple
    constants: tuple[float, float]

    def score(self, x):
        """Probability of class 1 for each row of ``x``."""
        import numpy as np

        dens = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whitening, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(dens[0] - dens[1], -50, 50)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sums and sums of products of each class in one task."""
    import numpy as np

    sums: dict[int, object] = {}
    for batch in batches:
        y = batch.column(1).to_numpy(zero_copy_only=False)
        x = np.array(batch.column(0).to_pylist(), float).reshape(len(y), len(STATISTICS))
        x = np.hstack([np.ones((len(y), 1)), x])
        for c in np.unique(y).tolist():
            sums[c] = sums.get(c, 0) + x[y == c].T @ x[y == c]
    for c, m in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(m.size, c, np.int32)), pa.array(np.arange(m.size, dtype=np.int32)), pa.array(m.ravel())], names=["class", "cell", "value"])


def fit(examples: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on ``stats`` and ``label`` (0 or 1) of all ``examples``; None if a class is missing.

    Tasks send sums, so what reaches the driver is one small matrix per class."""
    import numpy as np

    width = len(STATISTICS) + 1
    cells = examples.select("stats", F.col("label").cast("int").alias("label")).where("label in (0, 1)").mapInArrow(_moments, "class int, cell int, value double").groupBy("class", "cell").agg(F.sum("value").alias("value")).collect()
    moments = np.zeros((2, width * width))
    for row in cells:
        moments[row["class"], row["cell"]] = row["value"]
    moments = moments.reshape(2, width, width)
    counts = moments[:, 0, 0]
    if not counts.all():
        return None
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = [m[1:, 1:] / n - np.outer(mu, mu) for m, n, mu in zip(moments, counts, means, strict=True)]
    pooled = sum(c * n for c, n in zip(covariances, counts, strict=True)) / counts.sum()
    whitening, constants = [], []
    for own, n in zip(covariances, counts, strict=True):
        mixed = (1 - POOLED_SHARE) * own + POOLED_SHARE * pooled
        mixed = (1 - IDENTITY_SHARE) * mixed + IDENTITY_SHARE * max(np.trace(mixed) / len(mixed), 1e-6) * np.eye(len(mixed))
        factor = np.linalg.cholesky(mixed)
        whitening.append(np.linalg.inv(factor))
        constants.append(float(np.log(n / counts.sum()) - np.log(np.diag(factor)).sum()))
    return QuadraticDiscriminant(tuple(means), tuple(whitening), tuple(constants))


def _scored(stats: DataFrame, model: QuadraticDiscriminant | None) -> DataFrame:
    """``stats`` with a ``score`` in place of the statistics."""
    at = stats.columns.index("stats")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            x = np.array(batch.column(at).to_pylist(), float).reshape(batch.num_rows, len(STATISTICS))
            scores = pa.array(model.score(x) if model else np.full(len(x), 0.5))
            yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != at), scores], names=[*(n for n in batch.schema.names if n != "stats"), "score"])

    return stats.mapInArrow(score, StructType([*stats.drop("stats").schema, StructField("score", DoubleType())]))


def score_rows(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a ``score`` (0 to 1, higher is better) in place of the text.

    ``labels`` (``doc_id, label``) are the examples to learn from; those without a
    document or a label of 0 or 1 don't count. If a class has no example, every score
    is 0.5. Statistics are measured once, and both fit and scores use them. Columns of
    ``docs`` that are named ``stats`` or ``score`` are left out."""
    stats = materialize(document_statistics(docs.drop("stats", "score"), text_col))
    examples = stats.select(F.col(id_col).alias("doc_id"), "stats").join(labels.select("doc_id", "label"), "doc_id")
    return _scored(stats, fit(examples))


def score_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; other columns are left out."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return score_rows(rows, labels)
