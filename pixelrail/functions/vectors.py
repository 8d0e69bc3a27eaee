"""Column expressions over float arrays: one-hot labels, width fitting,
cosine error, digit-pair validity and the seeded hash split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGIT_FEATURES = 784  # 28 x 28 digit image
DIGIT_CLASSES = 10


def one_hot(idx: Column, n: int | Column) -> Column:
    """Float array of width ``n`` with 1.0 at zero-based ``idx``."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    positions = F.sequence(F.lit(0), n_col - 1)
    return F.when(n_col > 0, F.transform(positions, lambda i: F.when(i == idx, 1.0).otherwise(0.0).cast("float"))).otherwise(
        F.array().cast("array<float>")
    )


def fit_width(v: Column, n: int) -> Column:
    """First ``n`` values of ``v`` followed by zeros up to ``n``; null stays null."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), n)
    return F.slice(F.concat(v.cast("array<float>"), zeros), 1, n)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + F.coalesce(x, F.lit(0.0)),
    )


def cosine_error(a: Column, b: Column) -> Column:
    """``1 - cos(a, b)``; a zero vector on either side counts as cos = -1 (error 2.0)."""
    na = dot(a, a)
    nb = dot(b, b)
    cos = dot(a, b) / (F.sqrt(na) * F.sqrt(nb))
    error = F.when((na == 0) | (nb == 0), F.lit(2.0)).otherwise(1.0 - cos)
    return F.least(F.greatest(error, F.lit(0.0)), F.lit(2.0))


def no_nulls(v: Column) -> Column:
    return ~F.exists(v, lambda x: x.isNull())


def is_one_hot(labels: Column, width: int = DIGIT_CLASSES) -> Column:
    return (
        (F.size(labels) == width)
        & no_nulls(labels)
        & (F.size(F.filter(labels, lambda x: x == 1.0)) == 1)
        & (F.size(F.filter(labels, lambda x: x == 0.0)) == width - 1)
    )


def is_valid_pair(features: Column, labels: Column) -> Column:
    """784 non-null features and a one-hot label vector of 10 (never null)."""
    ok = features.isNotNull() & labels.isNotNull() & (F.size(features) == DIGIT_FEATURES) & no_nulls(features)
    return F.coalesce(ok & is_one_hot(labels), F.lit(False))


def pair_reject_reason(features: Column, labels: Column) -> Column:
    """First reason a digit pair is invalid, null when valid."""
    return (
        F.when(features.isNull(), "features_null")
        .when((F.size(features) != DIGIT_FEATURES) | ~no_nulls(features), "features_width")
        .when(labels.isNull() | (F.size(labels) != DIGIT_CLASSES) | ~no_nulls(labels), "labels_width")
        .when(~is_one_hot(labels), "labels_not_one_hot")
    )


def digit_of(labels: Column) -> Column:
    """Zero-based index of the 1 in a one-hot label vector."""
    return (F.array_position(labels, F.lit(1.0).cast("float")) - 1).cast("int")


def md5_bucket(key: Column, seed: int | str = 0, buckets: int = 100) -> Column:
    """First 8 hex digits of MD5(seed + ':' + key) as an integer, modulo ``buckets``.

    Depends on the key and seed only, so it is stable under any repartitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")


def split_of(key: Column, seed: int | str = 0, test_percent: int = 25) -> Column:
    return F.when(md5_bucket(key, seed) < test_percent, "test").otherwise("train")
