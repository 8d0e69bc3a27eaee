"""Training and scoring jobs: the four presets trained by parameter averaging
on the labelled-image and digit-pair tables, their per-epoch score tables,
round losses, one averaging round on its own, and batch prediction."""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelrail.functions.text import normalize_term
from pixelrail.functions.vectors import split_of
from pixelrail.plans.digits import DIGIT_CLASSES, class_counts, digit_pairs, valid_pairs, with_rates
from pixelrail.plans.labelled import (
    AUTOENCODER_SIDE,
    REJECT_REASONS,
    autoencoder_rows,
    classification_examples,
    image_sets,
    labelled_rows,
)
from pixelrail.plans.terms import label_dictionary
from pixelrail.plans.urls import URL_EXAMPLE_SIDE, weighted_url_images
from pixelrail.operators.labels import with_one_hot
from pixelrail.operators.neighbours import nearest_points
from pixelrail.session import materialize
from pixelrail.sources.tables import read_named
from pixelrail.training import averaging as A
from pixelrail.training import presets as P

log = logging.getLogger(__name__)


def _label_count(spark: SparkSession, tables_dir: str) -> int:
    return label_dictionary(spark, tables_dir).count()


def image_classifier_run(spark: SparkSession, tables_dir: str, by_folder: bool = False, **options) -> A.Run:
    """Classifier examples (label from the category, or from the folder name),
    split 25/75 by a seeded hash of ``image_id`` before any batching, then
    trained with the image-classifier preset. Rejected rows, unknown labels
    among them, are counted during the first pass and logged."""
    schedule = P.SCHEDULES[P.IMAGE_CLASSIFIER]
    n_labels = _label_count(spark, tables_dir)
    rejected = Observation("rejected_images")
    examples = classification_examples(spark, tables_dir, by_folder=by_folder, observation=rejected)
    examples = examples.withColumn("split", split_of(F.col("image_id"), schedule.seed))
    run = A.train(spark, examples, "image_id", A.Spec(P.IMAGE_CLASSIFIER, (n_labels,)), schedule, "accuracy", **options)
    log.info("rejected image rows by reason: %s", {r: rejected.get.get(r) for r in REJECT_REASONS})
    return run


def train_image_classifier(spark: SparkSession, tables_dir: str, epochs: int | None = None) -> DataFrame:
    """``(epoch, accuracy, best)`` of the image classifier, label = category."""
    return image_classifier_run(spark, tables_dir, epochs=epochs).scores(spark)


def train_image_classifier_by_folder(spark: SparkSession, tables_dir: str, epochs: int | None = None) -> DataFrame:
    """``(epoch, accuracy, best)`` of the image classifier, label = folder name."""
    return image_classifier_run(spark, tables_dir, by_folder=True, epochs=epochs).scores(spark)


def largest_dataset(spark: SparkSession, tables_dir: str) -> str:
    """The folder with the most rows (ties: smallest name)."""
    counts = image_sets(spark, tables_dir).groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), "dataset").first()
    if top is None:
        raise ValueError("no labelled images")
    return top["dataset"]


def autoencoder_run(spark: SparkSession, tables_dir: str, dataset: str | None = None, **options) -> A.Run:
    """Grey 28x28 vectors (mean of r, g, b over 255) of one folder, each its
    own target, split 25/75 by a seeded hash of ``image_id``, trained with the
    autoencoder preset."""
    schedule = P.SCHEDULES[P.AUTOENCODER]
    dataset = dataset or largest_dataset(spark, tables_dir)
    rows = autoencoder_rows(image_sets(spark, tables_dir), [dataset], side=AUTOENCODER_SIDE, scale="mean")
    rows = rows.withColumn("split", split_of(F.col("image_id"), schedule.seed))
    return A.train(spark, rows, "image_id", A.Spec(P.AUTOENCODER), schedule, "cosine_error", **options)


def train_autoencoder(spark: SparkSession, tables_dir: str, dataset: str | None = None, epochs: int | None = None) -> DataFrame:
    """``(epoch, error, best)``: mean held-out cosine error of the reconstruction."""
    return autoencoder_run(spark, tables_dir, dataset, epochs=epochs).scores(spark)


def digit_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pairs only (784 features, one-hot labels), with their stored split."""
    return valid_pairs(digit_pairs(spark, tables_dir)).select("pair_id", "features", "labels", "split")


def digit_run(spark: SparkSession, tables_dir: str, preset: str = P.DIGIT_CLASSIFIER, **options) -> A.Run:
    return A.train(spark, digit_examples(spark, tables_dir), "pair_id", A.Spec(preset), P.SCHEDULES[preset], "accuracy", **options)


def train_digit_classifier(spark: SparkSession, tables_dir: str, epochs: int | None = None) -> DataFrame:
    """``(epoch, accuracy, best)`` of the convolutional digit classifier."""
    return digit_run(spark, tables_dir, epochs=epochs).scores(spark)


def train_digit_classifier_vae(spark: SparkSession, tables_dir: str, epochs: int | None = None) -> DataFrame:
    """``(epoch, accuracy, best)`` of the digit classifier with a pre-trained
    autoencoder layer."""
    return digit_run(spark, tables_dir, P.DIGIT_CLASSIFIER_VAE, epochs=epochs).scores(spark)


def training_history(spark: SparkSession, tables_dir: str, epochs: int | None = None) -> DataFrame:
    """``(epoch, round, workers, examples, loss)``: the mean training loss of
    every averaging round of a digit-classifier run."""
    run = digit_run(spark, tables_dir, epochs=epochs)
    return spark.read.parquet(run.history_path)


def average_params(spark: SparkSession, tables_dir: str, n_workers: int | None = None) -> DataFrame:
    """One epoch of the digit classifier from its initial weights: in every round
    each worker fits its share, then parameters and optimiser state are averaged
    chunk by chunk and start the next round. Rows, for every round: ``(round,
    chunk, part, offset, workers, examples, loss, values)`` where ``part`` says
    whether the chunk holds parameters or optimiser state."""
    spec = A.Spec(P.DIGIT_CLASSIFIER)
    schedule = P.SCHEDULES[P.DIGIT_CLASSIFIER]
    n_workers = n_workers or spark.sparkContext.defaultParallelism
    path = A.work_path(spark, "average_params_examples")
    table, _, n_rounds = A.prepare(digit_examples(spark, tables_dir), "pair_id", schedule, n_workers, path)
    net = spec.build()
    vec = np.concatenate([net.init(), np.zeros(net.size, dtype=np.float32)])
    train = table.where(F.col("split") == "train")
    rounds = []
    for number in range(n_rounds):
        bc = spark.sparkContext.broadcast(vec.tobytes())
        fitted = A.averaged_round(train.where(F.col("round") == number), spec, schedule, bc, n_workers, 1, number, number * schedule.averaging)
        fitted = materialize(fitted)
        averaged = fitted.collect()
        vec = A.joined_vector(averaged, len(vec))[0] if averaged else vec
        rounds.append(fitted.withColumn("round", F.lit(number)))
    plan = reduce(DataFrame.unionByName, rounds)
    chunk = A.chunk_size(n_workers, 2 * net.size)
    offset = F.col("chunk").cast("long") * chunk
    return plan.select(
        "round",
        "chunk",
        F.when(offset < net.size, "params").otherwise("state").alias("part"),
        offset.alias("offset"),
        "workers",
        "examples",
        "loss",
        _floats(F.col("values")).alias("values"),
    )


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _floats(values: pd.Series) -> pd.Series:
    return values.map(lambda b: np.frombuffer(b, dtype=np.float32))


def predict_digits(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """``(pair_id, actual, predicted, probs)`` for every valid test pair, with
    the model at ``model_path`` or one trained now by the digit preset."""
    spec = A.Spec(P.DIGIT_CLASSIFIER)
    flat = A.load_vector(spark, model_path) if model_path else digit_run(spark, tables_dir).vector
    test = digit_examples(spark, tables_dir).where(F.col("split") == "test")
    return A.predict_classes(test, "pair_id", spec, flat)


def predict_reconstruction(spark: SparkSession, tables_dir: str, dataset: str | None = None, epochs: int | None = None) -> DataFrame:
    """``(image_id, reconstruction, error)`` for the held-out images of an
    autoencoder run on one folder, reconstructed at the mean latent value."""
    run = autoencoder_run(spark, tables_dir, dataset, epochs=epochs)
    test = spark.read.parquet(run.examples_path).where(F.col("split") == "test")
    return A.reconstruct_rows(test, "image_id", run.spec, run.vector)


def latent_codes(spark: SparkSession, tables_dir: str, dataset: str | None = None, epochs: int | None = None) -> DataFrame:
    """``(image_id, code)``: the latent mean of each held-out image of an
    autoencoder run on one folder, for searching encoded images."""
    run = autoencoder_run(spark, tables_dir, dataset, epochs=epochs)
    test = spark.read.parquet(run.examples_path).where(F.col("split") == "test")
    return A.latent_rows(test, "image_id", run.spec, run.vector)


def report_classes(spark: SparkSession, run: A.Run, n_classes: int) -> DataFrame:
    """``(epoch, digit, support, tp, fp, fn, precision, recall, f1, accuracy)`` on
    the test rows of a classifier run that kept its epochs, one row per epoch and
    class number, also for classes without rows."""
    test = spark.read.parquet(run.examples_path).where(F.col("split") == "test")
    counts = class_counts(A.epoch_confusion(test, run.spec, run.epoch_vectors), "epoch")
    epochs = spark.range(1, len(run.epoch_vectors) + 1).select(F.col("id").cast("int").alias("epoch"))
    every = epochs.select("epoch", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("digit"))
    filled = every.join(counts, ["epoch", "digit"], "left").fillna(0, ["tp", "fp", "fn"])
    rated = with_rates(filled.withColumn("support", F.col("tp") + F.col("fn")))
    epoch = Window.partitionBy("epoch")
    accuracy = F.try_divide(F.sum("tp").over(epoch), F.sum("support").over(epoch)).cast("double")
    return rated.select("epoch", "digit", "support", "tp", "fp", "fn", "precision", "recall", "f1", accuracy.alias("accuracy"))


def class_report(spark: SparkSession, tables_dir: str, epochs: int | None = None) -> DataFrame:
    """Per-digit figures of the trained digit classifier after each epoch."""
    return report_classes(spark, digit_run(spark, tables_dir, epochs=epochs, keep_epochs=True), DIGIT_CLASSES)


def image_class_report(spark: SparkSession, tables_dir: str, epochs: int | None = None) -> DataFrame:
    """The figures of ``class_report`` for the image classifier: ``label`` stands beside its
    number in the dictionary."""
    dictionary = label_dictionary(spark, tables_dir)
    report = report_classes(spark, image_classifier_run(spark, tables_dir, epochs=epochs, keep_epochs=True), dictionary.count())
    return report.withColumnRenamed("digit", "label_idx").join(dictionary, "label_idx")


def resumed_training(spark: SparkSession, tables_dir: str, epochs: int | None = None, stop_in: int | None = None, log_path: str | None = None) -> DataFrame:
    """``(epoch, run, accuracy, best)`` of a digit classifier whose training is stopped in
    the middle and goes on in a second run, which knows only the states that the first one
    stored under ``log_path``. ``run`` tells which of them finished the epoch."""
    epochs = epochs or P.SCHEDULES[P.DIGIT_CLASSIFIER].epochs
    stop_in = stop_in or epochs // 2 + 1
    log_path = log_path or A.work_path(spark, "resumed_training")
    digit_run(spark, tables_dir, epochs=epochs, stop_in=stop_in, log_path=log_path)
    scores = digit_run(spark, tables_dir, epochs=epochs, log_path=log_path).scores(spark)
    return scores.select("epoch", F.when(F.col("epoch") < stop_in, 1).otherwise(2).alias("run"), "accuracy", "best")


def photo_examples(spark: SparkSession, tables_dir: str, parts: DataFrame | None = None) -> tuple[DataFrame, A.Spec]:
    """``(photo_id, label, label_idx, features, labels, split)`` of every usable photo, and
    the network that learns them. With ``parts`` ``(photo_id, part)``, only photos that have
    a part, with a column that names it.

    Photos without category, with an unknown label or without a complete image take no part."""
    photos = read_named(spark, tables_dir, "photo_sets")
    columns = ["photo_id", "label", "label_idx", "features", "labels"]
    if parts is not None:  # joined to the stored images, which are smaller than their features
        photos, columns = photos.join(parts, "photo_id"), [*columns, "part"]
    rows, n_labels = labelled_rows(photos, label_dictionary(spark, tables_dir))
    examples = with_one_hot(rows.where(F.col("reason") == "accepted"), n_labels)
    return examples.select(*columns, split_of(F.col("photo_id"), 0).alias("split")), A.Spec(P.IMAGE_CLASSIFIER, (n_labels,))


def predict_images(spark: SparkSession, tables_dir: str, epochs: int | None = None) -> DataFrame:
    """``(photo_id, dataset, category, actual, predicted, probs)`` for every usable
    held-out photo, by an image classifier trained on the other photos.

    ``probs`` follows the order of the label dictionary."""
    examples, spec = photo_examples(spark, tables_dir)
    run = A.train(spark, examples, "photo_id", spec, P.SCHEDULES[P.IMAGE_CLASSIFIER], "accuracy", epochs=epochs)
    test = spark.read.parquet(run.examples_path).where(F.col("split") == "test")
    scored = A.predict_classes(test, "photo_id", spec, run.vector)
    names = label_dictionary(spark, tables_dir).select(F.col("label_idx").alias("predicted"), F.col("label").alias("predicted_label"))
    photos = read_named(spark, tables_dir, "photo_sets")
    stored = photos.select("photo_id", "dataset", "category", normalize_term(F.col("category")).alias("actual"))
    named = scored.drop("actual").join(names, "predicted").join(stored, "photo_id")
    return named.select("photo_id", "dataset", "category", "actual", F.col("predicted_label").alias("predicted"), "probs")


def url_autoencoder_run(spark: SparkSession, tables_dir: str, epochs: int) -> A.Run:
    """An autoencoder trained on the images behind the URL lists. Every line is an example,
    but each address is decoded and stored once, with the number of its lines as weight."""
    # Scaling a vector leaves its cosine alone; the network expects values from 0 to 1.
    scaled = F.transform("features", lambda v: (v / 3).cast("float"))
    target = F.array().cast("array<float>")  # the features themselves, which needn't be stored twice
    rows = weighted_url_images(spark, tables_dir).select(
        "image_id", scaled.alias("features"), target.alias("labels"), F.col("lines").alias("weight"), F.lit("train").alias("split")
    )
    spec = A.Spec(P.AUTOENCODER, (URL_EXAMPLE_SIDE**2,))
    return A.train(spark, rows, "image_id", spec, P.SCHEDULES[P.AUTOENCODER], "cosine_error", epochs=epochs)


def weighted_error(spark: SparkSession, run: A.Run) -> DataFrame:
    """``(examples, total, mean)`` of the cosine errors over all examples of a run, where a
    row counts by its weight and is reconstructed once."""
    stored = spark.read.parquet(run.examples_path)
    errors = A.reconstruct_rows(stored, "image_id", run.spec, run.vector).join(stored.select("image_id", "weight"), "image_id")
    examples = F.coalesce(F.sum("weight"), F.lit(0.0)).cast("long")
    total = F.coalesce(F.sum(F.col("error") * F.col("weight")), F.lit(0.0))
    return errors.agg(examples.alias("examples"), total.alias("total")).withColumn("mean", F.try_divide("total", "examples"))


def url_reconstruction_error(spark: SparkSession, tables_dir: str, epochs: int = 20) -> DataFrame:
    """``(examples, total, mean)``: how well an autoencoder reconstructs the images behind all
    URL lines, a very frequent address counting once for each of its lines."""
    return weighted_error(spark, url_autoencoder_run(spark, tables_dir, epochs))


def similar_photos(spark: SparkSession, tables_dir: str, k: int = 5, epochs: int | None = None) -> DataFrame:
    """``(photo_id, rank, neighbour_id, distance)``: the ``k`` photos whose latent means
    under an autoencoder, trained on all folders together, are nearest to each photo's.

    Photos with equal features share one code, which is searched for once; of many such
    photos each names others at distance 0."""
    photos = read_named(spark, tables_dir, "photo_sets").select(F.col("photo_id").alias("image_id"), "dataset", "image")
    schedule = P.SCHEDULES[P.AUTOENCODER]
    rows = autoencoder_rows(photos, side=AUTOENCODER_SIDE, scale="mean").withColumn("split", split_of(F.col("image_id"), schedule.seed))
    run = A.train(spark, rows, "image_id", A.Spec(P.AUTOENCODER), schedule, "cosine_error", epochs=epochs)
    stored = spark.read.parquet(run.examples_path)
    look = F.concat_ws("-", F.xxhash64("features"), F.xxhash64(F.lit(1), "features"))
    owners = materialize(stored.select("image_id", look.alias("look")))
    # Of photos that look the same, k+1 are enough to name k others.
    same = Window.partitionBy("look").orderBy("image_id")
    named = owners.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    named = materialize(named.groupBy("look").agg(F.min("image_id").alias("node"), F.sort_array(F.collect_list("image_id")).alias("photos")))
    codes = A.latent_rows(stored.join(named.select(F.col("node").alias("image_id")), "image_id", "left_semi"), "image_id", run.spec, run.vector)
    near = nearest_points(codes.withColumnRenamed("image_id", "node"), k)
    near = near.unionByName(named.select("node", F.col("node").alias("neighbour"), F.lit(0.0).alias("distance")))
    others = named.select(F.col("node").alias("neighbour"), F.explode("photos").alias("neighbour_id"))
    listed = near.join(others, "neighbour").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias("near"))
    listed = listed.join(named.select("node", "look"), "node").select("look", F.slice("near", 1, k + 1).alias("near"))
    own = owners.join(listed, "look").select("image_id", F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("image_id")), 1, k).alias("near"))
    ranked = own.select(F.col("image_id").alias("photo_id"), F.posexplode("near").alias("place", "other"))
    return ranked.select("photo_id", (F.col("place") + 1).alias("rank"), "other.neighbour_id", "other.distance")
