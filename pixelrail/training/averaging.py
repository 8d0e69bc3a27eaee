"""Data-parallel training by parameter averaging, and scoring in the workers.

One run:

1. ``prepare`` writes the examples once to the shared work folder, partitioned
   by split (test/train): a lost executor re-reads files instead of re-decoding
   images. Each gets an averaging round and a worker from seeded hashes of its
   key, so the assignment is stable under repartitioning and recomputation.
   Larger tables have more workers, not more averages: these cost the same
   however little was learned between them.
2. A barrier stage runs many epochs: each worker keeps its rows, runs the
   mini-batches of a round through the numpy step and averages parameters and
   optimiser state with the others (``pixelrail.training.workers``). If a
   worker's rows are too many to keep, a stage runs one epoch and streams them.
3. Each epoch's parameters are scored on the test rows where they lie. Every
   round leaves a state file, from which a stopped run goes on. Epoch scores,
   round losses and the final parameters are written as small tables.

``averaged_round`` does one round as plain grouping, with the average cut into
chunks; it shows what every worker contributed.

Presets with an autoencoder layer inside a classifier first pass once over the
train rows to fit that layer alone (epoch 0 of the history); the supervised
epochs then start with fresh optimiser state.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelrail.session import small_batches, work_path
from pixelrail.training.network import SUPERVISED, Network
from pixelrail.training.presets import Schedule, network
from pixelrail.training.together import fit_together, wide_layer
from pixelrail.training.workers import Folder, State, Task, last_state, run_share, store_state

log = logging.getLogger(__name__)

F32 = np.float32
GROUP_BYTES = 64 << 20  # bytes one averaging group may hold (all workers' copies of one chunk)
MIN_CHUNK = 4096
MAX_CHUNK = 1 << 22

FIT_SCHEMA = "chunk INT, values BINARY, loss DOUBLE, examples LONG, batches INT"
AVG_SCHEMA = "chunk INT, values BINARY, loss DOUBLE, examples LONG, workers INT, batches INT"
#: Epochs of one stage, if a worker's rows take no more than HELD_BYTES. Every stage shuffles
#: the rows anew; one that is repeated goes on from the last finished round.
EPOCHS_AT_ONCE, HELD_BYTES = 128, 256 << 20
#: Averages of an epoch, unless the number of workers is given.
MAX_ROUNDS = 25


@dataclass(frozen=True)
class Spec:
    """What a worker needs to rebuild the network: preset name and arguments."""

    preset: str
    args: tuple = ()

    def build(self) -> Network:
        return network(self.preset, *self.args)


def chunk_size(n_workers: int, n_values: int) -> int:
    """Values per averaging chunk: all workers' copies of a chunk fit in
    ``GROUP_BYTES``, and there are at least as many chunks as workers, so the
    average runs in as many tasks as the fit."""
    w = max(n_workers, 1)
    bound = min(GROUP_BYTES // (4 * w), math.ceil(n_values / w))
    return int(min(MAX_CHUNK, max(MIN_CHUNK, bound)))


def _stack(values: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(values), width), dtype=F32)
    for i, v in enumerate(values):
        a = np.asarray(v, dtype=F32)
        n = min(len(a), width)
        out[i, :n] = a[:n]
    return out


def cosine_errors(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise ``1 - cos``; a zero or non-finite vector on either side counts 2.0."""
    a = a.astype(np.float64)
    b = b.astype(np.float64)
    na = np.sqrt((a * a).sum(axis=1))
    nb = np.sqrt((b * b).sum(axis=1))
    dot = (a * b).sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        err = 1.0 - dot / (na * nb)
    err = np.where((na == 0) | (nb == 0) | ~np.isfinite(err), 2.0, err)
    return np.clip(err, 0.0, 2.0)


def worker_count(spark: SparkSession, n_train: int, schedule: Schedule) -> int:
    """As many workers for each core as keep an epoch to MAX_ROUNDS averages. All cores have
    the same number, since they wait for each other at every average."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_train / (schedule.batch * schedule.averaging * MAX_ROUNDS * cores)))


def prepare(
    examples: DataFrame,
    key: str,
    schedule: Schedule,
    n_workers: int | None,
    path: str,
) -> tuple[DataFrame, int, int]:
    """Write ``(key, features, labels, weight, split)`` partitioned by split; return the
    table read back, with ``round`` and ``worker``, the train row count and the number of
    rounds per epoch.

    ``examples`` carries a ``split`` column ('train' or 'test'). The rows stored for
    training decide the rounds: about ``n_workers * batch * averaging`` rows each.
    """
    weight = F.col("weight").cast("double") if "weight" in examples.columns else F.lit(1.0)
    rows = examples.select(key, "features", "labels", "split", weight.alias("weight"))
    rows.write.mode("errorifexists").partitionBy("split").parquet(path)
    rows = examples.sparkSession.read.schema(rows.schema).parquet(path)
    n_train = rows.where(F.col("split") == "train").count()
    n_workers = n_workers or worker_count(examples.sparkSession, n_train, schedule)
    n_rounds = max(1, math.ceil(n_train / (n_workers * schedule.batch * schedule.averaging)))
    seed = schedule.seed
    rows = rows.withColumn("round", F.pmod(F.xxhash64(F.col(key), F.lit(seed), F.lit("round")), F.lit(n_rounds)).cast("int"))
    rows = rows.withColumn("worker", F.pmod(F.xxhash64(F.col(key), F.lit(seed), F.lit("worker")), F.lit(n_workers)).cast("int"))
    return rows, n_train, n_rounds


def fit_batches(
    schedule: Schedule,
    net: Network,
    vector: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    epoch: int,
    round_no: int,
    worker: int,
    iteration0: int,
    phase: str,
) -> tuple[np.ndarray, list[float]]:
    """A worker's mini-batches of one round: the fitted copy of ``vector`` and their losses.

    Rows of unequal weight are drawn by it, as if each were stored so many times."""
    vec = vector.copy()
    flat, state = vec[: net.size], vec[net.size :]
    rng = np.random.default_rng([schedule.seed, epoch, round_no, worker])
    losses = []
    for j, idx in enumerate(drawn_batches(schedule, rng, weights)):
        losses.append(net.step(flat, state, net.shape_input(x[idx]), y[idx], iteration0 + j, rng, phase))
    return vec, losses


def drawn_batches(schedule: Schedule, rng: np.random.Generator, weights: np.ndarray) -> list[np.ndarray]:
    """The places of the rows of each mini-batch."""
    n = len(weights)
    order = rng.permutation(n) if (weights == weights[0]).all() else rng.choice(n, n, p=weights / weights.sum())
    return [order[start : start + schedule.batch] for start in range(0, n, schedule.batch)]


def fit_workers(
    schedule: Schedule, net: Network, vector: np.ndarray, shares: list[tuple], epoch: int, round_no: int, iteration0: int, phase: str
) -> tuple[np.ndarray, list[list[float]]]:
    """The mini-batches of one round for some workers, given as ``(worker, x, y, weights)``:
    the sum of their fitted vectors, and the losses of each."""
    wide = wide_layer(net)
    if len(shares) > 1 and phase == SUPERVISED and wide is not None:
        batches = []
        for worker, x, y, weights in shares:
            rng = np.random.default_rng([schedule.seed, epoch, round_no, worker])
            batches.append([(x[idx], y[idx]) for idx in drawn_batches(schedule, rng, weights)])
        return fit_together(net, vector, batches, iteration0, wide)
    total, losses = None, []
    for worker, *rows in shares:
        fitted, own = fit_batches(schedule, net, vector, *rows, epoch, round_no, worker, iteration0, phase)
        total = fitted if total is None else np.add(total, fitted, out=total)
        losses.append(own)
    return total, losses


def _fit_fn(spec: Spec, schedule: Schedule, bc, width_in: int, width_out: int, epoch: int, round_no: int, iteration0: int, chunk: int, phase: str = SUPERVISED):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        worker = int(pdf["worker"].iloc[0])
        pdf = pdf.sort_values(pdf.columns[0])  # the key: same batches on every retry
        x = _stack(pdf["features"], width_in)
        y = _stack(pdf["labels"], width_out)
        vec, losses = fit_batches(schedule, spec.build(), np.frombuffer(bc.value, dtype=F32), x, y, np.ones(len(x)), epoch, round_no, worker, iteration0, phase)
        loss = float(np.mean(losses)) if losses else float("nan")
        n_chunks = max(1, math.ceil(len(vec) / chunk))
        return pd.DataFrame(
            {
                "chunk": np.arange(n_chunks, dtype=np.int32),
                "values": [vec[c * chunk : (c + 1) * chunk].tobytes() for c in range(n_chunks)],
                "loss": loss,
                "examples": len(x),
                "batches": len(losses),
            }
        )

    return fit


def _average(pdf: pd.DataFrame) -> pd.DataFrame:
    arrays = np.stack([np.frombuffer(v, dtype=F32) for v in pdf["values"]])
    mean = arrays.mean(axis=0, dtype=np.float64).astype(F32)
    ex = pdf["examples"].to_numpy()
    loss = pdf["loss"].to_numpy()
    ok = np.isfinite(loss)
    avg_loss = float(np.average(loss[ok], weights=ex[ok])) if ok.any() and ex[ok].sum() > 0 else float("nan")
    return pd.DataFrame(
        {
            "chunk": [int(pdf["chunk"].iloc[0])],
            "values": [mean.tobytes()],
            "loss": [avg_loss],
            "examples": [int(ex.sum())],
            "workers": [len(pdf)],
            "batches": [int(pdf["batches"].max())],
        }
    )


def averaged_round(
    rows: DataFrame,
    spec: Spec,
    schedule: Schedule,
    bc,
    n_workers: int,
    epoch: int,
    round_no: int,
    iteration0: int,
    phase: str = SUPERVISED,
) -> DataFrame:
    """The lazy plan of one round from the broadcast vector ``bc``: local fits
    per worker, then the chunk-wise average."""
    net = spec.build()
    chunk = chunk_size(n_workers, 2 * net.size)
    fit = _fit_fn(spec, schedule, bc, net.n_in, net.n_out, epoch, round_no, iteration0, chunk, phase)
    key = rows.columns[0]
    fitted = rows.select(key, "worker", "features", "labels").groupBy("worker").applyInPandas(fit, FIT_SCHEMA)
    return fitted.groupBy("chunk").applyInPandas(_average, AVG_SCHEMA)


def joined_vector(parts: list, size: int) -> tuple[np.ndarray, dict]:
    """Averaged vector and round info from the collected chunks of one round."""
    chunks = sorted(parts, key=lambda r: r["chunk"])
    vec = np.concatenate([np.frombuffer(r["values"], dtype=F32) for r in chunks])
    if len(vec) != size:
        raise RuntimeError(f"averaged vector has {len(vec)} values, expected {size}")
    return vec, {name: chunks[0][name] for name in ("loss", "examples", "workers", "batches")}


def total_score(kind: str, net: Network, flat: np.ndarray, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Summed weight and score of some rows: right predictions, or cosine errors of the
    reconstruction."""
    if kind == "accuracy":
        scores = net.predict(flat, x).argmax(axis=1) == y.argmax(axis=1)
    else:
        scores = cosine_errors(x, net.reconstruct(flat, x))
    return float(weights.sum()), float((weights * scores).sum())


@dataclass
class Run:
    """Where a finished run left its tables, and its final parameters."""

    spec: Spec
    examples_path: str
    scores_path: str
    history_path: str
    model_path: str
    vector: np.ndarray
    kind: str
    epoch_vectors: list[np.ndarray]  # parameters after each epoch, when asked for

    def scores(self, spark: SparkSession) -> DataFrame:
        """``(epoch, <kind>, best)``: best is the running max of accuracy from 0,
        or the running min of cosine error from 2.0."""
        df = spark.read.parquet(self.scores_path)
        w = Window.orderBy("epoch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        if self.kind == "accuracy":
            best = F.greatest(F.lit(0.0), F.max("value").over(w))
            name = "accuracy"
        else:
            best = F.least(F.lit(2.0), F.min("value").over(w))
            name = "error"
        return df.select(F.col("epoch").cast("int"), F.col("value").alias(name), best.alias("best"))


def train(
    spark: SparkSession,
    examples: DataFrame,
    key: str,
    spec: Spec,
    schedule: Schedule,
    kind: str,
    n_workers: int | None = None,
    epochs: int | None = None,
    keep_epochs: bool = False,
    log_path: str | None = None,
    stop_in: int | None = None,
) -> Run:
    """Fit ``spec`` on the ``train`` rows of ``examples`` (``key, features,
    labels, split``) for the schedule's epochs, scoring the ``test`` rows
    after every epoch. ``kind`` is 'accuracy' or 'cosine_error'.

    A column ``weight`` of ``examples`` says how many equal examples a row stands for.

    ``n_workers`` copies of the parameters learn side by side between two averages; each
    core works for one or several of them. By default their number follows from the cores
    and the train rows (``worker_count``). ``keep_epochs`` keeps the parameters of every
    epoch (their size is set by the preset, not by the data) for reports over the
    whole run.

    A run whose ``log_path`` holds the states of an earlier one with the same data
    and settings goes on after its last finished round, and ends with the same
    parameters. ``stop_in`` ends the run in that epoch before it is scored."""
    epochs = epochs or schedule.epochs
    examples_path, scores_path, history_path, model_path = (
        work_path(spark, f"{spec.preset}_{name}") for name in ("examples", "scores", "history", "model")
    )
    table, n_train, n_rounds = prepare(examples, key, schedule, n_workers, examples_path)
    n_workers = n_workers or worker_count(spark, n_train, schedule)
    n_tasks = min(n_workers, spark.sparkContext.defaultParallelism)
    log.info("%s: %d train rows in %d rounds per epoch over %d workers", spec.preset, n_train, n_rounds, n_workers)
    # Test rows follow the train rows of all rounds.
    turn = F.when(F.col("split") == "test", n_rounds).otherwise(F.col("round")) * n_workers + F.col("worker")
    rows = table.select("worker", turn.alias("turn"), key, "features", "labels", "weight").repartitionById(n_tasks, F.col("worker") % n_tasks)
    rows = rows.sortWithinPartitions("turn", key).select("turn", "features", "labels", "weight")

    net = spec.build()
    *before, last_phase = net.phases
    passes = [(0, phase) for phase in before] + [(epoch, last_phase) for epoch in range(1, epochs + 1)]
    address = log_path or work_path(spark, f"{spec.preset}_log")
    folder = Folder(address)
    if last_state(folder) is None:
        store_state(folder, State(np.concatenate([net.init(), np.zeros(net.size, dtype=F32)]), passes[0][0]))
    passes = [p for p in passes if p[0] <= (stop_in or epochs)]
    held = 1.4 * n_train / n_tasks * 4 * (net.n_in + net.n_out) <= HELD_BYTES
    step = EPOCHS_AT_ONCE if held else 1
    for first in range(0, len(passes), step):
        task = Task(address, tuple(passes[first : first + step]), n_rounds, n_workers, keep_epochs, stop_in)
        work = run_share(task, spec.build, partial(fit_workers, schedule), partial(total_score, kind))
        # Spark runs a barrier stage anew after a lost executor only if a shuffle follows it.
        small_batches(rows).mapInArrow(work, "epochs long", barrier=True).agg(F.sum("epochs")).collect()
    state = last_state(folder)
    epoch_vectors = [np.frombuffer(folder.get(f"epochs/{name}"), dtype=F32) for name in folder.names("epochs")]
    flat = state.vector[: net.size]
    spark.createDataFrame(state.history, "epoch INT, round INT, workers INT, examples LONG, loss DOUBLE").write.parquet(history_path)
    spark.createDataFrame(state.scores, "epoch INT, value DOUBLE").write.parquet(scores_path)
    save_vector(spark, flat, model_path)
    return Run(spec, examples_path, scores_path, history_path, model_path, flat, kind, epoch_vectors)


def save_vector(spark: SparkSession, flat: np.ndarray, path: str, chunk: int = MAX_CHUNK) -> None:
    """Model parameters as a table of ``(chunk, values)`` rows."""
    n = max(1, math.ceil(len(flat) / chunk))
    rows = [(c, flat[c * chunk : (c + 1) * chunk].astype(F32).tobytes()) for c in range(n)]
    spark.createDataFrame(rows, "chunk INT, values BINARY").write.mode("errorifexists").parquet(path)


def load_vector(spark: SparkSession, path: str) -> np.ndarray:
    parts = sorted(spark.read.parquet(path).collect(), key=lambda r: r["chunk"])
    return np.concatenate([np.frombuffer(r["values"], dtype=F32) for r in parts]).copy()


PREDICT_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("actual", T.IntegerType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("probs", T.ArrayType(T.DoubleType())),
    ]
)


def predict_classes(rows: DataFrame, key: str, spec: Spec, flat: np.ndarray) -> DataFrame:
    """``(key, actual, predicted, probs)`` per row of ``(key, features, labels)``."""
    bc = rows.sparkSession.sparkContext.broadcast(flat.astype(F32).tobytes())

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = spec.build()
        p = np.frombuffer(bc.value, dtype=F32).copy()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            probs = net.predict(p, _stack(pdf["features"], net.n_in)).astype(np.float64)
            probs = probs / probs.sum(axis=1, keepdims=True)
            yield pd.DataFrame(
                {
                    key: pdf[key].to_numpy(),
                    "actual": _stack(pdf["labels"], net.n_out).argmax(axis=1).astype(np.int32),
                    "predicted": probs.argmax(axis=1).astype(np.int32),
                    "probs": list(probs),
                }
            )

    schema = T.StructType([T.StructField(key, T.LongType())] + PREDICT_SCHEMA.fields[1:])
    return small_batches(rows).select(key, "features", "labels").mapInPandas(predict, schema)


def reconstruct_rows(rows: DataFrame, key: str, spec: Spec, flat: np.ndarray) -> DataFrame:
    """``(key, reconstruction, error)`` per row of ``(key, features)``."""
    bc = rows.sparkSession.sparkContext.broadcast(flat.astype(F32).tobytes())

    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = spec.build()
        p = np.frombuffer(bc.value, dtype=F32).copy()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _stack(pdf["features"], net.n_in)
            rec = net.reconstruct(p, x).astype(F32)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "reconstruction": list(rec), "error": cosine_errors(x, rec)})

    schema = f"{key} LONG, reconstruction ARRAY<FLOAT>, error DOUBLE"
    return small_batches(rows).select(key, "features").mapInPandas(rebuild, schema)


def latent_rows(rows: DataFrame, key: str, spec: Spec, flat: np.ndarray) -> DataFrame:
    """``(key, code)`` per row of ``(key, features)``: the mean of its latent distribution."""
    bc = rows.sparkSession.sparkContext.broadcast(flat.astype(F32).tobytes())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = spec.build()
        p = np.frombuffer(bc.value, dtype=F32).copy()
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({key: pdf[key].to_numpy(), "code": list(net.encode(p, _stack(pdf["features"], net.n_in)).astype(F32))})

    return small_batches(rows).select(key, "features").mapInPandas(encode, f"{key} LONG, code ARRAY<FLOAT>")


def epoch_confusion(rows: DataFrame, spec: Spec, vectors: list[np.ndarray]) -> DataFrame:
    """``(epoch, actual, predicted, n)`` over ``rows`` for the parameters of every
    epoch, in one pass: each task counts its own rows before the shuffle."""
    bc = rows.sparkSession.sparkContext.broadcast(vectors)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = spec.build()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _stack(pdf["features"], net.n_in)
            actual = _stack(pdf["labels"], net.n_out).argmax(axis=1)
            for epoch, flat in enumerate(bc.value, 1):
                pairs = pd.DataFrame({"epoch": epoch, "actual": actual, "predicted": net.predict(flat, x).argmax(axis=1)})
                yield pairs.value_counts().rename("n").reset_index()

    counted = small_batches(rows).select("features", "labels").mapInPandas(count, "epoch INT, actual INT, predicted INT, n LONG")
    return counted.groupBy("epoch", "actual", "predicted").agg(F.sum("n").alias("n"))
