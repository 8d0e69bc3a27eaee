import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import duck, sf_dir
from pixelrail.functions.vectors import split_of
from pixelrail.operators.images import decode_image
from pixelrail.plans.labelled import autoencoder_rows, image_sets
from pixelrail.plans.terms import label_dictionary
from pixelrail.plans.urls import url_list_examples
from pixelrail.training import averaging as A
from pixelrail.training import jobs as J
from pixelrail.training import presets as P
from pixelrail.training import network as N
from pixelrail.training.network import VAE, Conv, Dense, MaxPool, Network, Optimiser, PooledConv, Softmax


def small_network() -> Network:
    conv = Conv((1, 7, 7), 3, 3, 2)
    pool = MaxPool(conv.out_shape, 2, 1)
    n_pool = int(np.prod(pool.out_shape))
    layers = [conv, pool, Dense(n_pool, 6), VAE(6, [5], 3, [5]), Softmax(3, 4)]
    return Network("small", (1, 7, 7), layers, Optimiser("nesterov", lr=0.01, l2=0.0), seed=3)


def test_gradients_match_finite_differences():
    net = small_network()
    rng = np.random.default_rng(0)
    flat = net.init() + rng.normal(0, 0.05, net.size).astype(np.float32)
    x = net.shape_input(rng.random((5, 49)).astype(np.float32))
    y = np.eye(4, dtype=np.float32)[rng.integers(0, 4, 5)]
    _, grad = net.gradients(flat, x, y)
    eps = 1e-2
    for i in rng.choice(net.size, 60, replace=False):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (net.gradients(up, x, y)[0] - net.gradients(down, x, y)[0]) / (2 * eps)
        assert abs(numeric - grad[i]) <= 2e-3 + 2e-2 * abs(numeric), (i, numeric, grad[i])


def largest_batch(rows) -> int:
    """Bytes of the largest batch in which the session now hands ``rows`` to Python."""
    sizes = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long")
    return sizes.agg(F.max("bytes")).first()[0]


def test_images_reach_python_in_small_batches(spark):
    images = spark.range(0, 6000, 1, 1).select(F.col("id").alias("image_id"), F.lit("a").alias("dataset"), F.repeat(F.lit("x"), F.lit(3000)).cast("binary").alias("image"))
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    autoencoder_rows(images)
    assert largest_batch(images) < 8 << 20


def test_training_rows_reach_python_in_small_batches(spark):
    rows = spark.range(0, 6000, 1, 1).select(F.col("id").alias("key"), F.array_repeat(F.lit(0.5).cast("float"), 784).alias("features"))
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    A.latent_rows(rows, "key", A.Spec(P.AUTOENCODER), P.network(P.AUTOENCODER).init())
    assert largest_batch(rows) < 8 << 20


def test_pooled_convolution_copies_its_windows_once(monkeypatch):
    copied, strips = [], PooledConv._strips
    monkeypatch.setattr(PooledConv, "_strips", lambda self, x: copied.append(len(x)) or strips(self, x))
    net = P.network(P.DIGIT_CLASSIFIER)
    net.gradients(net.init(), net.shape_input(np.ones((3, net.n_in), np.float32)), np.eye(10, dtype=np.float32)[:3])
    assert copied == [1, 20]  # once for each layer


def test_pooled_convolution_equals_convolution_then_pooling():
    rng = np.random.default_rng(8)
    for shape, k, side in (((1, 28, 28), 5, 2), ((3, 9, 10), 3, 2), ((2, 11, 8), 2, 3)):
        conv = Conv(shape, 4, k, 1)
        pool, both = MaxPool(conv.out_shape, side, side), PooledConv(shape, 4, k, side)
        assert both.out_shape == pool.out_shape and both.shapes() == conv.shapes()
        p = [rng.normal(size=s[0]).astype(np.float32) for s in conv.shapes()]
        x = rng.normal(size=(30, *shape)).astype(np.float32)
        between, conv_cache = conv.forward(p, x)
        y, pool_cache = pool.forward([], between)
        dy = rng.normal(size=y.shape).astype(np.float32)
        dx, grads = conv.backward(p, conv_cache, pool.backward([], pool_cache, dy, True)[0], True)
        found, cache = both.forward(p, x)
        found_dx, found_grads = both.backward(p, cache, dy, True)
        for a, b in ((y, found), (dx, found_dx), *zip(grads, found_grads, strict=True)):
            np.testing.assert_allclose(a, b, rtol=1e-3, atol=1e-3)


def test_all_cores_have_as_many_workers(spark):
    cores, schedule = spark.sparkContext.defaultParallelism, P.Schedule(batch=2, averaging=1, epochs=1)
    most = cores * 2 * A.MAX_ROUNDS  # rows of an epoch with one worker for each core
    assert [A.worker_count(spark, n, schedule) for n in (0, most, most + 1, 2 * most + 1)] == [cores, cores, 2 * cores, 3 * cores]


def test_few_rows_meet_large_weights_in_parts():
    rng = np.random.default_rng(6)
    for rows, n_in, n_out in ((10, 3200, 200), (5, 784, 300), (3, 7, 2), (100, 900, 500), (0, 5, 4)):
        x, w = rng.normal(size=(rows, n_in)), rng.normal(size=(n_in, n_out))
        np.testing.assert_allclose(N._through(x, w), x @ w, atol=1e-9)
        np.testing.assert_allclose(N._back(x @ w, w), (x @ w) @ w.T, atol=1e-6)


def test_chunks_cover_the_vector():
    for workers in (1, 3, 8, 1000):
        for n in (1, 5000, 1_442_000):
            chunk = A.chunk_size(workers, n)
            assert A.MIN_CHUNK <= chunk <= A.MAX_CHUNK
            assert chunk * 4 * workers <= max(A.GROUP_BYTES, A.MIN_CHUNK * 4 * workers)


def _made_up_rows(n, n_in, n_out, seed):
    # random features and labels, made up for the test
    rng = np.random.default_rng(seed)
    x = rng.random((n, n_in)).astype(np.float32)
    y = np.eye(n_out, dtype=np.float32)[rng.integers(0, n_out, n)]
    return pd.DataFrame({"key": np.arange(n, dtype=np.int64) * 7 + 1, "worker": np.arange(n) % 3, "features": list(x), "labels": list(y)})


def test_averaged_round_is_the_mean_of_local_fits(spark):
    spec = A.Spec(P.DIGIT_CLASSIFIER)
    schedule = P.SCHEDULES[P.DIGIT_CLASSIFIER]
    net = spec.build()
    pdf = _made_up_rows(45, net.n_in, net.n_out, 1)
    rows = spark.createDataFrame(pdf, "key LONG, worker INT, features ARRAY<FLOAT>, labels ARRAY<FLOAT>").repartition(5)
    vec = np.concatenate([net.init(), np.zeros(net.size, dtype=np.float32)])
    bc = spark.sparkContext.broadcast(vec.tobytes())
    got, info = A.joined_vector(A.averaged_round(rows, spec, schedule, bc, 3, 1, 0, 0).collect(), len(vec))

    chunk = A.chunk_size(3, len(vec))
    fit = A._fit_fn(spec, schedule, bc, net.n_in, net.n_out, 1, 0, 0, chunk)
    local = []
    for _, part in pdf.sample(frac=1.0, random_state=5).groupby("worker"):
        out = fit(part.reset_index(drop=True))
        local.append(np.concatenate([np.frombuffer(v, dtype=np.float32) for v in out.sort_values("chunk")["values"]]))
    want = np.mean(np.stack(local), axis=0, dtype=np.float64).astype(np.float32)
    bc.unpersist()
    assert info["workers"] == 3 and info["examples"] == 45
    np.testing.assert_allclose(got, want, rtol=1e-5, atol=1e-7)
    assert not np.array_equal(got[: net.size], vec[: net.size])


def test_workers_that_learn_together_end_as_one_after_the_other():
    net, schedule = P.network(P.IMAGE_CLASSIFIER, 7), P.SCHEDULES[P.IMAGE_CLASSIFIER]
    rng = np.random.default_rng(4)
    start = np.concatenate([net.init(), rng.normal(0, 1e-3, net.size).astype(np.float32)])
    shares = []
    for worker, n in enumerate((50, 3, 31)):
        rows = _made_up_rows(n, net.n_in, net.n_out, worker)
        shares.append((worker, np.stack(rows["features"]), np.stack(rows["labels"]), np.ones(n)))
    got, losses = A.fit_workers(schedule, net, start, shares, 2, 1, 40, "supervised")
    alone = [A.fit_batches(schedule, net, start, *rows, 2, 1, worker, 40, "supervised") for worker, *rows in shares]
    want = np.sum([vector for vector, _ in alone], axis=0)
    assert np.abs(want - 3 * start).max() > 1e-3
    np.testing.assert_allclose(got, want, rtol=1e-4, atol=2e-6)
    assert [len(own) for own in losses] == [5, 1, 4]
    for own, (_, expected) in zip(losses, alone, strict=True):
        np.testing.assert_allclose(own, expected, rtol=1e-5)


def test_saved_vector_round_trips(spark, tmp_path):
    flat = np.random.default_rng(2).normal(size=10_001).astype(np.float32)
    path = str(tmp_path / "model")
    A.save_vector(spark, flat, path, chunk=999)
    np.testing.assert_array_equal(A.load_vector(spark, path), flat)


def test_predictions_match_local_network(spark):
    spec = A.Spec(P.DIGIT_CLASSIFIER)
    net = spec.build()
    flat = net.init()
    pdf = _made_up_rows(23, net.n_in, net.n_out, 4)
    rows = spark.createDataFrame(pdf.drop(columns="worker"), "key LONG, features ARRAY<FLOAT>, labels ARRAY<FLOAT>").repartition(3)
    got = {r["key"]: r for r in A.predict_classes(rows, "key", spec, flat).collect()}
    probs = net.predict(flat, np.stack(pdf["features"]))
    assert len(got) == len(pdf)
    for k, p, y in zip(pdf["key"], probs, pdf["labels"]):
        assert got[k]["predicted"] == int(np.argmax(p))
        assert got[k]["actual"] == int(np.argmax(y))
        np.testing.assert_allclose(got[k]["probs"], p / p.sum(), rtol=1e-5, atol=1e-7)


def test_reconstruction_errors_match_local_network(spark):
    spec = A.Spec(P.AUTOENCODER)
    net = spec.build()
    flat = net.init()
    pdf = _made_up_rows(11, net.n_in, 1, 6)
    features = list(pdf["features"])
    features[3] = np.zeros(net.n_in, dtype=np.float32)
    pdf["features"] = features
    rows = spark.createDataFrame(pdf[["key", "features"]], "key LONG, features ARRAY<FLOAT>")
    got = {r["key"]: r["error"] for r in A.reconstruct_rows(rows, "key", spec, flat).collect()}
    want = A.cosine_errors(np.stack(pdf["features"]), net.reconstruct(flat, np.stack(pdf["features"])))
    for k, e in zip(pdf["key"], want):
        assert got[k] == pytest.approx(e, abs=1e-6)
    assert got[pdf["key"][3]] == 2.0


def test_pretraining_gradient_matches_finite_differences():
    net = small_network()
    rng = np.random.default_rng(1)
    flat = net.init() + rng.normal(0, 0.05, net.size).astype(np.float32)
    x = net.shape_input(rng.random((5, 49)).astype(np.float32))
    loss_and_gradient = lambda p: net.pretrain_gradients(p, x, np.random.default_rng(7), 3)  # the same latent sample each time
    _, grad = loss_and_gradient(flat)
    lo, hi = net.layer_span(3)
    assert not grad[:lo].any() and not grad[hi:].any()
    eps = 1e-2
    for i in range(lo, hi):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (loss_and_gradient(up)[0] - loss_and_gradient(down)[0]) / (2 * eps)
        assert abs(numeric - grad[i]) <= 3e-3 + 3e-2 * abs(numeric), (i, numeric, grad[i])


def test_rmsprop_shares_its_step_over_the_rows():
    net = P.network(P.AUTOENCODER)
    rng = np.random.default_rng(5)
    flat, state = net.init(), np.full(net.size, 0.5, np.float32)
    grad = rng.normal(size=net.size).astype(np.float32)
    new, opt = flat.copy(), net.optimiser
    net.update(new, state, grad, 0, 5)
    mean_square = 0.95 * 0.5 + 0.05 * grad.astype(float) ** 2
    want = flat - (opt.lr * grad / np.sqrt(mean_square) + opt.l2 * net.l2_mask * flat) / 5
    np.testing.assert_allclose(new, want, rtol=1e-4, atol=1e-6)


def test_pretrained_classifier_learns_and_keeps_its_history(spark):
    preset = P.DIGIT_CLASSIFIER_VAE
    examples = J.digit_examples(spark, sf_dir("sf0.1"))
    run = A.train(spark, examples, "pair_id", A.Spec(preset), P.SCHEDULES[preset], "accuracy", 4, epochs=12, keep_epochs=True)
    scores = run.scores(spark).orderBy("epoch").collect()
    assert [r["epoch"] for r in scores] == list(range(1, 13))
    assert scores[-1]["accuracy"] > 0.5
    assert {r["epoch"] for r in spark.read.parquet(run.history_path).collect()} == set(range(13))  # 0: pre-training

    report = J.report_classes(spark, run, 10).collect()
    assert {(r["epoch"], r["digit"]) for r in report} == {(e, d) for e in range(1, 13) for d in range(10)}
    accuracy = {r["epoch"]: r["accuracy"] for r in scores}
    for r in report:
        assert r["accuracy"] == pytest.approx(accuracy[r["epoch"]])
        assert r["support"] == r["tp"] + r["fn"]
        assert r["precision"] == (pytest.approx(r["tp"] / (r["tp"] + r["fp"])) if r["tp"] + r["fp"] else None)


def test_autoencoder_reduces_its_loss_and_gives_codes(spark):
    rows = autoencoder_rows(image_sets(spark, sf_dir()), scale="mean").withColumn("split", split_of(F.col("image_id"), 69))
    run = A.train(spark, rows, "image_id", A.Spec(P.AUTOENCODER), P.SCHEDULES[P.AUTOENCODER], "cosine_error", 2, epochs=4)
    errors = [r["error"] for r in run.scores(spark).orderBy("epoch").collect()]
    assert len(errors) == 4 and all(0 <= e < 2 for e in errors)
    losses = [r["loss"] for r in spark.read.parquet(run.history_path).orderBy("epoch", "round").collect()]
    assert losses[-1] < losses[0]  # the bound that training minimises
    test = spark.read.parquet(run.examples_path).where("split = 'test'")
    codes = {r["image_id"]: r["code"] for r in A.latent_rows(test, "image_id", run.spec, run.vector).collect()}
    assert len(codes) == test.count()
    net = run.spec.build()
    for r in test.limit(5).collect():
        want = net.encode(run.vector, np.array([r["features"]], np.float32))[0]
        assert len(want) == 100 and np.isfinite(want).all()
        np.testing.assert_allclose(codes[r["image_id"]], want, rtol=1e-3, atol=1e-4)


def test_photo_predictions_cover_the_held_out_photos(spark):
    d = sf_dir()
    got = J.predict_images(spark, d, epochs=1).collect()
    photos = duck(d).execute("SELECT photo_id, dataset, category, image FROM photo_sets WHERE category IS NOT NULL").fetchall()
    labels = [r["label"] for r in label_dictionary(spark, d).orderBy("label_idx").collect()]
    held_out = {r[0] for r in spark.createDataFrame([(p[0],) for p in photos], "id long").where(split_of(F.col("id"), 0) == "test").collect()}
    usable = {p[0]: p[1:3] for p in photos if p[0] in held_out and decode_image(p[3]) is not None}
    known = {r["photo_id"]: r for r in got}
    assert len(known) == len(got) and set(known) <= set(usable)
    assert all(r["actual"] in labels for r in got)
    for r in got:
        assert (r["dataset"], r["category"]) == usable[r["photo_id"]]
        assert len(r["probs"]) == len(labels) and sum(r["probs"]) == pytest.approx(1, abs=1e-4)
        assert r["predicted"] == labels[int(np.argmax(r["probs"]))]


def test_digit_classifier_learns_above_chance(spark):
    d = sf_dir()
    examples = J.digit_examples(spark, d)
    run = A.train(spark, examples, "pair_id", A.Spec(P.DIGIT_CLASSIFIER), P.SCHEDULES[P.DIGIT_CLASSIFIER], "accuracy", 4, epochs=6)
    scores = run.scores(spark).orderBy("epoch").collect()
    assert [r["epoch"] for r in scores] == list(range(1, 7))
    assert all(r["best"] == max(s["accuracy"] for s in scores[: i + 1]) for i, r in enumerate(scores))
    n_test = examples.where(F.col("split") == "test").count()
    history = spark.read.parquet(run.history_path).collect()
    assert {h["epoch"] for h in history} == set(range(1, 7))
    assert sum(h["examples"] for h in history) == 6 * examples.where(F.col("split") == "train").count()
    assert n_test > 0 and scores[-1]["best"] > 0.2


def test_workers_end_with_the_parameters_of_plain_rounds(spark, tmp_path):
    spec, schedule = A.Spec(P.DIGIT_CLASSIFIER), P.Schedule(batch=4, averaging=3, epochs=2)
    net = spec.build()
    examples = spark.createDataFrame(_made_up_rows(90, net.n_in, net.n_out, 8).drop(columns="worker"), "key LONG, features ARRAY<FLOAT>, labels ARRAY<FLOAT>")
    examples = examples.withColumn("split", F.when(F.col("key") % 5 == 0, "test").otherwise("train"))
    run = A.train(spark, examples, "key", spec, schedule, "accuracy", 3)
    table, _, n_rounds = A.prepare(examples, "key", schedule, 3, str(tmp_path / "examples"))
    vec, iteration = np.concatenate([net.init(), np.zeros(net.size, np.float32)]), 0
    for epoch in (1, 2):
        for number in range(n_rounds):
            rows = table.where((F.col("split") == "train") & (F.col("round") == number))
            bc = spark.sparkContext.broadcast(vec.tobytes())
            vec, info = A.joined_vector(A.averaged_round(rows, spec, schedule, bc, 3, epoch, number, iteration).collect(), len(vec))
            iteration += info["batches"]
    assert n_rounds > 1
    np.testing.assert_allclose(run.vector, vec[: net.size], rtol=1e-4, atol=1e-6)
    test = [r for r in table.where("split = 'test'").collect()]
    right = [int(np.argmax(net.predict(run.vector, np.array([r["features"]], np.float32)))) == int(np.argmax(r["labels"])) for r in test]
    assert run.scores(spark).orderBy(F.desc("epoch")).first()["accuracy"] == pytest.approx(np.mean(right))


@pytest.mark.parametrize("at_once", [25, 1])
def test_stopped_run_ends_as_an_unbroken_one(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(A, "EPOCHS_AT_ONCE", at_once)
    d, log = sf_dir(), str(tmp_path / "log")
    whole = J.digit_run(spark, d, epochs=4, n_workers=2)
    J.digit_run(spark, d, epochs=4, n_workers=2, stop_in=3, log_path=log)
    (tmp_path / "log" / "states" / "000004-000000001-000009.part").write_bytes(b"cut short")
    rest = J.digit_run(spark, d, epochs=4, n_workers=2, log_path=log)
    np.testing.assert_allclose(rest.vector, whole.vector, rtol=1e-5, atol=1e-7)
    assert rest.scores(spark).collect() == whole.scores(spark).collect()
    assert spark.read.parquet(rest.history_path).count() == spark.read.parquet(whole.history_path).count()
    resumed = J.resumed_training(spark, d, epochs=4).orderBy("epoch").collect()
    assert [(r["epoch"], r["run"]) for r in resumed] == [(1, 1), (2, 1), (3, 2), (4, 2)]


def test_url_error_is_that_of_every_line(spark):
    d = sf_dir()
    run = J.url_autoencoder_run(spark, d, epochs=3)
    found = J.weighted_error(spark, run).first()
    lines = np.array([r["features"] for r in url_list_examples(spark, d, n=1_000_000).select("features").collect()], np.float32)
    errors = A.cosine_errors(lines, run.spec.build().reconstruct(run.vector, lines / 3))
    assert found["examples"] == len(lines)
    assert found["total"] == pytest.approx(errors.sum(), rel=1e-4)
    assert found["mean"] <= 1.1 * A.cosine_errors(lines, np.ones_like(lines)).mean()


def test_similar_photos_name_copies_first(spark):
    d = sf_dir()
    rows = J.similar_photos(spark, d, epochs=2).collect()
    images = {i: data for i, data in duck(d).execute("SELECT photo_id, image FROM photo_sets").fetchall() if decode_image(data) is not None}
    by_photo = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        by_photo.setdefault(r["photo_id"], []).append(r)
    assert set(by_photo) == set(images)
    known = {(r["photo_id"], r["neighbour_id"]): r["distance"] for r in rows}
    assert len(known) == len(rows) and all(known.get((b, a), v) == pytest.approx(v, abs=1e-9) for (a, b), v in known.items())
    for photo, near in by_photo.items():
        assert [r["rank"] for r in near] == [1, 2, 3, 4, 5] and photo not in {r["neighbour_id"] for r in near}
        assert [r["distance"] for r in near] == sorted(r["distance"] for r in near)
        equal = sum(data == images[photo] for data in images.values()) - 1
        assert all(r["distance"] < 1e-4 for r in near[: min(equal, 5)])


def test_training_jobs_report_every_epoch(spark):
    d = sf_dir()
    for job, score in ((J.train_image_classifier, "accuracy"), (J.train_image_classifier_by_folder, "accuracy"), (J.train_autoencoder, "error"), (J.train_digit_classifier_vae, "accuracy")):
        rows = job(spark, d, epochs=2).orderBy("epoch").collect()
        pick, start = (max, 0.0) if score == "accuracy" else (min, 2.0)
        assert [r["epoch"] for r in rows] == [1, 2]
        assert [r["best"] for r in rows] == [pick([start, *(s[score] for s in rows[: i + 1])]) for i in range(2)]
    assert {r["epoch"] for r in J.training_history(spark, d, epochs=2).collect()} == {1, 2}
    report = J.image_class_report(spark, d, epochs=1).collect()
    assert len(report) == label_dictionary(spark, d).count() and all(r["support"] == r["tp"] + r["fn"] for r in report)


def test_averaged_parameters_of_every_round(spark):
    rows = J.average_params(spark, sf_dir(), n_workers=2).collect()
    net = P.network(P.DIGIT_CLASSIFIER)
    for number in {r["round"] for r in rows}:
        assert sum(len(r["values"]) for r in rows if r["round"] == number) == 2 * net.size
    assert {r["part"] for r in rows} == {"params", "state"}


def test_scored_images_are_the_held_out_ones(spark):
    d = sf_dir()
    codes = {r["image_id"]: r["code"] for r in J.latent_codes(spark, d, epochs=1).collect()}
    rebuilt = {r["image_id"]: r for r in J.predict_reconstruction(spark, d, epochs=1).collect()}
    held_out = autoencoder_rows(image_sets(spark, d), [J.largest_dataset(spark, d)]).where(split_of(F.col("image_id"), 69) == "test")
    assert set(codes) == set(rebuilt) == {r["image_id"] for r in held_out.select("image_id").collect()}
    assert all(len(c) == 100 for c in codes.values()) and all(len(r["reconstruction"]) == 784 and 0 <= r["error"] <= 2 for r in rebuilt.values())


def test_a_core_works_for_several_workers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(A, "MAX_ROUNDS", 2)
    spec, schedule = A.Spec(P.DIGIT_CLASSIFIER), P.Schedule(batch=2, averaging=1, epochs=1)
    net, cores = spec.build(), spark.sparkContext.defaultParallelism
    n = 8 * cores + 1
    examples = spark.createDataFrame(_made_up_rows(n, net.n_in, net.n_out, 9).drop(columns="worker"), "key LONG, features ARRAY<FLOAT>, labels ARRAY<FLOAT>")
    run = A.train(spark, examples.withColumn("split", F.lit("train")), "key", spec, schedule, "accuracy")
    history = spark.read.parquet(run.history_path).orderBy("round").collect()
    assert len(history) == 2 and max(r["workers"] for r in history) > cores and sum(r["examples"] for r in history) == n
    table, _, _ = A.prepare(examples.withColumn("split", F.lit("train")), "key", schedule, None, str(tmp_path / "examples"))
    vec, iteration = np.concatenate([net.init(), np.zeros(net.size, np.float32)]), 0
    for number in (0, 1):
        bc = spark.sparkContext.broadcast(vec.tobytes())
        vec, info = A.joined_vector(A.averaged_round(table.where(F.col("round") == number), spec, schedule, bc, cores, 1, number, iteration).collect(), len(vec))
        iteration += info["batches"]
    np.testing.assert_allclose(run.vector, vec[: net.size], rtol=1e-4, atol=1e-6)
