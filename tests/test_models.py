"""Picture transforms, batching, scoring, gradients and training on small hand-built rows."""

import copy

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import batching, evaluation, images, model, training
from quarry.operators.model import Layer
from quarry.plans import training_jobs


def picture_rows(spark, n=6, split="train"):
    # Made-up 32 x 32 x 3 pictures with a recognisable pattern.
    rows = [(i, split, i % 10, [(i * 7 + k * 13) % 256 for k in range(images.N_PIXELS)]) for i in range(n)]
    return spark.createDataFrame(rows, "id BIGINT, split STRING, label INT, pixels ARRAY<INT>")


def test_validation_quarantines_bad_pictures(spark):
    rows = [(1, "train", 3, 32, 32, 3, [0] * 3072), (2, "train", None, 32, 32, 3, [0] * 3072),
            (3, "train", 3, 32, 32, 1, [0] * 1024), (4, "train", 3, 32, 32, 3, [0] * 3000),
            (5, "train", 3, 32, 32, 3, [0] * 3071 + [256]), (6, "test", 11, 32, 32, 3, [0] * 3072)]
    df = spark.createDataFrame(rows, "id BIGINT, split STRING, label INT, height INT, width INT, channels INT, pixels ARRAY<INT>")
    assert [r.id for r in images.valid_pictures(df).collect()] == [1]
    assert images.quarantined_pictures(df).count() == 5


def test_flip_twice_restores(spark):
    pics = picture_rows(spark)
    flipped = pics.select("id", images.flip_pixels(F.col("pixels"), F.lit(True)).alias("pixels"))
    back = flipped.select("id", images.flip_pixels(F.col("pixels"), F.lit(True)).alias("pixels"))
    assert sorted(back.collect()) == sorted(pics.select("id", "pixels").collect())
    one = flipped.filter("id = 1").first().pixels
    src = pics.filter("id = 1").first().pixels
    assert one[0:3] == src[31 * 3:32 * 3]


def test_crop_window_and_padding(spark):
    pics = picture_rows(spark)
    crops = {r.id: r for r in images.random_crop(pics, 123, 0).collect()}
    src = {r.id: r.pixels for r in pics.collect()}
    for i, r in crops.items():
        out = np.array(r.pixels).reshape(32, 32, 3)
        padded = np.zeros((40, 40, 3), dtype=int)
        padded[4:36, 4:36] = np.array(src[i]).reshape(32, 32, 3)
        assert (out == padded[r.dy:r.dy + 32, r.dx:r.dx + 32]).all()


def test_tensor_order_and_normalisation(spark):
    pics = picture_rows(spark, 2)
    t = images.to_tensor(pics).filter("id = 1").first().tensor
    src = np.array(pics.filter("id = 1").first().pixels).reshape(32, 32, 3)
    assert np.allclose(np.array(t).reshape(3, 32, 32), src.transpose(2, 0, 1) / 255.0)
    n = images.normalize_channels(images.to_tensor(pics)).filter("id = 1").first().tensor
    means, stds = np.array(images.CHANNEL_MEANS)[:, None], np.array(images.CHANNEL_STDS)[:, None]
    assert np.allclose(np.array(n).reshape(3, 1024), (np.array(t).reshape(3, 1024) - means) / stds)


def test_fused_preparation_equals_the_chain(spark):
    pics = picture_rows(spark, 8).unionByName(picture_rows(spark, 3, "test").withColumn("id", F.col("id") + 100))
    fused = {r.id: r.tensor for r in images.prepare_images(pics, 123, 2).collect()}
    train = pics.filter("split = 'train'")
    crop = images.random_crop(train, 123, 2).select("id", "pixels")
    flip = images.random_flip(crop, 123, 2).select("id", F.lit("train").alias("split"), F.lit(0).alias("label"), "pixels")
    chain = images.normalize_channels(images.to_tensor(flip)).collect()
    test_chain = images.normalize_channels(images.to_tensor(pics.filter("split = 'test'"))).collect()
    for r in chain + test_chain:
        assert np.allclose(fused[r.id], r.tensor)


def test_batches_are_exact_and_partition_independent(spark):
    ids = spark.range(0, 1000).withColumnRenamed("id", "id")
    a = batching.shuffled_batches(ids, 3, 123, 128).collect()
    b = batching.shuffled_batches(ids.repartition(13), 3, 123, 128).collect()
    assert sorted(a) == sorted(b)
    for e in range(3):
        pos = sorted(r.batch_id * 128 + r.pos_in_batch for r in a if r.epoch == e)
        assert pos == list(range(1000))
    ordered = batching.ordered_batches(spark.range(5, 1005, 3).repartition(7), 100).collect()
    by_id = sorted(ordered, key=lambda r: r.id)
    assert [r.batch_id * 100 + r.pos_in_batch for r in by_id] == list(range(len(by_id)))


def test_prediction_and_loss_examples(spark):
    rows = [(0, 0, [2.0, 0.0, 0.0]), (1, 1, [0.0, 0.0, 0.0]), (2, 2, [0.0, 0.0, 1000.0]), (3, 1, [0.0, 2.0, 0.0]),
            (4, 2, [2.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "id INT, label INT, logits ARRAY<DOUBLE>").select(
        "id", "label", model.predicted_class(F.col("logits")).alias("prediction"),
        model.softmax_loss(F.col("logits"), F.col("label")).alias("loss"))
    got = {r.id: (r.prediction, round(r.loss, 6)) for r in df.collect()}
    assert got == {0: (0, 0.239545), 1: (0, 1.098612), 2: (2, 0.0), 3: (1, 0.239545), 4: (0, 2.239545)}
    acc = evaluation.accuracy(df).first()
    assert (acc.correct, acc.total, acc.accuracy_pct) == (3, 5, 60.0)
    nan = spark.createDataFrame([([1.0, float("nan")],)], "logits ARRAY<DOUBLE>")
    assert nan.select(model.predicted_class(F.col("logits")).alias("p")).first().p is None


def _features_df(spark, x, y):
    return spark.createDataFrame([(i, int(t), [float(v) for v in row]) for i, (row, t) in enumerate(zip(x, y))],
                                 "id BIGINT, label INT, features ARRAY<FLOAT>")


def test_gradient_of_the_worked_example_and_one_step(spark):
    layers = [Layer(np.zeros((2, 2)), np.zeros(2))]
    grads, loss, n = model.gradient_sums(_features_df(spark, [[1, 2]], [0]), layers)
    assert n == 1 and np.allclose(grads[0][0], [[-0.5, -1], [0.5, 1]]) and np.allclose(grads[0][1], [-0.5, 0.5])
    w = np.zeros((2, 2))
    training.SGD(0.001, 0.9).step([w], [grads[0][0]])
    assert np.allclose(w, [[0.0005, 0.001], [-0.0005, -0.001]])
    w = np.zeros((2, 2))
    training.Adam(0.01).step([w], [grads[0][0]])
    assert np.allclose(w, [[0.01, 0.01], [-0.01, -0.01]], atol=1e-6)


def test_two_layer_gradient_matches_finite_differences(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7, 5)).astype(np.float32)
    y = rng.integers(0, 3, size=7)
    layers = [Layer(rng.normal(size=(4, 5)), rng.normal(size=4)), Layer(rng.normal(size=(3, 4)), rng.normal(size=3))]
    grads, loss, n = model.gradient_sums(_features_df(spark, x, y), layers)

    def mean_loss(ls):
        z, _ = model.forward(ls, x.astype(np.float64))
        m = z.max(axis=1, keepdims=True)
        return float(np.mean(m[:, 0] + np.log(np.exp(z - m).sum(axis=1)) - z[np.arange(len(y)), y]))
    assert abs(loss / n - mean_loss(layers)) < 1e-9
    eps = 1e-6
    for li, (gw, gb) in enumerate(grads):
        for idx in [(0, 0), (1, 2), (2, 1)]:
            if idx[0] >= layers[li].weights.shape[0] or idx[1] >= layers[li].weights.shape[1]:
                continue
            plus = [Layer(lay.weights.copy(), lay.bias.copy()) for lay in layers]
            plus[li].weights[idx] += eps
            minus = [Layer(lay.weights.copy(), lay.bias.copy()) for lay in layers]
            minus[li].weights[idx] -= eps
            numeric = (mean_loss(plus) - mean_loss(minus)) / (2 * eps)
            assert abs(numeric - gw[idx] / n) < 1e-5


def test_training_lowers_the_loss_and_keeps_frozen_layers(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(3, 6)) * 3
    y = rng.integers(0, 3, size=90)
    x = centers[y] + rng.normal(size=(90, 6))
    train = _features_df(spark, x, y)
    start = [Layer(rng.normal(size=(5, 6)) * 0.1, np.zeros(5), False), Layer(np.zeros((3, 5)), np.zeros(3))]
    seen = []
    table = training.training_table(train, train, epochs=4, batch_size=32)
    out = training.fit(table, start, training.optimizer("adam"), epochs=4, update_frozen=False, on_epoch=seen.append)
    assert seen[-1].train_loss < seen[0].train_loss
    assert np.array_equal(out[0].weights, start[0].weights)
    assert not np.array_equal(out[1].weights, start[1].weights)


def plain_training(x, y, batches, layers, optimizer, test_size):
    """The same training as one NumPy loop: parameters, and losses and accuracy per epoch."""
    layers, history, snapshots = copy.deepcopy(layers), [], []
    for epoch in batches:
        losses = []
        for number, rows in enumerate(epoch):
            flat, loss = model.loss_gradients(layers, x[rows], y[rows])
            losses.append(loss / len(rows))
            grads = model.split_parameters(layers, flat / len(rows))
            snapshots.append((number, copy.deepcopy(layers), grads))
            optimizer.step([p for layer in layers for p in (layer.weights, layer.bias)], grads)
        loss, right = model.row_losses(layers, x, y)
        tests = [loss[at:at + test_size].mean() for at in range(0, len(y), test_size)]
        history.append((np.mean(losses), np.mean(tests), 100 * right.mean()))
    return layers, history, snapshots


@pytest.mark.parametrize("name, tasks", [("sgd", 1), ("sgd", 3), ("adam", 3)])
def test_training_equals_a_plain_loop(spark, tmp_path, name, tasks):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(101, 6)).astype(np.float32).astype(np.float64), rng.integers(0, 3, size=101)
    start = [Layer(rng.normal(size=(5, 6)), rng.normal(size=5), False), Layer(rng.normal(size=(3, 5)), np.zeros(3))]
    rows = _features_df(spark, x, y)
    batches = [[[] for _ in range(7)] for _ in range(3)]
    for r in batching.shuffled_batches(rows.select("id"), 3, 9, 16).collect():
        batches[r.epoch][r.batch_id].append(r.id)
    layers, history, snapshots = plain_training(x, y, batches, start, training.optimizer(name, 0.05), 30)

    seen = []
    table = training.training_table(rows, rows, epochs=3, seed=9, batch_size=16, test_batch_size=30, tasks=tasks)
    out = training.fit(table, start, training.optimizer(name, 0.05), epochs=3, on_epoch=seen.append,
                       snapshots=str(tmp_path / "snapshots"), snapshot_every=3)
    for mine, plain in zip(out, layers):
        assert np.allclose(mine.weights, plain.weights) and np.allclose(mine.bias, plain.bias)
    assert np.allclose([(r.train_loss, r.test_loss, r.test_accuracy) for r in seen], history)
    stored = {(r.epoch, r.batch_id, r.layer, r.kind): r["values"] for r in training.read_snapshots(spark, str(tmp_path / "snapshots")).collect()}
    assert {key[:2] for key in stored} == {(e, b) for e in range(3) for b in (0, 3, 6)} and len(stored) == 36
    for (epoch, batch, layer, kind), values in stored.items():
        number, before, grads = snapshots[epoch * 7 + batch]
        assert number == batch and np.allclose(values, (before[layer].weights if kind == "weight" else grads[2 * layer]).ravel())


def test_training_jobs_agree(spark, sf001):
    """The trainers, their history, the saved models and the recorded histograms tell of the same training."""
    head = {r.out_idx: r.weights for r in training_jobs.train_head_sgd(spark, sf001, epochs=3).collect()}
    history = training_jobs.fit_history(spark, sf001, epochs=3).orderBy("epoch").collect()
    saved = training_jobs.checkpoint_sink(spark, sf001, epochs=3)
    last = {r.out_idx: r.weights for r in saved.filter("kind = 'last'").collect()}
    assert all(np.allclose(head[j], last[j]) for j in range(10)) and len(history) == 3
    assert history[0].train_loss > history[-1].train_loss and abs(history[0].train_loss - np.log(10)) < 0.5
    best = max(history, key=lambda r: (r.test_accuracy, -r.epoch))
    assert {r.epoch for r in saved.filter("kind = 'best'").collect()} == {best.epoch}
    adam = training_jobs.fit_history(spark, sf001, optimizer="adam", epochs=3).orderBy("epoch").collect()
    assert adam[-1].train_loss < history[-1].train_loss
    one_step = training_jobs.train_head_adam(spark, sf001, epochs=1, batch_size=10**6).select("weights", "bias").first()
    assert np.allclose(np.abs(one_step.bias), 0.01, atol=1e-5)

    grid = {(r.run, r.epoch): r for r in training_jobs.experiment_grid(spark, sf001, epochs=2).collect()}
    assert len(grid) == 8 and len({grid[run, 0].train_loss for run, _ in grid}) == 4
    layers = training_jobs.train_all_layers(spark, sf001, epochs=2)
    assert layers.groupBy("layer").count().orderBy("layer").collect() == [(0, 64), (1, 10)]
    bins = training_jobs.training_histograms(spark, sf001, epochs=2)
    totals = bins.groupBy("epoch", "batch_id", "layer", "kind").agg(F.sum("n").alias("n"), F.count("*").alias("bins")).collect()
    assert {(r.layer, r.n, r.bins) for r in totals} == {(0, 64 * 512, 20), (1, 640, 20)} and len(totals) == 8


def test_confusion_reports_add_up(spark):
    rows = [(0, 0), (1, 0), (1, 1), (2, 0), (2, 2)]
    preds = spark.createDataFrame(rows, "label INT, prediction INT")
    classes = spark.createDataFrame([(i, f"c{i}") for i in range(10)], "label INT, name STRING")
    counts = evaluation.confusion_counts(preds, classes).collect()
    assert len(counts) == 100 and sum(r.n for r in counts) == 5
    assert sum(r.n for r in counts if r.label == r.prediction) == 3
    m = {r.label: [r[f"p{k}"] for k in range(3)] for r in evaluation.confusion_matrix(preds, classes).collect()}
    assert m[0] == [1, 0, 0] and m[1] == [1, 1, 0] and m[2] == [1, 0, 1]


def test_best_epoch_rule(spark):
    import datetime as dt
    t = dt.datetime(2030, 1, 1)
    rows = [("r", e, None, "test_accuracy", v, None, t) for e, v in enumerate([0.0, 50.0, 70.0, 70.0, 60.0])]
    rows.append(("r", 1, None, "test_accuracy", 10.0, None, t - dt.timedelta(hours=1)))
    df = spark.createDataFrame(rows, "run_id STRING, epoch INT, batch_idx INT, metric STRING, value DOUBLE, "
                                     "batch_rows INT, logged_at TIMESTAMP")
    got = {r.epoch: (r.improved, r.is_best) for r in evaluation.best_epoch(df).collect()}
    assert got == {0: (False, False), 1: (True, False), 2: (True, True), 3: (False, False), 4: (False, False)}


@pytest.mark.parametrize("bins", [4])
def test_histograms_cover_every_weight(spark, bins):
    rows = [("m", 0, j, [float(j), float(j) + 0.5], 0.0, True) for j in range(3)] + [("m", 0, 0, [0.0, 0.5], 0.0, True)]
    df = spark.createDataFrame(rows, "run_id STRING, layer INT, out_idx INT, weights ARRAY<DOUBLE>, bias DOUBLE, trainable BOOLEAN")
    h = evaluation.parameter_histograms(df, bins).collect()
    assert len(h) == bins and sum(r.n for r in h) == 6 and h[-1].n >= 1


def test_ordered_positions_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(batching, "ROWS_PER_BUCKET", 37)
    ids = spark.range(0, 3000).selectExpr("id * 7 % 3001 AS id").repartition(9)
    got = sorted((r.id, r.pos) for r in batching.ordered_positions(ids).collect())
    assert [p for _, p in got] == list(range(3000))


def test_shuffled_batches_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(batching, "ROWS_PER_BUCKET", 50)
    ids = spark.range(0, 2000)
    a = sorted(batching.shuffled_batches(ids, 2, 123, 128).collect())
    monkeypatch.setattr(batching, "ROWS_PER_BUCKET", 10_000_000)
    b = sorted(batching.shuffled_batches(ids, 2, 123, 128).collect())
    assert a == b
