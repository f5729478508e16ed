"""Training jobs on the ``image_features`` column, starting from saved ``head_checkpoint`` models."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import batching, evaluation, images, model, training
from quarry.plans.image_jobs import saved_model
from quarry.sources.tables import read_table
from quarry.storage import new_location

HISTORY_SCHEMA = "epoch INT, train_loss DOUBLE, test_loss DOUBLE, test_accuracy DOUBLE"


def _features(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "image_features")


def batch_gradient(spark: SparkSession, data_dir: str, checkpoint: str = "ckpt-zero", seed: int = 123,
                   epoch: int = 0, batch: int = 0, batch_size: int = 128) -> DataFrame:
    """Mean loss gradient of a linear head over one shuffled training batch."""
    layers = saved_model(spark, data_dir, checkpoint)
    train = training.training_rows(_features(spark, data_dir))
    assign = batching.shuffled_batches(train.select("id"), epoch + 1, seed, batch_size)
    rows = assign.filter((F.col("epoch") == epoch) & (F.col("batch_id") == batch)).join(train, "id")
    grads, _, n = model.gradient_sums(rows, layers)
    gw, gb = grads[-1]
    out = [(j, [float(v) for v in gw[j] / max(n, 1)], float(gb[j] / max(n, 1))) for j in range(gw.shape[0])]
    return spark.createDataFrame(out, "out_idx INT, grad_weights ARRAY<DOUBLE>, grad_bias DOUBLE")


def _final_rows(spark, layers, last_only: bool) -> DataFrame:
    df = model.model_frame(spark, layers)
    if last_only:
        return df.filter(F.col("layer") == len(layers) - 1).drop("layer")
    return df


def _train(spark, data_dir, checkpoint, opt_name, epochs, seed, batch_size, on_epoch=None, with_test=False, snapshots=None):
    layers = saved_model(spark, data_dir, checkpoint)
    feats = _features(spark, data_dir)
    test = training.training_rows(feats, "test") if with_test else None
    table = training.training_table(training.training_rows(feats), test, epochs, seed, batch_size)
    try:
        return training.fit(table, layers, training.optimizer(opt_name), epochs, on_epoch=on_epoch, snapshots=snapshots)
    finally:
        table.rows.unpersist()


def train_head_sgd(spark: SparkSession, data_dir: str, checkpoint: str = "ckpt-zero", epochs: int = 50,
                   seed: int = 123, batch_size: int = 128) -> DataFrame:
    """Fit a linear head by mini-batch SGD with momentum (rate 0.001, momentum 0.9)."""
    return _final_rows(spark, _train(spark, data_dir, checkpoint, "sgd", epochs, seed, batch_size), True)


def train_head_adam(spark: SparkSession, data_dir: str, checkpoint: str = "ckpt-zero", epochs: int = 50,
                    seed: int = 123, batch_size: int = 128) -> DataFrame:
    """Fit a linear head by mini-batch Adam (rate 0.01)."""
    return _final_rows(spark, _train(spark, data_dir, checkpoint, "adam", epochs, seed, batch_size), True)


def train_all_layers(spark: SparkSession, data_dir: str, checkpoint: str = "ckpt-mlp-b", optimizer: str = "sgd",
                     epochs: int = 50, seed: int = 123, batch_size: int = 128) -> DataFrame:
    """Fine-tune every layer of a two-layer model."""
    return _final_rows(spark, _train(spark, data_dir, checkpoint, optimizer, epochs, seed, batch_size), False)


def fit_history(spark: SparkSession, data_dir: str, checkpoint: str = "ckpt-zero", optimizer: str = "sgd",
                epochs: int = 50, seed: int = 123, batch_size: int = 128, location: str | None = None) -> DataFrame:
    """Train and evaluate after every epoch; each epoch's row is appended to the history table as it ends."""
    location = location or new_location(spark, "fit_history")
    writer = training.BackgroundAppends()

    def record(r: training.EpochResult):
        writer.append(spark.createDataFrame([(r.epoch, r.train_loss, r.test_loss, r.test_accuracy)],
                                            HISTORY_SCHEMA), location)
    try:
        _train(spark, data_dir, checkpoint, optimizer, epochs, seed, batch_size, on_epoch=record, with_test=True)
    finally:
        writer.close()
    return spark.read.parquet(location)


def checkpoint_sink(spark: SparkSession, data_dir: str, checkpoint: str = "ckpt-zero", optimizer: str = "sgd",
                    epochs: int = 50, seed: int = 123, batch_size: int = 128, run_id: str = "run-sgd",
                    location: str | None = None) -> DataFrame:
    """Train, keeping the best model (first strictly better test accuracy, from 0) and the last one.

    Both are appended to the model table at ``location`` (partitioned by
    ``run_id``) as one new version; readers see the latest version of each run,
    so a save replaces only this run's rows and never deletes files.
    """
    location = location or new_location(spark, "models")
    kept = {}

    def track(r: training.EpochResult):
        if r.test_accuracy is not None and r.test_accuracy > kept.get("best_acc", 0.0):
            kept["best_acc"], kept["best"] = r.test_accuracy, (r.epoch, r.layers)
        kept["last"] = (r.epoch, r.layers)
    _train(spark, data_dir, checkpoint, optimizer, epochs, seed, batch_size, on_epoch=track, with_test=True)
    frames = []
    for kind in ("best", "last"):
        if kind in kept:
            epoch, layers = kept[kind]
            frames.append(model.model_frame(spark, layers).select(
                F.lit(kind).alias("kind"), F.lit(epoch).alias("epoch"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    version = time.time_ns()
    (out.withColumn("version", F.lit(version)).withColumn("run_id", F.lit(run_id))
     .coalesce(1).write.mode("append").partitionBy("run_id").parquet(location))
    return saved_models(spark, location).filter(F.col("run_id") == run_id)


MODEL_SCHEMA = ("kind STRING, epoch INT, layer INT, out_idx INT, weights ARRAY<DOUBLE>, bias DOUBLE, "
                "version BIGINT, run_id STRING")


def saved_models(spark: SparkSession, location: str) -> DataFrame:
    """``run_id, kind, epoch, layer, out_idx, weights, bias`` of the latest saved version of every run."""
    rows = spark.read.schema(MODEL_SCHEMA).parquet(location)
    latest = rows.groupBy("run_id").agg(F.max("version").alias("version"))
    return (rows.join(latest, ["run_id", "version"])
            .select("run_id", "kind", "epoch", "layer", "out_idx", "weights", "bias"))


# The four set-ups: (run name, optimiser, update every layer).
GRID = (("all_sgd", "sgd", True), ("all_adam", "adam", True), ("head_sgd", "sgd", False), ("head_adam", "adam", False))


def experiment_grid(spark: SparkSession, data_dir: str, checkpoint: str = "ckpt-mlp-b", epochs: int = 50,
                    seed: int = 123, batch_size: int = 128, location: str | None = None) -> DataFrame:
    """Run the four set-ups from one saved model and return their per-epoch histories.

    The rows and their batches are kept in memory and shared by the four runs; each run's
    history rows are appended to the history table.
    """
    location = location or new_location(spark, "experiment_grid")
    layers = saved_model(spark, data_dir, checkpoint)
    for layer in layers[:-1]:
        layer.trainable = False
    feats = _features(spark, data_dir)
    table = training.training_table(training.training_rows(feats), training.training_rows(feats, "test"), epochs, seed, batch_size)
    writer = training.BackgroundAppends()

    def run_one(run: str, opt_name: str, all_layers: bool) -> None:
        def record(r: training.EpochResult):
            writer.append(spark.createDataFrame([(run, r.epoch, r.train_loss, r.test_loss, r.test_accuracy)],
                                                "run STRING, " + HISTORY_SCHEMA), f"{location}/history")
        training.fit(table, layers, training.optimizer(opt_name), epochs, update_frozen=all_layers, on_epoch=record)

    try:
        # The runs are independent, so their epochs run side by side where there are cores for it.
        with ThreadPoolExecutor(max_workers=len(GRID)) as pool:
            for f in [pool.submit(run_one, *g) for g in GRID]:
                f.result()
    finally:
        writer.close()
        table.rows.unpersist()
    return spark.read.parquet(f"{location}/history")


def training_histograms(spark: SparkSession, data_dir: str, checkpoint: str = "ckpt-mlp-b", optimizer: str = "sgd", epochs: int = 50,
                        seed: int = 123, batch_size: int = 128, bins: int = 20, location: str | None = None) -> DataFrame:
    """Train every layer and report how each layer's weights and gradients were distributed along the way.

    They are stored at ``location`` as training goes on, for the first and then every
    hundredth batch of each epoch: the weights before that batch's update and the gradient
    of its mean loss. Biases are left out.
    """
    location = location or new_location(spark, "snapshots")
    _train(spark, data_dir, checkpoint, optimizer, epochs, seed, batch_size, snapshots=location)
    keys = ["epoch", "batch_id", "layer", "kind"]
    values = training.read_snapshots(spark, location).select(*keys, F.explode("values").alias("v"))
    return evaluation.histograms(values, keys, bins)


def feature_classifier(spark: SparkSession, data_dir: str, max_iter: int = 100, reg: float = 0.01) -> DataFrame:
    """Train a ten-class classifier on the training features and predict every held-out row.

    Multinomial logistic regression from MLlib, trained on labelled training rows
    only; test labels are never read for fitting.
    """
    feats = _features(spark, data_dir).filter(model.has_features())
    train = (feats.filter((F.col("split") == "train") & F.col("label").isNotNull())
             .select(array_to_vector("features").alias("x"), F.col("label").cast("double").alias("y")))
    lr = LogisticRegression(featuresCol="x", labelCol="y", maxIter=max_iter, regParam=reg, family="multinomial")
    fitted = lr.fit(train)
    test = feats.filter(F.col("split") == "test").select("id", array_to_vector("features").alias("x"))
    return fitted.transform(test).select("id", F.col("prediction").cast("int").alias("prediction"))



def trained_model_report(spark: SparkSession, data_dir: str, checkpoint: str = "ckpt-zero", optimizer: str = "sgd",
                         epochs: int = 50, seed: int = 123) -> DataFrame:
    """Train, save the best and the last model, and report how each, read back, confuses the test rows' classes.

    There are no rows for a best model if no epoch got a test row right.
    """
    saved = checkpoint_sink(spark, data_dir, checkpoint, optimizer, epochs, seed)
    test = training.training_rows(_features(spark, data_dir), "test")
    classes = read_table(spark, data_dir, "classes")
    reports = []
    for kind, run_id in sorted(saved.select("kind", "run_id").distinct().collect()):
        scored = model.score(test, model.load_model(saved.filter(F.col("kind") == kind), run_id))
        predicted = scored.select("label", model.predicted_class(F.col("logits")).alias("prediction"))
        reports.append(evaluation.confusion_counts(predicted, classes).select(F.lit(kind).alias("kind"), "*"))
    return reduce(DataFrame.unionByName, reports)


def picture_classifier(spark: SparkSession, data_dir: str, max_iter: int = 100, reg: float = 0.01,
                       location: str | None = None) -> DataFrame:
    """Learn the ten classes from the training pictures and predict the class of every valid test picture.

    Multinomial logistic regression on coarse colour grids of the pictures. The fitted
    model is saved at ``location`` and predicts as read back.
    """
    location = location or new_location(spark, "picture_classifier")
    pictures = read_table(spark, data_dir, "images").filter(images.payload_fault().isNull())
    train = (pictures.filter((F.col("split") == "train") & F.col("label").between(0, images.N_CLASSES - 1))
             .select(array_to_vector(images.coarse_pixels("pixels")).alias("x"), F.col("label").cast("double").alias("y")))
    LogisticRegression(featuresCol="x", labelCol="y", maxIter=max_iter, regParam=reg, family="multinomial").fit(train).save(location)
    test = pictures.filter(F.col("split") == "test").select("id", array_to_vector(images.coarse_pixels("pixels")).alias("x"))
    return (LogisticRegressionModel.load(location).transform(test)
            .select("id", F.col("prediction").cast("int").alias("prediction")))
