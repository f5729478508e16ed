"""Picture, scoring and evaluation jobs over a data folder.

Tables used: ``images`` (pixels), ``image_features`` (512 backbone outputs per
picture), ``classes`` (names), ``head_checkpoint`` (saved model parameters).
Each job takes ``(spark, data_dir, ...parameters)`` and returns a DataFrame.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import batching, evaluation, images, model
from quarry.sources.tables import read_table
from quarry.storage import new_location

DEFAULT_CHECKPOINT = "ckpt-linear-a"


def _images(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "images")


def _valid(spark, data_dir) -> DataFrame:
    return images.valid_pictures(_images(spark, data_dir))


def _train_pictures(spark, data_dir) -> DataFrame:
    return images.valid_pictures(_images(spark, data_dir).filter(F.col("split") == "train"))


# ------------------------------------------------------------------ pictures


def labelled_scan(spark: SparkSession, data_dir: str, split: str = "train", location: str | None = None) -> DataFrame:
    """Valid pictures of one split; invalid ones are written to a quarantine with a reason."""
    rows = _images(spark, data_dir).filter(F.col("split") == split)
    location = location or new_location(spark, f"image_quarantine_{split}")
    images.quarantined_pictures(rows).write.parquet(location)
    return images.valid_pictures(rows)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pictures per split and class, zeros included."""
    return images.label_counts(_valid(spark, data_dir), read_table(spark, data_dir, "classes"))


def random_crop(spark: SparkSession, data_dir: str, seed: int = 123, epoch: int = 0, padding: int = 4) -> DataFrame:
    """Training pictures padded and cut at a hashed offset."""
    return images.random_crop(_train_pictures(spark, data_dir), seed, epoch, padding)


def random_flip(spark: SparkSession, data_dir: str, seed: int = 123, epoch: int = 0) -> DataFrame:
    """Training pictures, about half mirrored left to right."""
    return images.random_flip(_train_pictures(spark, data_dir), seed, epoch)


def to_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pictures as 0..1 tensors in channel-height-width order."""
    return images.to_tensor(_valid(spark, data_dir))


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid picture tensors normalised per channel."""
    return images.normalize_channels(images.to_tensor(_valid(spark, data_dir)))


def prepare_images(spark: SparkSession, data_dir: str, seed: int = 123, epoch: int = 0) -> DataFrame:
    """One epoch's normalised tensors, training rows augmented."""
    return images.prepare_images(_valid(spark, data_dir), seed, epoch)


# ------------------------------------------------------------------ batches


def _usable(spark, data_dir, split) -> DataFrame:
    f = read_table(spark, data_dir, "image_features")
    return f.filter((F.col("split") == split) & F.col("label").isNotNull() & model.has_features())


def shuffled_batches(spark: SparkSession, data_dir: str, epochs: int = 50, seed: int = 123,
                     batch_size: int = 128) -> DataFrame:
    """Training rows in batches of 128, reshuffled every epoch."""
    return batching.shuffled_batches(_usable(spark, data_dir, "train").select("id"), epochs, seed, batch_size)


def ordered_batches(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Test rows in batches of 100 in id order."""
    return batching.ordered_batches(_usable(spark, data_dir, "test").select("id"), batch_size)


# ------------------------------------------------------------------ scoring


def saved_model(spark: SparkSession, data_dir: str, checkpoint: str) -> list[model.Layer]:
    return model.load_model(read_table(spark, data_dir, "head_checkpoint"), checkpoint)


def _scored(spark, data_dir, checkpoint, split: str | None = None) -> DataFrame:
    """Feature rows with class scores; with ``split``, only its labelled rows are scored."""
    layers = saved_model(spark, data_dir, checkpoint)
    width = layers[0].weights.shape[1]
    feats = read_table(spark, data_dir, "image_features").filter(F.size("features") == width)
    if split is not None:
        feats = feats.filter((F.col("split") == split) & F.col("label").isNotNull())
    return model.score(feats.select("id", "split", "label", "features"), layers).drop("features")


def score_logits(spark: SparkSession, data_dir: str, checkpoint: str = DEFAULT_CHECKPOINT) -> DataFrame:
    """Class scores of a saved model for every feature row."""
    return _scored(spark, data_dir, checkpoint)


def predict_class(spark: SparkSession, data_dir: str, checkpoint: str = DEFAULT_CHECKPOINT,
                  split: str | None = None) -> DataFrame:
    """Predicted class of every feature row, or of the labelled rows of one split."""
    return _scored(spark, data_dir, checkpoint, split).select(
        "id", "split", "label", model.predicted_class(F.col("logits")).alias("prediction"))


def cross_entropy(spark: SparkSession, data_dir: str, checkpoint: str = DEFAULT_CHECKPOINT) -> DataFrame:
    """Softmax cross-entropy of every labelled feature row."""
    s = _scored(spark, data_dir, checkpoint).filter(
        F.col("label").isNotNull() & ~F.exists("logits", lambda v: F.isnan(v)))
    return s.select("id", "split", "label", model.softmax_loss(F.col("logits"), F.col("label")).alias("loss"))


def _test_predictions(spark, data_dir, checkpoint) -> DataFrame:
    return predict_class(spark, data_dir, checkpoint, "test")


def accuracy(spark: SparkSession, data_dir: str, checkpoint: str = DEFAULT_CHECKPOINT,
             split: str = "test") -> DataFrame:
    """Correct rows, rows and accuracy of a saved model on one split."""
    p = predict_class(spark, data_dir, checkpoint, split)
    return evaluation.accuracy(p).select(F.lit(checkpoint).alias("checkpoint"), F.lit(split).alias("split"), "*")


def example_predictions(spark: SparkSession, data_dir: str, checkpoint: str = DEFAULT_CHECKPOINT,
                        batches: int = 10) -> DataFrame:
    """First row of each of the first test batches, captioned with predicted and true class."""
    b = batching.ordered_batches(_usable(spark, data_dir, "test").select("id"))
    first = b.filter((F.col("pos_in_batch") == 0) & (F.col("batch_id") < batches))
    p = _test_predictions(spark, data_dir, checkpoint).select("id", "label", "prediction")
    return evaluation.captions(first.join(p, "id").select("batch_id", "id", "label", "prediction"))


def _confusion_rows(spark, data_dir, checkpoint) -> DataFrame:
    return _test_predictions(spark, data_dir, checkpoint).filter(F.col("prediction").isNotNull())


def confusion_counts(spark: SparkSession, data_dir: str, checkpoint: str = DEFAULT_CHECKPOINT) -> DataFrame:
    """Test rows per actual and predicted class, with names, zeros included."""
    return evaluation.confusion_counts(_confusion_rows(spark, data_dir, checkpoint),
                                       read_table(spark, data_dir, "classes"))


def confusion_matrix(spark: SparkSession, data_dir: str, checkpoint: str = DEFAULT_CHECKPOINT) -> DataFrame:
    """Dense confusion matrix of the test rows."""
    return evaluation.confusion_matrix(_confusion_rows(spark, data_dir, checkpoint),
                                       read_table(spark, data_dir, "classes"))


def per_class_accuracy(spark: SparkSession, data_dir: str, checkpoint: str = DEFAULT_CHECKPOINT) -> DataFrame:
    """Rows, correct rows, recall and precision per class on the test rows."""
    return evaluation.per_class_accuracy(_confusion_rows(spark, data_dir, checkpoint),
                                         read_table(spark, data_dir, "classes"))


def parameter_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of each saved layer's weights."""
    return evaluation.parameter_histograms(read_table(spark, data_dir, "head_checkpoint"), bins)


# ------------------------------------------------------------------ run logs


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per run and epoch from the logged batch losses."""
    return evaluation.epoch_loss(read_table(spark, data_dir, "run_metrics"))


def progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periodic training progress lines of every run."""
    return evaluation.progress_log(read_table(spark, data_dir, "run_metrics"),
                                   read_table(spark, data_dir, "run_configs"))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Improving epochs and the best epoch of every run."""
    return evaluation.best_epoch(read_table(spark, data_dir, "run_metrics"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per configured run."""
    return evaluation.run_summary(read_table(spark, data_dir, "run_metrics"),
                                  read_table(spark, data_dir, "run_configs"))


def run_history_build(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Bring the stored history table up to date with each run's per-epoch history and return it."""
    location = location or new_location(spark, "run_history")
    history = evaluation.run_history(read_table(spark, data_dir, "run_metrics"),
                                     read_table(spark, data_dir, "run_configs"))
    append_history(spark, location, history, ["run_id", "epoch"])
    return read_history(spark, location, history.schema, ["run_id", "epoch"])


def read_history(spark: SparkSession, location: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest stored row of every key."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.LongType())])).parquet(location)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*schema.names), "version").alias("row"))
    return latest.select("row.*")


def append_history(spark: SparkSession, location: str, rows: DataFrame, keys: list[str]) -> int:
    """Append the rows that the stored table lacks or has with other values; returns how many were added."""
    versioned = rows.withColumn("version", F.lit(time.time_ns()))
    versioned.limit(0).write.mode("append").parquet(location)  # makes the folder on the first call
    stored = read_history(spark, location, rows.schema, keys)
    new = versioned.join(stored, [versioned[c].eqNullSafe(stored[c]) for c in rows.columns], "left_anti").persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(location)
    finally:
        new.unpersist()
    return n


def label_names(spark: SparkSession, data_dir: str, checkpoint: str = DEFAULT_CHECKPOINT) -> DataFrame:
    """Predictions of a saved model with the names of the true and the predicted class.

    The class table is small and fixed in size (one row per class), so it is broadcast.
    """
    names = F.broadcast(read_table(spark, data_dir, "classes").dropDuplicates(["label"]))
    preds = predict_class(spark, data_dir, checkpoint)
    return (preds.join(names.select("label", F.col("name").alias("label_name")), "label", "left")
            .join(names.select(F.col("label").alias("prediction"), F.col("name").alias("prediction_name")),
                  "prediction", "left")
            .select("id", "split", "label", "prediction", "label_name", "prediction_name"))


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and standard deviation of each colour channel over the training pictures."""
    return images.channel_statistics(_train_pictures(spark, data_dir))


def setup_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set-ups compared over all recorded runs."""
    return evaluation.setup_comparison(run_summary(spark, data_dir))
