"""Evaluation of predictions and of logged training runs.

Prediction reports take any frame with ``label`` and ``prediction`` columns,
whichever model produced it. Run reports read the tracker's raw scalar log
(``run_id, epoch, batch_idx, metric, value, batch_rows, logged_at``), where a
delivery may be repeated and a resumed run may log an epoch again later: for each
``(run_id, epoch, batch_idx, metric)`` only the latest ``logged_at`` counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLASS_IDS = tuple(range(10))


# ------------------------------------------------------------------ predictions


def accuracy(preds: DataFrame) -> DataFrame:
    """One row ``correct, total, accuracy_pct``; a NULL prediction is wrong."""
    return preds.agg(
        F.count_if(F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))).alias("correct"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("accuracy_pct", F.when(F.col("total") > 0, 100.0 * F.col("correct") / F.col("total")))


def confusion_counts(preds: DataFrame, classes: DataFrame) -> DataFrame:
    """``label, prediction, label_name, prediction_name, n`` for every pair of classes, zeros included."""
    counts = preds.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    cls = classes.dropDuplicates(["label"]).select("label", "name")
    # Every pair of class labels, by exploding the (small) class list twice.
    labels = cls.agg(F.collect_list(F.struct("label", "name")).alias("all"))
    grid = (labels.select(F.explode("all").alias("a"), "all")
            .select("a", F.explode("all").alias("p"))
            .select(F.col("a.label").alias("label"), F.col("a.name").alias("label_name"),
                    F.col("p.label").alias("prediction"), F.col("p.name").alias("prediction_name")))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", "label_name", "prediction_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def confusion_matrix(preds: DataFrame, classes: DataFrame, class_ids=CLASS_IDS) -> DataFrame:
    """``label, name, p0 .. p9``: one row per actual class, one column per predicted class."""
    counts = preds.groupBy("label").pivot("prediction", list(class_ids)).agg(F.count(F.lit(1)))
    cls = classes.dropDuplicates(["label"]).select("label", "name")
    out = cls.join(counts, "label", "left")
    return out.select("label", "name",
                      *[F.coalesce(F.col(str(k)), F.lit(0)).cast("bigint").alias(f"p{k}") for k in class_ids])


def per_class_accuracy(preds: DataFrame, classes: DataFrame) -> DataFrame:
    """``label, name, total, correct, predicted, recall_pct, precision_pct`` per class."""
    by_label = preds.groupBy("label").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    by_pred = preds.groupBy(F.col("prediction").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    cls = classes.dropDuplicates(["label"]).select("label", "name")
    out = cls.join(by_label, "label", "left").join(by_pred, "label", "left").fillna(0, ["total", "correct", "predicted"])
    return out.select(
        "label", "name", F.col("total").cast("bigint"), F.col("correct").cast("bigint"),
        F.col("predicted").cast("bigint"),
        F.when(F.col("total") > 0, 100.0 * F.col("correct") / F.col("total")).alias("recall_pct"),
        F.when(F.col("predicted") > 0, 100.0 * F.col("correct") / F.col("predicted")).alias("precision_pct"))


def captions(first_rows: DataFrame) -> DataFrame:
    """Adds ``caption`` = ``Pred: P Truth: T`` (``NULL`` written for a missing value)."""
    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
    return first_rows.withColumn("caption", F.concat(F.lit("Pred: "), txt("prediction"),
                                                    F.lit(" Truth: "), txt("label")))


# ------------------------------------------------------------------ run logs


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """One row per ``(run_id, epoch, batch_idx, metric)``: the value logged last."""
    return metrics.groupBy("run_id", "epoch", "batch_idx", "metric").agg(
        F.max_by("value", "logged_at").alias("value"),
        F.max_by("batch_rows", "logged_at").alias("batch_rows"))


def epoch_loss(metrics: DataFrame) -> DataFrame:
    """``run_id, epoch, batches, loss, weighted_loss`` from the batch losses."""
    b = latest_metrics(metrics.filter(F.col("metric") == "train_batch_loss")).filter(F.col("value").isNotNull())
    return b.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("batches"), F.avg("value").alias("loss"),
        (F.sum(F.col("value") * F.col("batch_rows")) / F.sum("batch_rows")).alias("weighted_loss"))


def progress_log(metrics: DataFrame, configs: DataFrame) -> DataFrame:
    """The periodic progress lines: batches whose index is a multiple of the run's log interval."""
    b = latest_metrics(metrics.filter(F.col("metric") == "train_batch_loss"))
    cfg = configs.select("run_id", "log_interval", "train_rows", "train_batch_size")
    return (b.join(cfg, "run_id")
            .filter(F.col("batch_idx") % F.col("log_interval") == 0)
            .select("run_id", "epoch", "batch_idx", F.col("value").alias("loss"),
                    (F.col("batch_idx").cast("bigint") * F.col("batch_rows")).alias("rows_seen"),
                    F.col("train_rows").cast("bigint").alias("dataset_rows"),
                    (100.0 * F.col("batch_idx") / F.ceil(F.col("train_rows") / F.col("train_batch_size"))).alias("pct")))


def best_epoch(metrics: DataFrame) -> DataFrame:
    """``run_id, epoch, test_accuracy, improved, is_best``.

    An epoch improves when its accuracy is above 0 and above every earlier one;
    NULL and NaN neither improve nor raise the bar. The best epoch is the last
    improving one, so ties keep the earliest. Windows are per run, over one row
    per epoch.
    """
    acc = (latest_metrics(metrics.filter(F.col("metric") == "test_accuracy"))
           .select("run_id", "epoch", F.col("value").alias("test_accuracy")))
    usable = F.when(F.col("test_accuracy").isNotNull() & ~F.isnan("test_accuracy"), F.col("test_accuracy"))
    w = Window.partitionBy("run_id").orderBy("epoch")
    bar = F.greatest(F.lit(0.0), F.coalesce(
        F.max(usable).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    marked = acc.withColumn("improved", F.coalesce(usable > bar, F.lit(False)))
    last = F.max(F.when(F.col("improved"), F.col("epoch"))).over(Window.partitionBy("run_id"))
    return marked.withColumn("is_best", F.coalesce(F.col("epoch") == last, F.lit(False)))


def run_history(metrics: DataFrame, configs: DataFrame) -> DataFrame:
    """One row per configured run and epoch with metrics: train loss, test loss and accuracy."""
    latest = latest_metrics(metrics)
    per_epoch = latest.groupBy("run_id", "epoch").agg(
        F.avg(F.when(F.col("metric") == "train_batch_loss", F.col("value"))).alias("train_loss"),
        F.max_by(F.col("value"), F.when(F.col("metric") == "test_loss", F.lit(1))).alias("_tl"),
        F.count_if(F.col("metric") == "test_loss").alias("_ntl"),
        F.max_by(F.col("value"), F.when(F.col("metric") == "test_accuracy", F.lit(1))).alias("_ta"),
        F.count_if(F.col("metric") == "test_accuracy").alias("_nta"))
    cfg = configs.select("run_id", F.lower("optimizer").alias("optimizer"), "learning_rate", "momentum",
                         "full_finetune")
    return (per_epoch.join(cfg, "run_id")
            .select("run_id", F.col("epoch").cast("int"), "optimizer", "learning_rate", "momentum",
                    "full_finetune", "train_loss",
                    F.when(F.col("_ntl") > 0, F.col("_tl")).alias("test_loss"),
                    F.when(F.col("_nta") > 0, F.col("_ta")).alias("test_accuracy")))


def run_summary(metrics: DataFrame, configs: DataFrame) -> DataFrame:
    """One line per configured run: set-up, progress, last and best accuracy, divergence."""
    best = best_epoch(metrics)
    per_run = best.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs_logged"),
        F.max("epoch").alias("last_epoch"),
        F.max_by("test_accuracy", "epoch").alias("last_accuracy"),
        F.max(F.when(F.col("is_best"), F.col("epoch"))).alias("best_epoch"),
        F.max(F.when(F.col("is_best"), F.col("test_accuracy"))).alias("best_accuracy"))
    losses = latest_metrics(metrics.filter(F.col("metric") == "train_batch_loss"))
    diverged = losses.groupBy("run_id").agg(F.bool_or(F.isnan("value")).alias("diverged"))
    cfg = configs.select("run_id", F.lower("optimizer").alias("optimizer"), "full_finetune")
    return (cfg.join(per_run, "run_id", "left").join(diverged, "run_id", "left")
            .select("run_id", "optimizer", "full_finetune",
                    F.coalesce("epochs_logged", F.lit(0)).cast("bigint").alias("epochs_logged"),
                    F.col("last_epoch").cast("int"), "last_accuracy", F.col("best_epoch").cast("int"),
                    "best_accuracy", F.coalesce("diverged", F.lit(False)).alias("diverged")))


def parameter_histograms(checkpoints: DataFrame, bins: int = 20) -> DataFrame:
    """``run_id, layer, bin, bin_lo, bin_hi, n``: equal-width histograms of each layer's weights."""
    units = checkpoints.dropDuplicates(["run_id", "layer", "out_idx"])
    return histograms(units.select("run_id", "layer", F.explode("weights").alias("v")), ["run_id", "layer"], bins)


def histograms(values: DataFrame, keys: list[str], bins: int = 20) -> DataFrame:
    """``*keys, bin, bin_lo, bin_hi, n``: how the values ``v`` of each key spread from its smallest to its largest."""
    ranges = values.groupBy(*keys).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = (values.join(ranges, keys)
              .withColumn("bin", F.when(F.col("w") > 0, F.least(
                  F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1))).otherwise(0).cast("int"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = ranges.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(binned, [*keys, "bin"], "left")
            .select(*keys, "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def setup_comparison(runs: DataFrame) -> DataFrame:
    """Per optimiser and extent of training: runs, diverged runs, mean and top best accuracy, and the top run.

    ``runs`` are the rows of :func:`run_summary`; equal accuracies go to the smaller run id.
    """
    return runs.groupBy("optimizer", "full_finetune").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("diverged").alias("diverged_runs"),
        F.avg("best_accuracy").alias("mean_best_accuracy"), F.max("best_accuracy").alias("top_accuracy"),
        F.min(F.when(F.col("best_accuracy").isNotNull(), F.struct(-F.col("best_accuracy"), F.col("run_id").alias("run_id"))))
        .getField("run_id").alias("top_run_id"))
