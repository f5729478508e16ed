"""Dense models over a feature column: scoring, loss, prediction and batch gradients.

A model is a short list of dense layers ``(W, b)``; every layer but the last is
followed by ``max(0, .)``. Parameters are small and live on the driver; data rows
never leave the executors. Matrix products run in Arrow batches on the executors
(``mapInArrow`` with NumPy), which is where a JVM array lambda would be slowest.
Losses and predictions over logits are native expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_WIDTH = 512


@dataclass
class Layer:
    weights: np.ndarray  # (outputs, inputs)
    bias: np.ndarray  # (outputs,)
    trainable: bool = True


def load_model(checkpoints: DataFrame, run_id: str) -> list[Layer]:
    """The layers of one saved model; repeated rows of a unit are copies and count once.

    The model's size is bounded by its layer shapes, not by the data, so it is
    collected to the driver.
    """
    if "trainable" not in checkpoints.columns:
        checkpoints = checkpoints.withColumn("trainable", F.lit(True))
    rows = (checkpoints.filter(F.col("run_id") == run_id)
            .dropDuplicates(["layer", "out_idx"])
            .select("layer", "out_idx", "weights", "bias", "trainable").collect())
    if not rows:
        raise ValueError(f"no saved model named {run_id!r}")
    layers = []
    for layer in sorted({r["layer"] for r in rows}):
        units = sorted((r for r in rows if r["layer"] == layer), key=lambda r: r["out_idx"])
        layers.append(Layer(np.array([u["weights"] for u in units], dtype=np.float64),
                            np.array([u["bias"] for u in units], dtype=np.float64),
                            all(u["trainable"] for u in units)))
    return layers


def model_frame(spark: SparkSession, layers: list[Layer]) -> DataFrame:
    """``layer, out_idx, weights, bias`` rows of a model."""
    rows = [(li, j, [float(v) for v in layer.weights[j]], float(layer.bias[j]))
            for li, layer in enumerate(layers) for j in range(layer.weights.shape[0])]
    return spark.createDataFrame(rows, "layer INT, out_idx INT, weights ARRAY<DOUBLE>, bias DOUBLE")


def forward(layers: list[Layer], x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Logits of the rows of ``x`` and the inputs of every layer."""
    inputs = []
    h = x
    for i, layer in enumerate(layers):
        inputs.append(h)
        h = h @ layer.weights.T + layer.bias
        if i < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h, inputs


def matrix(col: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column with ``width`` values each, as a float64 matrix."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(col), width)


def score(df: DataFrame, layers: list[Layer], features: str = "features") -> DataFrame:
    """``df`` plus ``logits ARRAY<DOUBLE>``; rows must hold exactly the model's input width."""
    width = layers[0].weights.shape[1]
    keep = [c for c in df.columns]
    out_schema = T.StructType([*df.schema.fields, T.StructField("logits", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = matrix(batch.column(features), width)
            with np.errstate(all="ignore"):
                z, _ = forward(layers, x)
            logits = pa.ListArray.from_arrays(
                pa.array(np.arange(0, z.size + 1, z.shape[1], dtype=np.int32)), pa.array(z.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], logits],
                                             schema=pa.schema([*batch.schema, pa.field("logits", pa.list_(pa.float64()))]))
    return df.mapInArrow(run, out_schema)


def predicted_class(logits: Column) -> Column:
    """0-based index of the first largest logit; NULL when a logit is NaN."""
    return F.when(~F.exists(logits, lambda v: F.isnan(v)),
                  (F.array_position(logits, F.array_max(logits)) - 1).cast("int"))


def softmax_loss(logits: Column, label: Column) -> Column:
    """Cross-entropy ``m + ln(sum(exp(z - m))) - z[label]`` with ``m = max(z)``; stays finite."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    return lse - F.get(logits, label.cast("int"))


def has_features(width: int = FEATURE_WIDTH, features: str = "features") -> Column:
    """Rows whose feature array has ``width`` values and no NaN."""
    f = F.col(features)
    return (F.size(f) == width) & ~F.exists(f, lambda v: F.isnan(v))


def loss_gradients(layers: list[Layer], x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Loss gradients summed over the rows of ``x``, layer by layer, weights before bias, and the summed loss."""
    z, inputs = forward(layers, x)
    m = z.max(axis=1, keepdims=True)
    e = np.exp(z - m)
    s = e.sum(axis=1, keepdims=True)
    rows = np.arange(len(y))
    loss = float((m[:, 0] + np.log(s[:, 0]) - z[rows, y]).sum())
    delta = e / s
    delta[rows, y] -= 1.0
    grads = []
    for i in range(len(layers) - 1, -1, -1):
        grads += [delta.sum(axis=0), (delta.T @ inputs[i]).ravel()]
        if i > 0:
            delta = (delta @ layers[i].weights) * (inputs[i] > 0)
    return np.concatenate(grads[::-1]), loss


def row_losses(layers: list[Layer], x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's loss, and whether its first largest logit is its label (never with a NaN)."""
    with np.errstate(all="ignore"):
        z, _ = forward(layers, x)
        m = z.max(axis=1, keepdims=True)
        loss = m[:, 0] + np.log(np.exp(z - m).sum(axis=1)) - z[np.arange(len(y)), y]
    return loss, ~np.isnan(z).any(axis=1) & (z.argmax(axis=1) == y)


def split_parameters(layers: list[Layer], flat: np.ndarray) -> list[np.ndarray]:
    """``flat`` cut into the shapes of every layer's weights and bias."""
    shapes = [part.shape for layer in layers for part in (layer.weights, layer.bias)]
    ends = np.cumsum([math.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)]


def gradient_sums(df: DataFrame, layers: list[Layer], features: str = "features",
                  label: str = "label") -> tuple[list[tuple[np.ndarray, np.ndarray]], float, int]:
    """Summed loss gradients of every layer (weights, bias) over the rows of ``df``, the summed loss and the row count.

    Each task adds up its rows' gradients in NumPy and emits one row of sums; the
    driver adds the per-task rows (their number is bounded by the task count, not
    by the data). Divide by the count for batch means.
    """
    width = layers[0].weights.shape[1]

    def run(batches):
        total, loss, rows = 0.0, 0.0, 0
        for batch in batches:
            if batch.num_rows:
                y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.int64)
                own, own_loss = loss_gradients(layers, matrix(batch.column(features), width), y)
                total, loss, rows = total + own, loss + own_loss, rows + len(y)
        if rows:
            yield pa.RecordBatch.from_pydict({"g": [total.tolist()], "loss": [loss], "n": [rows]})

    parts = df.select(features, label).mapInArrow(run, "g ARRAY<DOUBLE>, loss DOUBLE, n BIGINT").collect()
    total = sum((np.asarray(r["g"]) for r in parts), np.zeros(sum(p.size for layer in layers for p in (layer.weights, layer.bias))))
    grads = split_parameters(layers, total)
    return list(zip(grads[::2], grads[1::2])), sum(r["loss"] for r in parts), sum(r["n"] for r in parts)


def apply_layers(df: DataFrame, layers: list[Layer], features: str = "features") -> DataFrame:
    """``df`` with ``features`` replaced by the output of ``layers``, each followed by ``max(0, .)``.

    Used to push rows once through layers that training keeps fixed.
    """
    width = layers[0].weights.shape[1]
    keep = [c for c in df.columns if c != features]
    out_schema = T.StructType([*[f for f in df.schema.fields if f.name != features],
                               T.StructField(features, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            h = matrix(batch.column(features), width)
            with np.errstate(all="ignore"):
                for layer in layers:
                    h = np.maximum(h @ layer.weights.T + layer.bias, 0.0)
            out = pa.ListArray.from_arrays(
                pa.array(np.arange(0, h.size + 1, h.shape[1], dtype=np.int32)), pa.array(h.ravel()))
            cols = [batch.column(c) for c in keep] + [out]
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(
                [batch.schema.field(c) for c in keep] + [pa.field(features, pa.list_(pa.float64()))]))
    return df.mapInArrow(run, out_schema)
