"""Picture validation and per-epoch augmentation.

Pictures are ``pixels ARRAY<INT>`` in height-width-channel order (index
``(W*y + x)*C + c``). Transforms work on whole Arrow batches: one array of places says
where every value comes from. Random choices are hashed per picture, epoch and purpose
(:mod:`quarry.functions.draws`), so they are the same on every retry.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from quarry.functions.draws import draw

SIZE = 32
CHANNELS = 3
N_PIXELS = SIZE * SIZE * CHANNELS
N_CLASSES = 10

# Per-channel means and standard deviations used to normalise picture tensors.
CHANNEL_MEANS = (0.4914, 0.4822, 0.4465)
CHANNEL_STDS = (0.2023, 0.1994, 0.2010)


def reject_reason() -> Column:
    """Why a picture row is invalid, NULL when it is valid."""
    return (
        F.when(F.col("label").isNull(), F.lit("no label"))
        .when(~F.col("label").between(0, N_CLASSES - 1), F.lit("label outside 0 to 9"))
        .otherwise(payload_fault())
    )


def payload_fault() -> Column:
    """What is wrong with a row's picture, whatever its label; NULL when nothing is."""
    px = F.col("pixels")
    in_range = F.coalesce(F.forall(px, lambda v: v.between(0, 255)), F.lit(False))
    return (
        F.when((F.col("height") != SIZE) | (F.col("width") != SIZE) | (F.col("channels") != CHANNELS),
              F.lit("not a 32 x 32 x 3 picture"))
        .when(F.coalesce(F.size(px), F.lit(-1)) != N_PIXELS, F.lit("wrong number of pixel values"))
        .when(~in_range, F.lit("pixel value outside 0 to 255"))
    )


def valid_pictures(images: DataFrame) -> DataFrame:
    """``id, split, label, pixels`` of the valid pictures."""
    return images.filter(reject_reason().isNull()).select("id", "split", "label", "pixels")


def quarantined_pictures(images: DataFrame) -> DataFrame:
    """``id, split, reason`` of the invalid pictures."""
    return images.select("id", "split", reject_reason().alias("reason")).filter(F.col("reason").isNotNull())


#: Pictures that NumPy works on at a time.
SLICE = 256
_PLACES = np.arange(N_PIXELS).reshape(SIZE, SIZE, CHANNELS)
_MIRRORED = _PLACES[:, ::-1].ravel()
_CHANNEL_FIRST = _PLACES.transpose(2, 0, 1).ravel()


def _each_picture(pixels: pa.Array, dtype, change: Callable[[np.ndarray, slice], np.ndarray]) -> pa.Array:
    """``change`` applied to all pictures of a batch (rows of ``N_PIXELS`` values), some at a time."""
    values = pixels.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_PIXELS)
    out = np.empty(values.shape, dtype)
    for at in range(0, len(values), SLICE):
        part = slice(at, at + SLICE)
        out[part] = change(values[part], part)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * N_PIXELS), pa.array(out.ravel()))


def _windows(pictures: np.ndarray, dy: np.ndarray, dx: np.ndarray, padding: int) -> np.ndarray:
    """Windows of the zero-padded pictures: one array of places, shifted by each picture's offset."""
    width = SIZE + 2 * padding
    padded = np.zeros((len(pictures), width, width, CHANNELS), pictures.dtype)
    padded[:, padding:padding + SIZE, padding:padding + SIZE] = pictures.reshape(-1, SIZE, SIZE, CHANNELS)
    first = np.arange(padded[0].size).reshape(width, width, CHANNELS)[:SIZE, :SIZE].ravel() if len(pictures) else np.zeros(0, int)
    return np.take_along_axis(padded.reshape(len(pictures), -1), first + ((dy * width + dx) * CHANNELS)[:, None], axis=1)


def _cropped(padding: int):
    @F.arrow_udf(ArrayType(IntegerType()))
    def cropped(pixels: pa.Array, dy: pa.Array, dx: pa.Array) -> pa.Array:
        dy, dx = dy.to_numpy(), dx.to_numpy()
        return _each_picture(pixels, np.int32, lambda p, part: _windows(p, dy[part], dx[part], padding))
    return cropped


@F.arrow_udf(ArrayType(IntegerType()))
def flip_pixels(pixels: pa.Array, flipped: pa.Array) -> pa.Array:
    """Pictures mirrored left to right where ``flipped`` is set."""
    chosen = flipped.to_numpy(zero_copy_only=False).astype(bool)
    return _each_picture(pixels, np.int32, lambda p, part: np.where(chosen[part, None], p[:, _MIRRORED], p))


@F.arrow_udf(ArrayType(DoubleType()))
def _tensor(pixels: pa.Array) -> pa.Array:
    return _each_picture(pixels, np.float64, lambda p, _: p[:, _CHANNEL_FIRST] / 255.0)


def _normalised(tensors: np.ndarray) -> np.ndarray:
    means, deviations = (np.repeat(values, SIZE * SIZE) for values in (CHANNEL_MEANS, CHANNEL_STDS))
    return (tensors - means) / deviations


@F.arrow_udf(ArrayType(DoubleType()))
def normalize_tensor(tensors: pa.Array) -> pa.Array:
    """Each channel shifted by its mean and divided by its deviation."""
    return _each_picture(tensors, np.float64, lambda t, _: _normalised(t))


def _prepared(padding: int):
    @F.arrow_udf(ArrayType(DoubleType()))
    def prepared(pixels: pa.Array, dy: pa.Array, dx: pa.Array, flipped: pa.Array) -> pa.Array:
        dy, dx, chosen = dy.to_numpy(), dx.to_numpy(), flipped.to_numpy(zero_copy_only=False).astype(bool)

        def change(pictures: np.ndarray, part: slice) -> np.ndarray:
            window = _windows(pictures, dy[part], dx[part], padding)
            return _normalised(np.where(chosen[part, None], window[:, _MIRRORED], window)[:, _CHANNEL_FIRST] / 255.0)
        return _each_picture(pixels, np.float64, change)
    return prepared


def crop_offsets(seed: int, epoch: int, padding: int = 4) -> tuple[Column, Column]:
    span = 2 * padding + 1
    return ((draw(seed, epoch, "crop_row", F.col("id")) % span).cast("int"),
            (draw(seed, epoch, "crop_col", F.col("id")) % span).cast("int"))


def flip_draw(seed: int, epoch: int) -> Column:
    return (draw(seed, epoch, "flip", F.col("id")) % 2) == 1


def random_crop(pictures: DataFrame, seed: int = 123, epoch: int = 0, padding: int = 4) -> DataFrame:
    """``id, dy, dx, pixels``: a 32 x 32 window of the zero-padded picture at a hashed offset."""
    dy, dx = crop_offsets(seed, epoch, padding)
    return pictures.withColumns({"dy": dy, "dx": dx}).select("id", "dy", "dx", _cropped(padding)("pixels", "dy", "dx").alias("pixels"))


def random_flip(pictures: DataFrame, seed: int = 123, epoch: int = 0) -> DataFrame:
    """``id, flipped, pixels``: about half the pictures mirrored left to right."""
    df = pictures.withColumn("flipped", flip_draw(seed, epoch))
    return df.select("id", "flipped", flip_pixels(F.col("pixels"), F.col("flipped")).alias("pixels"))


def to_tensor(pictures: DataFrame) -> DataFrame:
    """``id, split, label, tensor``: bytes scaled to 0..1 in channel-height-width order."""
    return pictures.select("id", "split", "label", _tensor("pixels").alias("tensor"))


def normalize_channels(tensors: DataFrame) -> DataFrame:
    """Each channel of ``tensor`` shifted by its mean and divided by its deviation."""
    return tensors.withColumn("tensor", normalize_tensor(F.col("tensor")))


def prepare_images(pictures: DataFrame, seed: int = 123, epoch: int = 0, padding: int = 4) -> DataFrame:
    """One epoch's input tensors: training rows cropped and flipped, then all rows scaled and normalised.

    All steps are one pass over the pictures. Padded pixels end as ``-mean/std``.
    """
    dy, dx = crop_offsets(seed, epoch, padding)
    is_train = F.col("split") == "train"
    moves = [F.when(is_train, dy).otherwise(F.lit(padding)), F.when(is_train, dx).otherwise(F.lit(padding)), is_train & flip_draw(seed, epoch)]
    return pictures.select("id", "split", "label", _prepared(padding)("pixels", *moves).alias("tensor"))


def label_counts(pictures: DataFrame, classes: DataFrame, splits=("train", "test")) -> DataFrame:
    """``split, label, name, n`` for every split and class, zeros included."""
    counts = pictures.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    grid = classes.dropDuplicates(["label"]).select(
        "label", "name", F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"))
    return (grid.join(counts, ["split", "label"], "left")
            .select("split", "label", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def channel_statistics(pictures: DataFrame) -> DataFrame:
    """``channel, mean, std`` over all pixel values of valid pictures, scaled to 0..1.

    Tasks send three exact integer sums per channel. Without pictures both values are NULL.
    """

    def summed(batches):
        for batch in batches:
            values = batch["pixels"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, CHANNELS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(CHANNELS, dtype=np.int32)), pa.array(np.full(CHANNELS, len(values))),
                 pa.array(values.sum(axis=0)), pa.array((values * values).sum(axis=0))], ["channel", "n", "total", "squares"])

    sums = (pictures.select("pixels").mapInArrow(summed, "channel INT, n BIGINT, total BIGINT, squares BIGINT")
            .groupBy("channel").agg(*(F.sum(c).cast("double").alias(c) for c in ("n", "total", "squares"))))
    channels = pictures.sparkSession.range(CHANNELS).select(F.col("id").cast("int").alias("channel"))
    mean = F.try_divide("total", "n")
    spread = F.sqrt(F.greatest(F.try_divide("squares", "n") - mean * mean, F.lit(0.0)))
    return channels.join(sums, "channel", "left").select(
        "channel", (mean / 255).alias("mean"), F.when(F.col("n") > 0, spread / 255).alias("std"))


@F.arrow_udf(ArrayType(DoubleType()))
def coarse_pixels(pixels: pa.Array) -> pa.Array:
    """Each picture as an 8 x 8 grid of mean colours, scaled to 0..1, as one flat array."""
    grid, cell = 8, SIZE // 8
    values = pixels.flatten().to_numpy(zero_copy_only=False).reshape(-1, grid, cell, grid, cell, CHANNELS)
    means = values.mean(axis=(2, 4)).reshape(len(pixels), -1) / 255
    return pa.ListArray.from_arrays(pa.array(np.arange(len(means) + 1, dtype=np.int32) * means.shape[1]), pa.array(means.ravel()))
