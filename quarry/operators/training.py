"""Mini-batch training of dense models on a feature column, one Spark job per epoch.

Training rows stay where they are: each task of a barrier stage holds a share of them and
goes through the epoch's batches in step with the others, exchanging summed gradients after
each batch. The driver keeps the parameters between epochs, so an epoch that is lost with an
executor starts again from there.
"""

from __future__ import annotations

import base64
import copy
import pickle
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import batching
from quarry.operators.model import Layer, apply_layers, has_features, loss_gradients, matrix, row_losses, split_parameters


class SGD:
    """SGD with momentum: ``v = momentum v + g``, ``w -= rate v``; no decay or schedule."""

    def __init__(self, rate: float = 0.001, momentum: float = 0.9):
        self.rate, self.momentum, self.v = rate, momentum, None

    def step(self, params: list[np.ndarray], grads: list[np.ndarray]) -> None:
        if self.v is None:
            self.v = [np.zeros_like(p) for p in params]
        for p, g, v in zip(params, grads, self.v):
            v *= self.momentum
            v += g
            p -= self.rate * v


class Adam:
    """Adam with bias correction (Kingma and Ba, 2015)."""

    def __init__(self, rate: float = 0.01, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8):
        self.rate, self.b1, self.b2, self.eps = rate, beta1, beta2, eps
        self.m = self.s = None
        self.t = 0

    def step(self, params: list[np.ndarray], grads: list[np.ndarray]) -> None:
        if self.m is None:
            self.m = [np.zeros_like(p) for p in params]
            self.s = [np.zeros_like(p) for p in params]
        self.t += 1
        for p, g, m, s in zip(params, grads, self.m, self.s):
            m *= self.b1
            m += (1 - self.b1) * g
            s *= self.b2
            s += (1 - self.b2) * g * g
            m_hat = m / (1 - self.b1 ** self.t)
            s_hat = s / (1 - self.b2 ** self.t)
            p -= self.rate * m_hat / (np.sqrt(s_hat) + self.eps)


def optimizer(name: str, rate: float | None = None, momentum: float = 0.9):
    name = name.lower()
    if name == "sgd":
        return SGD(0.001 if rate is None else rate, momentum)
    if name == "adam":
        return Adam(0.01 if rate is None else rate)
    raise ValueError(f"unknown optimiser {name!r}")


def training_rows(features: DataFrame, split: str = "train") -> DataFrame:
    """``id, label, features`` usable for training or testing: labelled, full width, no NaN."""
    return (features.filter((F.col("split") == split) & F.col("label").isNotNull() & has_features())
            .select("id", "label", "features"))


@dataclass
class EpochResult:
    epoch: int
    train_loss: float
    test_loss: float | None
    test_accuracy: float | None
    layers: list[Layer] = field(repr=False, default_factory=list)


# An exchange between tasks takes about a second, so a second task pays off only from this
# many rows of one batch on, or where one executor can't hold the table.
BATCH_ROWS_PER_TASK = 200_000
TABLE_ROWS_PER_TASK = 5_000_000
SNAPSHOT_SCHEMA = "epoch INT, batch_id INT, layer INT, kind STRING, values ARRAY<DOUBLE>"


@dataclass
class TrainingTable:
    """Rows to train and test on, kept in memory where the training tasks run.

    ``rows`` holds ``label, features``; ``batches``, the row's batch in every epoch (NULL for
    test rows); and ``share``, a test row's weight in the test loss.
    """

    rows: DataFrame
    steps: int
    tested: int


def training_table(train: DataFrame, test: DataFrame | None = None, epochs: int = 50, seed: int = 123,
                   batch_size: int = 128, test_batch_size: int = 100, tasks: int | None = None) -> TrainingTable:
    """Deal ``id, label, features`` rows to ``tasks`` tasks, each row with its batches of all epochs.

    Only ids and batch numbers are shuffled per epoch, once and in advance; features move once.
    All tasks run at the same time, so there can be no more than the cluster has cores. Small
    batches are worked on in turn by nature; train with large ones on a large table.
    """
    spark = train.sparkSession
    n = train.count()
    order = batching.shuffled_batches(train.select("id"), epochs, seed, batch_size)
    batches = F.transform(F.array_sort(F.collect_list(F.struct("epoch", "batch_id"))), lambda e: e["batch_id"])
    rows = (train.join(order.groupBy("id").agg(batches.alias("batches")), "id")
            .select("id", "label", "features", "batches", F.lit(None).cast("double").alias("share")))
    tested = 0
    if test is not None:
        tested = test.count()
        placed = batching.ordered_batches(test.select("id"), test_batch_size)
        # The test loss is the mean over batches of each batch's mean; the last batch may be short.
        n_batches = max(1, -(-tested // test_batch_size))
        size = F.when(F.col("batch_id") < n_batches - 1, test_batch_size).otherwise(tested - (n_batches - 1) * test_batch_size)
        rows = rows.unionByName(test.join(placed, "id").select(
            "id", "label", "features", F.lit(None).cast("array<int>").alias("batches"), (1.0 / (size * n_batches)).alias("share")))
    wanted = max(-(-batch_size // BATCH_ROWS_PER_TASK), -(-(n + tested) // TABLE_ROWS_PER_TASK), 1)
    tasks = tasks or min(spark.sparkContext.defaultParallelism, wanted)
    return TrainingTable(rows.repartition(tasks, "id").drop("id").persist(StorageLevel.MEMORY_AND_DISK), -(-n // batch_size), tested)


def _exchanged(sums: np.ndarray) -> np.ndarray:
    """``sums`` of all tasks of the stage added up, in the same order everywhere."""
    context = BarrierTaskContext.get()
    if len(context.getTaskInfos()) == 1:
        return sums
    every = context.allGather(base64.b64encode(sums.tobytes()).decode())
    return np.sum([np.frombuffer(base64.b64decode(own)) for own in every], axis=0)


def _epoch(table: TrainingTable, epoch: int, layers: list[Layer], opt, update_frozen: bool, test: bool, snapshot_every: int | None) -> DataFrame:
    """Trains one epoch in one Spark stage; the first task returns the new state and the snapshots.

    The tasks go through the epoch's batches together. At each one they add up their rows'
    gradients, exchange the sums and make the same update, so every task always holds the
    current parameters. Test rows come after the last batch.
    """
    steps, width = table.steps, layers[0].weights.shape[1]
    trained = [part for layer in layers for part in [update_frozen or layer.trainable] * 2]

    def run(batches):
        first = BarrierTaskContext.get().partitionId() == 0
        parameters = [part for layer in layers for part in (layer.weights, layer.bias)]
        nothing = np.zeros(sum(part.size for part in parameters) + 2)
        step, sums, losses, tests = 0, nothing.copy(), [], np.zeros(2)

        def answer(**values):
            return pa.RecordBatch.from_pylist([values], schema=pa.schema(
                [("state", pa.binary()), ("train_loss", pa.float64()), ("test_loss", pa.float64()), ("correct", pa.int64()),
                 ("batch_id", pa.int32()), ("layer", pa.int32()), ("kind", pa.string()), ("values", pa.list_(pa.float64()))]))

        def update():
            """The step's update; what is to be kept of it."""
            total = _exchanged(sums)
            *grads, loss, n = split_parameters(layers, total[:-2]) + [total[-2], total[-1]]
            grads = [g / n for g in grads]
            losses.append(loss / n)
            kept = []
            if first and snapshot_every and step % snapshot_every == 0:
                kept = [answer(batch_id=step, layer=i // 2, kind=kind, values=part.ravel())
                        for i in range(0, len(parameters), 2) for kind, part in (("weight", parameters[i]), ("gradient", grads[i]))]
            opt.step([p for p, t in zip(parameters, trained) if t], [g for g, t in zip(grads, trained) if t])
            return kept

        for rows in batches:
            if not rows.num_rows:
                continue
            x = matrix(rows.column("features"), width)
            y = rows.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            own = rows.column("batch").to_numpy()
            starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            for at, end in zip(starts, np.r_[starts[1:], len(own)]):
                while step < own[at]:
                    yield from update()
                    step, sums = step + 1, nothing.copy()
                if step < steps:
                    grads, loss = loss_gradients(layers, x[at:end], y[at:end])
                    sums += np.r_[grads, loss, end - at]
                else:
                    loss, right = row_losses(layers, x[at:end], y[at:end])
                    tests += [loss @ rows.column("share").to_numpy(zero_copy_only=False)[at:end], right.sum()]
        while step < steps:
            yield from update()
            step, sums = step + 1, nothing.copy()
        tests = _exchanged(tests)
        if first:
            yield answer(state=pickle.dumps((layers, opt)), train_loss=float(np.mean(losses)) if losses else None,
                         test_loss=float(tests[0]), correct=int(tests[1]))

    batch = F.coalesce(F.get("batches", F.lit(epoch)), F.lit(steps)).alias("batch")
    rows = table.rows if test else table.rows.filter(F.col("batches").isNotNull())
    return (rows.select(batch, "label", "features", "share").sortWithinPartitions("batch")
            .mapInArrow(run, "state BINARY, train_loss DOUBLE, test_loss DOUBLE, correct BIGINT, "
                             "batch_id INT, layer INT, kind STRING, values ARRAY<DOUBLE>", barrier=True))


def fit(table: TrainingTable, layers: list[Layer], opt, epochs: int = 50, update_frozen: bool = True,
        on_epoch: Callable[[EpochResult], None] | None = None,
        snapshots: str | None = None, snapshot_every: int = 100) -> list[Layer]:
    """Trains ``layers`` (a copy) on ``table`` and returns the final parameters.

    Batches are taken in epoch order, then batch order. ``update_frozen=False``
    keeps layers whose ``trainable`` flag is off fixed. After each epoch,
    ``on_epoch`` receives the training loss (mean of batch losses taken before each
    step), the test loss and accuracy if the table has test rows, and the parameters.

    With ``snapshots``, a folder, every epoch's weights and gradients before the update of each
    ``snapshot_every``-th batch are appended there as the epoch ends (``SNAPSHOT_SCHEMA``).
    """
    frozen = 0
    while not update_frozen and frozen < len(layers) - 1 and not layers[frozen].trainable:
        frozen += 1
    prefix, layers, own = layers[:frozen], copy.deepcopy(layers[frozen:]), None
    if frozen:
        # Leading layers stay fixed: push the rows through them once and train the rest.
        own = apply_layers(table.rows, prefix).persist(StorageLevel.MEMORY_AND_DISK)
        table = replace(table, rows=own)
    spark = table.rows.sparkSession
    try:
        for epoch in range(epochs):
            result = _epoch(table, epoch, layers, opt, update_frozen, on_epoch is not None, snapshot_every if snapshots else None)
            if snapshots:
                place = f"{snapshots}/epoch={epoch}"
                result.write.parquet(place)
                result = spark.read.schema(result.schema).parquet(place).drop("values")
            # One row, from the stage's first task; its size is that of the model.
            (done,) = result.filter(F.col("state").isNotNull()).collect()
            layers, opt = pickle.loads(done["state"])
            if on_epoch is not None:
                tests = (done["test_loss"], 100.0 * done["correct"] / table.tested) if table.tested else (None, None)
                on_epoch(EpochResult(epoch, done["train_loss"], *tests, prefix + layers))
    finally:
        if own is not None:
            own.unpersist()
    return prefix + layers


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """The stored weights and gradients of a training run, one row per epoch, batch, layer and kind."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(location).filter(F.col("kind").isNotNull())


class BackgroundAppends:
    """Appends small result rows to a table from a worker thread, in submission order.

    Training goes on while a finished epoch's row is written; :meth:`close` waits
    for every append and re-raises the first failure.
    """

    def __init__(self):
        from concurrent.futures import ThreadPoolExecutor
        self._pool = ThreadPoolExecutor(max_workers=1)
        self._pending = []

    def append(self, df: DataFrame, path: str) -> None:
        self._pending.append(self._pool.submit(lambda: df.coalesce(1).write.mode("append").parquet(path)))

    def close(self) -> None:
        try:
            for f in self._pending:
                f.result()
        finally:
            self._pool.shutdown()
