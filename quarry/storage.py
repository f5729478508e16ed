"""Where jobs keep what they store: indexes, typed tables, checkpoints and stream state.

Stored data lives under the shared folder named by ``spark.checkpoint.dir`` so that
every executor sees it and a lost executor loses nothing. Each job run takes a new,
uniquely named folder below it; nothing is ever deleted or overwritten there.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def storage_root(spark: SparkSession) -> str:
    """The shared folder of the session, from ``spark.checkpoint.dir``.

    A local session without the setting (tests, a laptop) gets a fresh folder; a
    cluster session without it is refused, since a machine-local folder would not
    be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one stored object of this run."""
    return f"{storage_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:16]}"


def input_state(spark: SparkSession, path: str) -> str:
    """A name that changes whenever a file at ``path`` comes, goes, or gets another size or time; no content is read."""
    files = spark.read.format("binaryFile").load(path)
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return "_".join(str(value).replace("-", "m") for value in state)


def dealt_to_buckets(df: DataFrame, key: str, buckets: int, sort_by: Sequence[str] = ()) -> DataFrame:
    """``df`` dealt to writing tasks by ranges within the buckets, so a key with very many rows gets several files."""
    return df.repartitionByRange(F.pmod(F.hash(key), F.lit(buckets)), key, *sort_by)


def bucketed_table(df: DataFrame, name: str, key: str, buckets: int, sort_by: Sequence[str] = (), partition_by: str | None = None) -> str:
    """Store ``df`` as the catalogue table ``name`` (a new one), in ``buckets`` by a hash of ``key``; returns the name.

    Each bucket's files are sorted by ``key``, then ``sort_by``. A filter on ``key`` reads one
    bucket, and tables with the same buckets join on it without a shuffle. Repartition a
    union of such tables before grouping it: Spark wrongly takes it for bucketed.
    """
    writer = dealt_to_buckets(df, key, buckets, sort_by).write.bucketBy(buckets, key).sortBy(key, *sort_by)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.option("path", new_location(df.sparkSession, name)).saveAsTable(name)
    return name


def new_name(prefix: str) -> str:
    """A new, unused name for a catalogue table."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"
