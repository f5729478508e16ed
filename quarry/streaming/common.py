"""Running streaming aggregations whose results survive stops and restarts.

A stateful aggregation runs in update mode; each micro-batch appends its changed
rows, tagged with the batch id, to a change table. The stream's progress and
state live in its checkpoint folder, so a restarted query resumes where it
stopped. A batch replayed after a failure writes the same rows again under the
same batch id, so the current result, the row of the highest batch id per key,
is unaffected by replays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def start_update_stream(aggregated: DataFrame, location: str, query_name: str | None = None,
                        available_now: bool = True):
    """Starts writing an aggregated stream's changes to ``location``; returns the query."""
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            f"{location}/changes")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", f"{location}/checkpoint"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_result(spark: SparkSession, location: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key in a change table written by :func:`start_update_stream`."""
    changes = spark.read.parquet(f"{location}/changes")
    values = [c for c in changes.columns if c not in keys and c != "_batch_id"]
    latest = F.max_by(F.struct(*values), F.col("_batch_id"))
    return changes.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query) -> None:
    """Waits until an available-now query has consumed its input, then re-raises any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
