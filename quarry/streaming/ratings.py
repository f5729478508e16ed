"""Streaming per-movie totals over arriving rating lines (Parquet files of one ``value`` column)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources import dat
from quarry.sources.tables import stream_path
from quarry.storage import new_location
from quarry.streaming.common import current_result, run_to_end, start_update_stream

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def movie_totals(ratings: DataFrame) -> DataFrame:
    """``movie_id, n, rating_sum, last_rated_at`` over typed ratings."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").cast("bigint").alias("rating_sum"),
        F.max("rated_at").alias("last_rated_at"))


def rating_stream_counts(spark: SparkSession, data_dir: str, location: str | None = None,
                         files_per_batch: int = 100, folder: str | None = None,
                         pattern: str = "*.parquet") -> DataFrame:
    """Running per-movie totals of valid ratings as rating-line files arrive in ``folder``.

    By default these are the files of the ratings table in ``data_dir``.
    """
    location = location or new_location(spark, "rating_stream_counts")
    lines = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .option("pathGlobFilter", pattern).parquet(folder or stream_path(data_dir, "rating_lines")))
    run_to_end(start_update_stream(movie_totals(dat.parse_ratings(lines)), location))
    return current_result(spark, location, ["movie_id"]).select("movie_id", "n", "rating_sum", "last_rated_at")
