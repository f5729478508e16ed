"""Access to the Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Where the table ``name`` of ``data_dir`` lies: one file, or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A stream's input path for the table ``name``, stored as one file or as a folder of part files.

    The last letter is written as a pattern, because a stream takes a plain path for a folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
