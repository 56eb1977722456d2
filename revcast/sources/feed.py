"""The revenue posting feed as a table or as a stream, with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcast.catalog import POSTINGS_SCHEMA


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POSTINGS_SCHEMA).parquet(path)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read the feed stored at ``path`` as a stream, be it one Parquet file or a folder of them.

    A micro-batch takes at most ``max_files_per_trigger`` files, so a backlog
    is worked off in steps.
    """
    # A pattern that matches this path only makes the stream accept a single file too.
    return (spark.readStream.schema(POSTINGS_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def stream_postings(spark: SparkSession, folder: str, file_pattern: str = "*",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files landing in ``folder`` as a stream.

    ``file_pattern`` selects files by name (e.g. one table file among
    others); new files are picked up as they arrive, each exactly once per
    checkpoint.
    """
    reader = spark.readStream.schema(POSTINGS_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
