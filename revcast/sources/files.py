"""File-system helpers that work on any Hadoop file system the cluster uses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging output)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, whose presence states that a step is complete."""
    fs, p = _fs_path(spark, path)
    fs.create(p).close()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def store_once(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` and read it back, so that the planner knows its true size."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, by: tuple[str, ...], covered: Iterable[tuple]) -> None:
    """Replace partitions of the table at ``path``: those with rows, and all that ``covered`` names.

    Covered partitions that receive no rows are left empty. ``covered`` should
    be short (months, or months and buckets). Running it again gives the same table.
    """
    spark = rows.sparkSession
    folders = [f"{path}/" + "/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in zip(by, part))
               for part in covered]
    before = {folder: folder_names(spark, folder) for folder in folders}
    (rows.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by)
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    nothing = spark.createDataFrame([], rows.drop(*by).schema)
    for folder, names in before.items():
        # New files have new names, so a partition with its old ones received no rows.
        if names and folder_names(spark, folder) == names:
            nothing.write.mode("overwrite").parquet(folder)
