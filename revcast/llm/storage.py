"""Reading corpus tables and storing intermediate results in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.session import stored, work_dir
from revcast.sources.files import remove_own, store_once

__all__ = ["as_row", "let", "read_table", "stored", "stored_meanwhile"]


@contextmanager
def stored_meanwhile(frame: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a ``with`` block: the folder is removed at its end, so nothing evaluated later may read it."""
    folder = work_dir(frame.sparkSession, job)
    try:
        yield store_once(frame, folder)
    finally:
        remove_own(frame.sparkSession, folder)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of folder ``root``; the table may be one Parquet file or a folder of them."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def as_row(frame: DataFrame, name: str = "doc") -> Column:
    """The whole input row as one struct column, so that added columns can't clash with its names."""
    return F.struct(*[F.col(f"`{c}`") for c in frame.columns]).alias(name)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, for use inside one expression."""
    return F.transform(F.array(value), body)[0]
