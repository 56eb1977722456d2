"""Relational tables over JDBC: partitioned reads and batched appends.

A read splits the table into ``num_partitions`` ranges of a numeric column;
Spark adds ``IS NULL`` to the first range, so rows with a NULL partition key
are read exactly once. Query parameters are pushed down as filters (JDBC
reads take no bind values). Appends go out in ``batch_size`` statements per
round trip, one connection per task.

Credentials and URLs always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_options(url: str, table: str, partition_column: str | None = None, lower: int | None = None,
                 upper: int | None = None, num_partitions: int | None = None, fetch_size: int = 10_000,
                 **extra) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")``; ranges need all four partition settings."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    ranged = [partition_column, lower, upper, num_partitions]
    if any(v is not None for v in ranged):
        if any(v is None for v in ranged):
            raise ValueError("a partitioned read needs partition_column, lower, upper and num_partitions")
        if lower > upper:
            raise ValueError("lower must not exceed upper")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower), upperBound=str(upper),
                    numPartitions=str(num_partitions))
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Read a table (or a parenthesised subquery with an alias) over JDBC."""
    return spark.read.format("jdbc").options(**read_options(url, table, **kwargs)).load()


def write_options(url: str, table: str, batch_size: int = 10_000, isolation: str = "READ_COMMITTED",
                  **extra) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), "isolationLevel": isolation}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                num_connections: int | None = None, **extra) -> None:
    """Append ``df`` to a table in batches; ``num_connections`` caps parallel writers."""
    out = df.coalesce(num_connections) if num_connections else df
    out.write.format("jdbc").options(**write_options(url, table, batch_size, **extra)).mode("append").save()
