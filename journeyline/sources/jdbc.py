"""Reading a warehouse table over JDBC, split into parallel range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` with ``num_partitions`` concurrent range queries on a numeric column.

    Rows outside ``[lower_bound, upper_bound]`` are still read: the bounds only
    place the split points. Pick ``num_partitions`` to match what the database
    can serve concurrently.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
