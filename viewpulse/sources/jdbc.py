"""Reading a table or query result from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, *,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 8, properties: dict | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Rows of a table, or of ``(SELECT ...) alias``, read in parallel partitions.

    With a numeric ``partition_column`` and bounds, Spark issues one range query
    per partition, so executors read in parallel instead of one connection
    pulling everything. Filters and column pruning applied to the result are
    pushed into the queries. Aggregates such as a row count can be passed as the
    query itself so the database computes them.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        return spark.read.jdbc(url, table_or_query, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)
