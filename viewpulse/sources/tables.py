"""Loading the data set's Parquet tables by name."""

from pyspark.sql import DataFrame, SparkSession

from viewpulse.workspace import path_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def written_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that a job writes folder by folder; it has no rows before the first folder."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)


def view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "view_events")


def blocklist_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "blocklist_puts")
