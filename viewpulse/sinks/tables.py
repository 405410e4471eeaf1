"""Appending to and replacing Parquet tables in the shared folder."""

from pyspark.sql import DataFrame


def append_table(df: DataFrame, path: str) -> None:
    """Append the rows to the Parquet table at ``path``, creating it if missing."""
    df.write.mode("append").parquet(path)


def replace_partitions(df: DataFrame, path: str, *partition_cols: str, fmt: str = "parquet",
                       one_file_per_folder: bool = False, **options) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Re-running a batch rewrites its own folders and leaves every other folder alone.
    With ``one_file_per_folder`` the rows are first shuffled by the partition
    columns, so each folder is written by one task; use it only where a folder's
    size is bounded (an envelope batch), never for one folder per micro-batch.
    Small folders cost time by their number, not their bytes, so they are dealt to
    a fixed number of tasks that Spark does not merge.
    """
    if one_file_per_folder:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols)
    (df.write.mode("overwrite").options(**options).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))
