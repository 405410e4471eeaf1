"""Stream sources for view events and envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.schemas import COUNT_ENVELOPE, INGEST_BATCH, VIEW_EVENT, VIEW_TEXT


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing under ``path``, oldest first; each trigger takes at most N new files."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def view_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return file_stream(spark, path, VIEW_EVENT, **kw)


def published_view_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    """The views in keyed records that ``publish_records`` put where this stream reads."""
    records = file_stream(spark, path, "PartitionKey STRING, Data STRING", fmt="json", **kw)
    return (records.select(F.from_json("Data", VIEW_TEXT).alias("v")).select("v.*")
            .withColumn("ts", F.col("ts").cast("timestamp")))


def ingest_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return file_stream(spark, path, INGEST_BATCH, **kw)


def count_envelope_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return file_stream(spark, path, COUNT_ENVELOPE, **kw)
