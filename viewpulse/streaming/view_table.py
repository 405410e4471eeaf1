"""A typed table of archived views, kept up to date as archive files arrive.

Reports read the table instead of parsing the JSON-lines archive again. It is laid
out by event hour, so a report over one hour reads that hour's folder only. The
checkpoint remembers which files are loaded; a load that broke off is repeated and
replaces what it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse.functions.codecs import is_json_object
from viewpulse.functions.columns import epoch_second
from viewpulse.schemas import VIEW_FIELDS
from viewpulse.sinks.tables import replace_partitions
from viewpulse.sources.archive import parse_view_lines
from viewpulse.sources.tables import written_table

COLUMNS = ("path", "line_no", "hour", *VIEW_FIELDS)
TABLE = ("path STRING, line_no INT, hour TIMESTAMP, device_id STRING, device_type STRING, item_id STRING, "
         "ts TIMESTAMP, user_ip STRING, epoch_hour BIGINT, epoch BIGINT")
UNREADABLE = "path STRING, line_no INT, line STRING, epoch BIGINT"


def archive_line_stream(spark: SparkSession, prefix: str) -> DataFrame:
    """The lines of archive files arriving anywhere under ``prefix``, however old a late file is."""
    lines = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "36500d").text(prefix)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").alias("line"))


def numbered(lines: DataFrame) -> DataFrame:
    """Lines (path, block, line) in reading order, with their number in the file.

    Large files are read in blocks by several tasks. Counting each block's lines
    gives the number its first line has, so no file needs sorting.
    """
    lines = lines.withColumn("_seq", F.monotonically_increasing_id())
    blocks = lines.groupBy("path", "block").agg(F.min("_seq").alias("first"), F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("path").orderBy("block"))
    starts = blocks.select("path", "block", (upto - F.col("n") - F.col("first") + 1).alias("_shift"))
    return lines.join(starts, ["path", "block"]).select("path", (F.col("_seq") + F.col("_shift")).cast("int").alias("line_no"), "line")


def load_view_table(lines: DataFrame, out: str, unreadable: str, checkpoint: str) -> StreamingQuery:
    """Load all archive files that the checkpoint has not seen yet.

    Each line that is a JSON object gives one row of the table at ``out``; blank
    lines give none, and any other line goes to the table ``unreadable``.
    """
    def load(batch: DataFrame, epoch: int) -> None:
        found = numbered(batch).withColumn("epoch", F.lit(epoch).cast("long"))
        readable = F.coalesce(is_json_object(F.col("line")), F.lit(False))
        hour = F.floor(epoch_second("ts") / 3600)
        views = (parse_view_lines(found.where(readable), keep=("path", "line_no", "epoch"))
                 .withColumn("epoch_hour", hour).withColumn("hour", F.timestamp_seconds(hour * 3600)))
        # Ranges keep an hour's rows in few files and still deal a crowded hour to several tasks.
        spread = views.repartitionByRange("epoch_hour", F.xxhash64("path", "line_no"))
        replace_partitions(spread.select(*COLUMNS, "epoch_hour", "epoch"), out, "epoch_hour", "epoch")
        replace_partitions(found.where(~readable & F.col("line").rlike(r"\S")), unreadable, "epoch")

    return (lines.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(load).start())


def loaded_views(spark: SparkSession, out: str, hour: dt.datetime | None = None) -> DataFrame:
    """The loaded views, or those of the hour that starts at ``hour`` (with its time zone)."""
    views = written_table(spark, out, TABLE)
    if hour is not None:
        views = views.where(F.col("epoch_hour") == int(hour.timestamp() // 3600))
    return views.select(*COLUMNS)


def unreadable_lines(spark: SparkSession, unreadable: str) -> DataFrame:
    """The lines that are neither blank nor a JSON object, with their place."""
    return written_table(spark, unreadable, UNREADABLE).drop("epoch")
