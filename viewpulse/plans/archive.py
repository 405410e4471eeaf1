"""Jobs that write or read the JSON-lines view archive, the catalog export and
the outbound stream records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import epoch_second
from viewpulse.sinks.archive import COMPACT, view_json, write_jsonl_folders
from viewpulse.sources import archive, catalog
from viewpulse.sources.tables import load_table, view_events
from viewpulse.workspace import new_folder

ARRIVAL_FOLDER = "arrival_hour"


def write_view_archive(views: DataFrame, path: str) -> None:
    """Archive views as JSON lines, one folder per hour of arrival.

    All six fields are written (null fields omitted, times in ISO-8601 UTC with
    microseconds). Writing an hour again replaces its folder.
    """
    hours = F.floor(epoch_second("arrival_ts") / 3600)
    arrival_hour = F.concat_ws("-", F.date_from_unix_date(F.floor(hours / 24).cast("int")).cast("string"),
                               F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0"))
    # Ranges of arrival keep an hour's views in few files and still deal a crowded hour to several tasks.
    views = views.repartitionByRange("arrival_ts", F.xxhash64("user_ip", "item_id"))
    lines = views.select(
        view_json(("device_id", "device_type", "item_id", "ts", "user_ip", "arrival_ts"))
        .alias("line"),
        arrival_hour.alias(ARRIVAL_FOLDER))
    write_jsonl_folders(lines, "line", ARRIVAL_FOLDER, path, **COMPACT)


def read_full_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archive written by :func:`write_view_archive`, read back recursively."""
    return archive.parse_view_lines(archive.archive_lines(spark, path), with_arrival=True)


def archive_views_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the view events by arrival hour and read the archive back."""
    path = new_folder(spark, "archive")
    write_view_archive(view_events(spark, data_dir), path)
    return read_full_archive(spark, path)


def outbound_records(views: DataFrame, key: str = "user_ip") -> DataFrame:
    """View events as keyed JSON records for the event stream.

    The key is the address by default, so one client's events stay in order on
    one shard; rows without an address need no order and get keys of their own.
    """
    return views.select(
        F.coalesce(F.col(key), F.hex(F.xxhash64(*views.columns))).alias("PartitionKey"),
        view_json().alias("Data"))


def publish_records(records: DataFrame, path: str) -> None:
    """Append the records as compressed JSON lines where a file stream source reads them."""
    records.write.mode("append").options(**COMPACT).json(path)


def encode_outbound_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the views as stream records, publish them, and read them back."""
    path = new_folder(spark, "outbound")
    publish_records(outbound_records(view_events(spark, data_dir)), path)
    return spark.read.schema("PartitionKey STRING, Data STRING").json(path)


def load_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as one TSV file with a header and load it back."""
    path = new_folder(spark, "catalog")
    catalog.export_catalog(load_table(spark, data_dir, "item_catalog"), path)
    return catalog.load_catalog(spark, path)


def read_view_archive(spark: SparkSession, prefix: str) -> DataFrame:
    """The archive under ``prefix`` as typed rows, also registered as ``views_view``."""
    return archive.register_view_archive(spark, prefix)


def archive_row_count(spark: SparkSession, prefix: str) -> DataFrame:
    """The number of rows a read of the archive yields."""
    return archive.read_view_archive(spark, prefix).agg(F.count(F.lit(1)).alias("row_count"))


def archive_device_report(spark: SparkSession, prefix: str) -> DataFrame:
    """Views per device type over the archive, by the analysts' SQL on ``views_view``."""
    archive.register_view_archive(spark, prefix)
    return spark.sql(archive.ARCHIVE_DEVICE_REPORT_SPARK_SQL)
