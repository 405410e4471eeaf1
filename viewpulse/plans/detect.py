"""The bot scan: read the view archive, flag fast addresses, put them on the blocklist.

Run it as a command::

    spark-submit --py-files viewpulse.zip viewpulse/plans/detect.py \
        s3a://bucket/views/ s3a://bucket/blocklist/

It reads every file under the archive prefix once, reports the number of rows
read (added up from the same scan), writes the flagged addresses to a table
and puts each non-null one on the blocklist. A rerun over the same archive
leaves the blocklist unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.activity import DEFAULT_MAX_RATE, activity_parts, is_bot_rate
from viewpulse.operators.blocklist import BlocklistStore
from viewpulse.sinks.tables import replace_partitions
from viewpulse.sources.archive import read_view_archive
from viewpulse.workspace import path_exists, stored

DETECTOR_NAME = "rate-detector"


def scan_archive(spark: SparkSession, prefix: str, blocklist_path: str,
                 max_rate: float = DEFAULT_MAX_RATE) -> tuple[DataFrame, int]:
    """Flag addresses above ``max_rate`` in the archive and block them.

    Returns the flagged addresses (a null address may be flagged but is never
    blocked) and the number of rows read.
    """
    activity = stored(activity_parts(read_view_archive(spark, prefix)), "address-activity")
    rows_read = activity.agg(F.sum("rows")).first()[0] or 0
    flagged = (activity.withColumn("ts_diff", F.col("last_sec") - F.col("first_sec"))
               .where(is_bot_rate("number_of_events", "ts_diff", max_rate)).select("user_ip"))
    BlocklistStore(spark, blocklist_path).put_new_keys(flagged, DETECTOR_NAME)
    return flagged, rows_read


def scan_report(spark: SparkSession, prefix: str, blocklist_path: str,
                max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    """Run :func:`scan_archive` and report the rows it read and the addresses it flagged, in one row."""
    flagged, rows_read = scan_archive(spark, prefix, blocklist_path, max_rate)
    return flagged.agg(F.lit(rows_read).cast("long").alias("rows_read"), F.count(F.lit(1)).alias("flagged"))


def scan_folders(spark: SparkSession, root: str, folders: list[str], state_dir: str,
                 blocklist_path: str, max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    """Run the scan folder by folder, carrying per-address state between runs.

    ``state_dir`` keeps the per-address totals after each folder, the folders
    already read, and the flagged rows per folder. Folders already read are
    skipped, so a new hour costs one read of that hour plus the state, and the
    written state cuts the plan's lineage after every step. Returns every
    (folder, address) flagged so far.
    """
    store = BlocklistStore(spark, blocklist_path)
    done_path, flagged_path = f"{state_dir}/folders", f"{state_dir}/flagged"
    done = _read_or_none(spark, done_path)
    done_rows = done.collect() if done is not None else []
    done_set = {r["folder"] for r in done_rows}
    step = max((r["step"] for r in done_rows), default=-1)
    for folder in sorted(folders):
        if folder in done_set:
            continue
        parts = activity_parts(read_view_archive(spark, f"{root}/{folder}"), ("user_ip",)) \
            .select("user_ip", "number_of_events", "first_sec", "last_sec")
        if step >= 0:
            parts = parts.unionByName(spark.read.parquet(f"{state_dir}/state-{step}"))
        merged = parts.groupBy("user_ip").agg(
            F.sum("number_of_events").alias("number_of_events"),
            F.min("first_sec").alias("first_sec"), F.max("last_sec").alias("last_sec"))
        step += 1
        # Every write of a step replaces only that step's own folders, so a run that
        # stopped part-way through a step redoes it cleanly.
        merged.write.mode("overwrite").parquet(f"{state_dir}/state-{step}")
        state = spark.read.parquet(f"{state_dir}/state-{step}")
        flagged = (state.withColumn("ts_diff", F.col("last_sec") - F.col("first_sec"))
                   .where(is_bot_rate("number_of_events", "ts_diff", max_rate))
                   .select(F.lit(folder).alias("folder"), "user_ip",
                           F.col("number_of_events").cast("long").alias("number_of_events"),
                           F.col("ts_diff").cast("long").alias("ts_diff")))
        replace_partitions(flagged.withColumn("step", F.lit(step)), flagged_path, "step")
        store.put_new_keys(flagged, DETECTOR_NAME)
        spark.createDataFrame([(step, folder)], "step INT, folder STRING") \
            .write.mode("append").parquet(done_path)
    schema = "folder STRING, user_ip STRING, number_of_events BIGINT, ts_diff BIGINT"
    if not path_exists(spark, flagged_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, step INT").parquet(flagged_path).drop("step")


def _read_or_none(spark, path):
    return spark.read.parquet(path) if path_exists(spark, path) else None


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Flag bot addresses in a view archive.")
    parser.add_argument("archive", help="archive prefix, read recursively")
    parser.add_argument("blocklist", help="blocklist table location")
    parser.add_argument("--max-rate", type=float, default=DEFAULT_MAX_RATE)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("detect-bot-ips").getOrCreate()
    flagged, rows = scan_archive(spark, args.archive, args.blocklist, args.max_rate)
    print(f"rows read: {rows}; flagged addresses: {flagged.count()}")


if __name__ == "__main__":
    main()
