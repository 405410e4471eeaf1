"""Jobs over the crash CSV records: transcode, yearly counts, year map, rejects, preview.

The yearly count runs as a chain of three steps, as the scheduler ran it:
transcode the windows-1252 files to UTF-8 CSV, count records per year from the
transcoded files, then hand the counts on as one year-to-count map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import crashes
from viewpulse.sources.tables import load_table
from viewpulse.workspace import new_folder


def _records(spark, data_dir):
    return load_table(spark, data_dir, "crash_csv")


def transcode_step(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Step 1: write each crash file as UTF-8 CSV; returns the most fields of a record."""
    return crashes.transcode(_records(spark, data_dir), out_dir)


def count_step(spark: SparkSession, out_dir: str, width: int) -> DataFrame:
    """Step 2: records per year, counted from the transcoded files."""
    return crashes.year_counts(crashes.read_transcoded(spark, out_dir, width))


def map_step(counts: DataFrame) -> DataFrame:
    """Step 3: the counts as one map, the form passed on to the next task."""
    return crashes.year_count_map(counts)


def transcode_crash_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the crash files as UTF-8 CSV and read the written records back."""
    out = new_folder(spark, "crash-utf8")
    width = transcode_step(spark, data_dir, out)
    return crashes.read_transcoded(spark, out, width).drop("header")


def crash_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash records per year, via the transcoded files."""
    out = new_folder(spark, "crash-utf8")
    width = transcode_step(spark, data_dir, out)
    return count_step(spark, out, width)


def crash_year_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain: transcode, count, then the year-to-count map."""
    return map_step(crash_year_counts(spark, data_dir))


def crash_year_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a readable year, per raw Year text."""
    return crashes.year_rejects(_records(spark, data_dir))


def crash_csv_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten data records by file and position."""
    return crashes.preview(_records(spark, data_dir), 10)
