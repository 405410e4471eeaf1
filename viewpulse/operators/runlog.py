"""The run-log table: validation of each run's rows and whole-run appends.

A run is the set of rows sharing ``run_id``. It may be appended only whole, and
only if every row has all three values and a ``user_id`` of at most 50
characters (characters, not bytes). Validation is one aggregate per run; the
valid runs' rows are then written in one append, so the table never holds part
of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.schemas import RUN_LOG_DDL, RUN_LOG_USER_ID_MAX
from viewpulse.workspace import new_folder

# The checks in the order they are reported.
CHECKS = ("null_custom_id", "null_timestamp", "null_user_id", "user_id_too_long")


def validate_runs(rows: DataFrame, max_len: int = RUN_LOG_USER_ID_MAX) -> DataFrame:
    """Per run: rows, ok, and the first failing check."""
    per_run = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("custom_id").isNull()).alias("null_custom_id"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.char_length("user_id") > max_len).alias("user_id_too_long"))
    reason = F.lit(None).cast("string")
    for check in reversed(CHECKS):
        reason = F.when(F.col(check) > 0, F.lit(check)).otherwise(reason)
    return per_run.select("run_id", "rows", reason.isNull().alias("ok"), reason.alias("reason"))


def ensure_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the run-log table if it does not exist; an existing table is kept as is."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({RUN_LOG_DDL}) USING parquet "
              f"LOCATION '{location}'")


def append_valid_runs(spark: SparkSession, rows: DataFrame, table: str,
                      failures_path: str) -> DataFrame:
    """Append the rows of every valid run; record failed runs and why. Returns the verdicts."""
    verdicts = validate_runs(rows)
    path = new_folder(spark, "run-verdicts")
    verdicts.write.parquet(path)
    verdicts = spark.read.parquet(path)
    good = verdicts.where("ok").select("run_id")
    (rows.join(good, "run_id", "left_semi")
     .select("custom_id", "timestamp", "user_id")
     .write.insertInto(table))
    verdicts.where(~F.col("ok")).write.mode("append").parquet(failures_path)
    return verdicts


def table_row_count(spark: SparkSession, table: str) -> DataFrame:
    """One row with the table's size."""
    return spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
