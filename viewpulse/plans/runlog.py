"""Jobs over run-log inserts: validation, and the ensure-append-count chain."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import runlog
from viewpulse.sources.tables import load_table
from viewpulse.workspace import new_folder


def _inserts(spark, data_dir):
    return load_table(spark, data_dir, "run_log_inserts")


def run_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: would it append, and if not, why."""
    return runlog.validate_runs(_inserts(spark, data_dir))


RUN_LOG_VALIDATE_SQL = """
SELECT run_id, count(*) AS rows,
       count(*) FILTER (WHERE custom_id IS NULL) + count(*) FILTER (WHERE timestamp IS NULL)
         + count(*) FILTER (WHERE user_id IS NULL) + count(*) FILTER (WHERE length(user_id) > 50) = 0 AS ok,
       CASE WHEN count(*) FILTER (WHERE custom_id IS NULL) > 0 THEN 'null_custom_id'
            WHEN count(*) FILTER (WHERE timestamp IS NULL) > 0 THEN 'null_timestamp'
            WHEN count(*) FILTER (WHERE user_id IS NULL) > 0 THEN 'null_user_id'
            WHEN count(*) FILTER (WHERE length(user_id) > 50) > 0 THEN 'user_id_too_long' END AS reason
FROM run_log_inserts GROUP BY run_id
"""


def append_and_count(spark: SparkSession, rows: DataFrame, table: str, location: str,
                     failures_path: str) -> DataFrame:
    """The scheduled chain: ensure the table, append the valid runs, count the table."""
    runlog.ensure_table(spark, table, location)
    runlog.append_valid_runs(spark, rows, table, failures_path)
    return runlog.table_row_count(spark, table)


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid run to a new run-log table and report its size."""
    base = new_folder(spark, "run-log")
    table = f"run_log_{uuid.uuid4().hex[:12]}"
    return append_and_count(spark, _inserts(spark, data_dir), table, f"{base}/table",
                            f"{base}/failed_runs")


RUN_LOG_APPEND_SQL = f"""
SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) AS row_count FROM ({RUN_LOG_VALIDATE_SQL}) WHERE ok
"""
