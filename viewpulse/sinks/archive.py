"""JSON-lines archives: one folder per batch, replaced when the batch is written again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.sinks.tables import replace_partitions

#: For archives of views: a compressed file is read by one task, so no file gets too long for that.
COMPACT = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}


def write_jsonl_folders(df: DataFrame, line_col: str, folder_col: str, path: str,
                        one_file_per_folder: bool = False, **options) -> None:
    """Write one text line per row into a folder per ``folder_col`` value.

    Only the folders present in ``df`` are replaced; an empty input writes nothing.
    """
    replace_partitions(df.select(F.col(line_col).alias("value"), folder_col), path, folder_col,
                       fmt="text", one_file_per_folder=one_file_per_folder, **options)


def view_json(cols=("device_id", "device_type", "item_id", "ts", "user_ip")):
    """A view event as one JSON object; times in ISO-8601 UTC with microseconds, nulls omitted."""
    return F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"})
