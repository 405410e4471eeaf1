"""Legacy road-crash CSV files in windows-1252.

The raw form is one row per CSV record: (file_id, row_no, raw bytes), row 0
being the header. Records are decoded and split with built-in expressions; the
header of each file names the fields of that file alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.csvtext import (
    CP1252_HIGH_BYTES, CP1252_HIGH_CHARS, CSV_OPTIONS, csv_fields, decode_windows1252,
)


def widest(records: DataFrame) -> int:
    """An upper bound of the number of fields in any record: its commas, and one.

    Commas in quoted fields count too, as a quote inside a plain field quotes nothing.
    """
    commas = F.regexp_count(F.decode("raw", "ISO-8859-1"), F.lit(","))
    return (records.agg(F.max(commas)).first()[0] or 0) + 1


def with_headers(rows: DataFrame) -> DataFrame:
    """Data records with their own file's header.

    ``rows`` is (file_id, row_no, fields), row 0 of each file being its header.
    ``fields`` keeps every value of the record and is at least as long as the
    header; ``header`` is null for a file without one.
    """
    last = lambda values: F.coalesce(F.array_max(F.transform(
        values, lambda v, i: F.when(v.isNotNull(), i + 1))), F.lit(0))
    headers = (rows.where("row_no = 0").groupBy("file_id").agg(F.any_value("fields").alias("header"))
               .withColumn("header", F.slice("header", F.lit(1), last(F.col("header")))))
    width = F.greatest(last(F.col("fields")), F.coalesce(F.array_size("header"), F.lit(0)))
    return (rows.where("row_no > 0").join(headers, "file_id", "left")
            .select("file_id", "row_no", F.slice("fields", F.lit(1), width).alias("fields"), "header"))


def decoded_records(records: DataFrame) -> DataFrame:
    """Data records (row_no > 0) as (file_id, row_no, fields, header)."""
    return with_headers(records.select(
        "file_id", "row_no", csv_fields(decode_windows1252(F.col("raw")), widest(records)).alias("fields")))


def read_windows1252_csv(spark, path: str, header: bool = True):
    """CSV files in windows-1252 under ``path``, every column as text.

    Spark's CSV reader decodes ISO-8859-1, which differs from windows-1252 only
    in bytes 0x80-0x9F; each column is mapped afterwards with one ``translate``.
    Quoting follows RFC 4180 and nothing is trimmed; empty fields are null.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("header", str(header).lower())
           .option("encoding", "ISO-8859-1").option("multiLine", "true").csv(path))
    return raw.select(*[F.translate(F.col(f"`{c}`"), CP1252_HIGH_BYTES, CP1252_HIGH_CHARS).alias(c)
                        for c in raw.columns])
