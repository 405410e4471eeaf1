"""Crash records: transcoding to UTF-8 CSV, yearly counts and their rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.functions.columns import INTEGER_PATTERN, strip_outer_space
from viewpulse.functions.csvtext import CSV_OPTIONS, decode_windows1252
from viewpulse.sources.crash import decoded_records, widest, with_headers

YEAR_FIELD = "Year"

# Options for reading the UTF-8 CSV files, headers as rows: RFC 4180 quoting, no trimming.
UTF8_CSV_OPTIONS = {**CSV_OPTIONS, "header": "false", "encoding": "UTF-8", "multiLine": "true"}


def year_number(text):
    """The year a Year field stands for: trimmed base-10 integer, else null."""
    t = strip_outer_space(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def transcode(records: DataFrame, out_dir: str) -> int:
    """Write each file's records as a UTF-8 CSV with its own header and no index column.

    A record's bytes are already CSV, so each is decoded and written as it is,
    with every field. One folder per file (``file_id=N``), one file inside it,
    records in row order. Writing a file again replaces its folder; nothing else
    under ``out_dir`` is touched. Returns the most fields a record can have.
    """
    line = decode_windows1252(F.col("raw"))
    (records.select(F.when(line == "", '""').otherwise(line).alias("value"), "file_id", "row_no")
     .repartition("file_id")
     .sortWithinPartitions("file_id", "row_no")
     .drop("row_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_id").text(out_dir))
    return widest(records)


def read_transcoded(spark: SparkSession, out_dir: str, width: int) -> DataFrame:
    """The written files read back: (file_id, row_no, fields, header).

    Each file is read whole by one task (multi-line CSV), so line order within a
    file is the read order and gives row_no.
    """
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)]
                          + [T.StructField("file_id", T.LongType())])
    df = spark.read.schema(schema).options(**UTF8_CSV_OPTIONS).csv(out_dir)
    order = Window.partitionBy("file_id").orderBy("_pos")
    return with_headers(
        df.withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("row_no", (F.row_number().over(order) - 1).cast("int"))
        .select("file_id", "row_no",
                F.array(*[F.when(F.col(f"c{i}") != "", F.col(f"c{i}")) for i in range(width)]).alias("fields")))


def year_text():
    """The field under the header Year, by the header of the record's own file."""
    return F.get("fields", F.array_position("header", F.lit(YEAR_FIELD)).cast("int") - 1)


def year_counts(csv_rows: DataFrame) -> DataFrame:
    """Records per year from rows with their headers; missing or unreadable years count nowhere."""
    return (csv_rows.select(year_number(year_text()).alias("Year"))
            .where(F.col("Year").isNotNull())
            .groupBy("Year").agg(F.count(F.lit(1)).alias("rows")))


def year_count_map(counts: DataFrame) -> DataFrame:
    """The yearly counts as one year-to-count map (the number of years is small)."""
    return counts.agg(
        F.map_from_entries(F.collect_list(F.struct("Year", "rows"))).alias("years_count"))


def year_rejects(records: DataFrame) -> DataFrame:
    """Data records left out of the yearly counts, grouped by their raw Year text."""
    return (decoded_records(records)
            .select(year_text().alias("year_text"))
            .where(year_number(F.col("year_text")).isNull())
            .groupBy("year_text").agg(F.count(F.lit(1)).alias("records")))


def preview(records: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` data records by (file_id, row_no), decoded."""
    return decoded_records(records).drop("header").orderBy("file_id", "row_no").limit(n)
