"""Reading the JSON-lines view archive.

Every file under a prefix is read recursively as lines. A line that is empty or
only white space gives no row; a line that is not a JSON object gives a row of
nulls; otherwise each field is taken as text (a JSON number becomes its text, and
any other value that is not text is null) and ``ts`` is read as an ISO-8601 instant, null when unreadable. Parsing happens
in built-in expressions, so one bad field nulls only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.codecs import is_json_object
from viewpulse.functions.columns import parse_instant
from viewpulse.schemas import VIEW_EVENT_TEXT, VIEW_FIELDS, VIEW_TEXT

ARCHIVE_VIEW_NAME = "views_view"

_PLAIN_TEXT = r'"[ !#-\[\]-~]*+"'
#: One object of a few plain ASCII texts, as most lines are: nothing else about it needs checking.
PLAIN_LINE = rf"^\{{{_PLAIN_TEXT}:{_PLAIN_TEXT}(?:,{_PLAIN_TEXT}:{_PLAIN_TEXT}){{0,15}}+\}}\z"


def archive_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Every line of every file under ``prefix``, with the file's path."""
    return (spark.read.option("recursiveFileLookup", "true").text(prefix)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))


def parse_view_lines(lines: DataFrame, line: str = "line", with_arrival: bool = False,
                     keep=()) -> DataFrame:
    """Typed view rows from JSON text lines; blank lines are dropped."""
    schema = VIEW_EVENT_TEXT if with_arrival else VIEW_TEXT
    text = F.col(line)
    kept = lines.where(F.length(F.regexp_replace(text, r"\s", "")) > 0)
    kinds = ", ".join(f"{f.name} VARIANT" for f in schema.fields)
    simple = text.rlike(PLAIN_LINE)
    whole = simple | is_json_object(text)
    parsed = kept.select(*keep, F.when(whole, F.from_json(text, schema)).alias("o"),
                         F.when(~simple & whole, F.from_json(text, kinds)).alias("kinds"), simple.alias("simple"))
    cols: list[Column] = []
    for name in VIEW_FIELDS + (("arrival_ts",) if with_arrival else ()):
        plain = F.col("simple") | F.schema_of_variant(F.col(f"kinds.{name}")).rlike("^(STRING|BIGINT|DOUBLE|DECIMAL)")
        c = F.when(plain, F.col(f"o.{name}"))
        cols.append((parse_instant(c) if name in ("ts", "arrival_ts") else c).alias(name))
    return parsed.select(*keep, *cols)


def read_view_archive(spark: SparkSession, prefix: str) -> DataFrame:
    """The archive under ``prefix`` as typed view rows (device_id, device_type, item_id, ts, user_ip)."""
    return parse_view_lines(archive_lines(spark, prefix))


def register_view_archive(spark: SparkSession, prefix: str,
                          name: str = ARCHIVE_VIEW_NAME) -> DataFrame:
    """Expose the archive as a temporary view for ad-hoc SQL and return it."""
    views = read_view_archive(spark, prefix)
    views.createOrReplaceTempView(name)
    return views


# The analysts' device report over the archived views.
ARCHIVE_DEVICE_REPORT_SPARK_SQL = f"""
SELECT device_type, count(*) AS views FROM {ARCHIVE_VIEW_NAME} GROUP BY device_type
"""
