"""The item catalog as a tab-separated file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.schemas import ITEM_CATALOG

# Tab-separated, double quotes around fields that need them (a doubled quote
# inside), nothing trimmed, null as a control character and an empty text as "".
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",
    "encoding": "UTF-8",
}


def export_catalog(catalog: DataFrame, path: str) -> None:
    """Write the catalog as one TSV file with a header into a new folder ``path``.

    An existing folder is an error rather than something to replace. The catalog
    is one small table per data set (thousands of rows), so a single writer task
    is its natural size.
    """
    catalog.select("item_id", "description").coalesce(1).write.mode("errorifexists") \
        .options(**TSV_OPTIONS, emptyValue='""').csv(path)


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog TSV with the catalog schema; the header is not a row."""
    return spark.read.schema(ITEM_CATALOG).options(**TSV_OPTIONS, multiLine="true", emptyValue="").csv(path)
