"""Running totals over tables too large for one sorted partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Consecutive numbers that one window partition adds up.
SPAN = 4096
#: Rows of a group that one window partition sorts, on average.
PIECE_ROWS = 50_000
#: Neighbouring places that one window partition sorts.
NEAR = 256


def running_offsets(sums: DataFrame, number: str, amount: str, *groups: str) -> DataFrame:
    """Add ``before``: the total ``amount`` of all rows of the group with a smaller ``number``.

    ``number`` is an integer, unique within its group. Totals of ``SPAN``
    consecutive numbers are added up first, so that no window sorts more than the
    spans of one group or the rows of one span.
    """
    spans = sums.withColumn("_span", F.floor(F.col(number) / SPAN))
    totals = spans.groupBy(*groups, "_span").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*groups, "_span", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*groups, "_span").orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    return (spans.withColumn("_in", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(starts, [*groups, "_span"])
            .withColumn("before", F.col("_start") + F.col("_in")).drop("_span", "_in", "_start"))


def place_rows(df: DataFrame, amount: str, rows: int, key: str, seed: int, *groups: str) -> DataFrame:
    """Line up each group's rows in a seeded random order and add ``start``, the total ``amount`` before each row.

    ``key`` tells rows apart and ``rows`` is about how many there are. A group is
    cut into pieces by the key's hash, so that a group with most of the rows is
    sorted by many tasks.
    """
    pieces = max(rows // PIECE_ROWS, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cut = df.withColumn("_piece", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(pieces)))
    offsets = running_offsets(cut.groupBy(*groups, "_piece").agg(F.sum(amount).alias("_size")), "_piece", "_size", *groups)
    earlier = (Window.partitionBy(*groups, "_piece").orderBy(F.xxhash64(key, F.lit(seed)), key)
               .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.withColumn("_inside", F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
            .join(offsets.select(*groups, "_piece", "before"), [*groups, "_piece"])
            .withColumn("start", F.col("before") + F.col("_inside")).drop("_piece", "_inside", "before"))


def file_order() -> Column:
    """A number that grows in the order in which Spark wrote a table's rows: by part file, then by row.

    It is null for files not named as Spark's writers do.
    """
    name = F.col("_metadata.file_name")
    part, file = (F.regexp_extract(name, p, 1).try_cast("long") for p in (r"^part-(\d+)", r"[-.]c(\d+)\."))
    return F.shiftleft(part, 40) + F.shiftleft(file, 28) + F.col("_metadata.row_index")


def rank_rows(df: DataFrame, place: str, ties: list[str], *groups: str) -> DataFrame:
    """Add ``rank``: each row's number from 0 in its group by ``place``, a whole number, and then ``ties``."""
    cut = df.withColumn("_near", F.floor(F.col(place) / NEAR))
    offsets = running_offsets(cut.groupBy(*groups, "_near").agg(F.count("*").alias("_n")), "_near", "_n", *groups)
    inside = F.row_number().over(Window.partitionBy(*groups, "_near").orderBy(place, *ties)) - 1
    return (cut.withColumn("_inside", inside).join(offsets.select(*groups, "_near", "before"), [*groups, "_near"])
            .withColumn("rank", F.col("before") + F.col("_inside")).drop("_near", "_inside", "before"))
