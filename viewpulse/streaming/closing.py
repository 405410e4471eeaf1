"""Event-time results of a view stream, each given out once it can no longer change.

Views are delivered in order of ``arrival_ts`` and count only if they arrive at
most a few seconds after their own time. So once arrivals have reached A, no view
still to come that counts is older than A less that delay. Event times close
nothing: a client whose clock runs ahead costs no other client a view.

Each micro-batch reads what the one before it carried over, adds its own views,
writes out what is closed and carries over the rest. All of it goes to folders
named for the micro-batch, so a replayed one rewrites its own folders from the
same input. Carried folders older than the newest one are not read again; a
retention rule may drop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import epoch_second
from viewpulse.operators.trending import alerts_with_followup, minutes_by_client, per_second_counts, trailing_counts_by_second

MICROS = 1_000_000
#: Before any time a view can have, in microseconds.
NEVER = -(1 << 60)
#: Views are counted in stretches of so many windows; the last window of each is also read by the next.
STRETCH_WINDOWS = 10


def on_time(late_after: int) -> Column:
    """A view is on time when it has an event time and arrived at most ``late_after`` s after it."""
    delay = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    return F.col("ts").isNotNull() & (delay <= late_after * MICROS)


class Carried:
    """The tables that micro-batch ``epoch`` takes over and hands on under ``root``."""

    def __init__(self, batch: DataFrame, root: str, epoch: int):
        self.spark, self.root, self.epoch = batch.sparkSession, root, epoch

    def taken(self, name: str, schema) -> DataFrame:
        """What the micro-batch before carried over; nothing for the first."""
        if self.epoch == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/epoch={self.epoch - 1}")

    def handed_on(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table for the rest of this micro-batch and for the next one, and read it back."""
        path = f"{self.root}/{name}/epoch={self.epoch}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def closed(self, batch: DataFrame, late_after: int) -> tuple[int, int]:
        """The time up to which all is closed, before and after this micro-batch, in microseconds."""
        row = self.taken("clock", "closed BIGINT").first()
        before = row["closed"] if row else NEVER
        latest = batch.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        now = before if latest is None else max(before, latest - late_after * MICROS)
        self.handed_on("clock", self.spark.range(1).select(F.lit(now).cast("long").alias("closed")))
        return before, now


def closed_windows(batch: DataFrame, epoch: int, root: str, late_after: int, length: str,
                   keys: list[str], parts: list[Column], merged: list[Column]) -> DataFrame:
    """The windows of ``length`` that this micro-batch closes, one row per window and ``keys``.

    ``parts`` aggregates views and ``merged`` the results of ``parts``, under the
    same names, so that only one row per open window and key is carried over.
    """
    carried = Carried(batch, root, epoch)
    before, now = carried.closed(batch, late_after)
    fresh = (batch.where(on_time(late_after) & (F.unix_micros("ts") >= before))
             .groupBy(F.window("ts", length).alias("w"), *keys).agg(*parts)
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*").drop("w"))
    still_open = carried.taken("windows", fresh.schema).where(F.unix_micros("window_end") > before)
    windows = carried.handed_on("windows", fresh.unionByName(still_open)
                                .groupBy("window_start", "window_end", *keys).agg(*merged))
    return windows.where(F.unix_micros("window_end") <= now)


def closed_followups(batch: DataFrame, epoch: int, root: str, late_after: int, threshold: int,
                     minutes: int) -> DataFrame:
    """The alerts whose follow-up this micro-batch closes.

    An alert is an item's minute with more than ``threshold`` on-time views; its
    follow-up is the item's on-time views in the ``minutes`` after it. Carried over
    is one row per item, minute and address, for as long as an alert may need it.
    """
    minute = 60 * MICROS
    carried = Carried(batch, root, epoch)
    before, now = carried.closed(batch, late_after)
    fresh = minutes_by_client(batch.where(on_time(late_after) & (F.unix_micros("ts") >= before)))
    closes = (F.col("m") + minutes + 1) * minute
    counted = carried.handed_on("minutes", fresh.unionByName(carried.taken("minutes", fresh.schema).where(closes > before))
                                .groupBy("item_id", "m", "user_ip").agg(F.sum("n").alias("n")))
    return alerts_with_followup(counted, threshold, minutes, (closes > before) & (closes <= now))


def closed_trailing_counts(batch: DataFrame, epoch: int, root: str, late_after: int, window: int) -> DataFrame:
    """The on-time views whose trailing count this micro-batch settles, with ``items_count``.

    A view's count is settled once its second is closed. Carried over are the views
    still waiting and the counts per second of the last ``window`` closed seconds.
    Views are counted where they lie, in short stretches of their item's timeline, so
    that they are shuffled once and nothing is joined back to them. Views without an
    item count 0 and are settled at once.
    """
    carried = Carried(batch, root, epoch)
    before, now = (t // MICROS for t in carried.closed(batch, late_after))
    sec = epoch_second("ts")
    kept = batch.where(on_time(late_after) & (sec >= before))
    waiting = carried.taken("views", batch.schema).where(sec >= before)
    views = kept.where(F.col("item_id").isNotNull()).unionByName(waiting)
    carried.handed_on("views", views.where(sec >= now))
    latest = per_second_counts(views.where((sec >= now - window) & (sec < now))).select("item_id", "sec", "n")
    earlier = carried.taken("seconds", latest.schema).where((F.col("sec") >= before - window) & (F.col("sec") < before))
    carried.handed_on("seconds", latest.unionByName(earlier.where(F.col("sec") >= now - window)))
    closing = views.where(sec < now).select("*", sec.alias("sec"), F.lit(1).cast("long").alias("n"))
    counted = trailing_counts_by_second(closing.unionByName(earlier, allowMissingColumns=True), window=window,
                                        bucket_seconds=STRETCH_WINDOWS * window)
    no_item = kept.where(F.col("item_id").isNull()).withColumn("items_count", F.lit(0).cast("long"))
    return counted.where(F.col("sec") >= before).select(*batch.columns, "items_count").unionByName(no_item)
