"""Trailing item counts and hot-item alerts.

For a view at second ``s`` the trailing count is the number of views of the same
item (exact ``item_id`` text) whose second lies in ``[s - window, s]``, both ends
included; views in the same second share a count. Seconds are whole epoch
seconds rounded down.

Rows are first reduced to one row per (item, second). The range window runs on
those, so a hot item costs one row per second it is viewed, not one per view.
Each item's timeline is further cut into buckets of ``bucket_seconds``; the last
``window`` seconds of a bucket are copied into the next one as read-only halo
rows, so no bucket needs its neighbour and even one item's timeline spreads
across many tasks. The counts then join back to the rows on (item, second),
a key no single item dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions import epoch_second, item_number

WINDOW_SECONDS = 60
BUCKET_SECONDS = 3600
ALERT_THRESHOLD = 1
ALERT_SUBJECT = "Rate Alarm"
ALERT_SUFFIX = " has too many views"


def per_second_counts(views: DataFrame, item: str = "item_id", ts: str = "ts") -> DataFrame:
    """Views per (item, second) with their first and last exact time."""
    return (views.where(F.col(ts).isNotNull() & F.col(item).isNotNull())
            .groupBy(item, epoch_second(ts).alias("sec"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts")))


def trailing_counts_by_second(per_second: DataFrame, item: str = "item_id",
                              window: int = WINDOW_SECONDS,
                              bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``items_count``: the sum of ``n`` over the item's seconds in ``[sec - window, sec]``.

    A second may have several rows, which share its count. The sum is what has come
    up to ``sec`` less what had come before the window, so no row is added up twice
    however many a window holds.
    """
    if bucket_seconds < window:
        raise ValueError("bucket_seconds must be at least the window length")
    bucket = F.floor(F.col("sec") / F.lit(bucket_seconds)).cast("long")
    offset = F.col("sec") - bucket * F.lit(bucket_seconds)
    # Rows in the last `window` seconds of a bucket also serve as halo for the next.
    copies = F.when(offset >= F.lit(bucket_seconds - window),
                    F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = per_second.select("*", F.explode(copies).alias("halo")).withColumn(
        "bucket", bucket + F.col("halo"))
    timeline = Window.partitionBy(item, "bucket").orderBy("sec")
    so_far = F.sum("n").over(timeline.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    outside = F.sum("n").over(timeline.rangeBetween(Window.unboundedPreceding, -window - 1))
    return (spread.withColumn("items_count", (so_far - F.coalesce(outside, F.lit(0))).cast("long"))
            .where(F.col("halo") == 0)
            .drop("halo", "bucket"))


def trailing_item_counts(views: DataFrame, window: int = WINDOW_SECONDS,
                         item: str = "item_id", ts: str = "ts",
                         bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every view with a time, with all its columns and ``items_count``.

    Views without an item get 0; views without a time are left out.
    """
    cols = views.columns
    timed = views.where(F.col(ts).isNotNull())
    counts = trailing_counts_by_second(per_second_counts(timed, item, ts), item, window,
                                       bucket_seconds).select(item, "sec", "items_count")
    return (timed.withColumn("sec", epoch_second(ts)).join(counts, [item, "sec"], "left")
            .select(*cols, F.coalesce("items_count", F.lit(0)).alias("items_count")))


def trailing_item_counts_arrival_order(views: DataFrame, window: int = WINDOW_SECONDS,
                                       arrival: str = "arrival_ts",
                                       bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Trailing counts where views in the same second count up in arrival order.

    A view counts the item's views in ``[s - window, s - 1]`` plus those of its
    own second that arrived no later than it (exact copies share a count), as a
    running count over a stream does.
    """
    cols = views.columns
    timed = views.where(F.col("ts").isNotNull())
    counts = trailing_counts_by_second(per_second_counts(timed), "item_id", window,
                                       bucket_seconds)
    earlier = counts.select("item_id", "sec",
                            (F.col("items_count") - F.col("n")).alias("before"))
    same_second = (Window.partitionBy("item_id", "sec").orderBy(arrival)
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (timed.withColumn("sec", epoch_second("ts")).join(earlier, ["item_id", "sec"], "left")
            .withColumn("items_count", F.coalesce(F.col("before") + F.count(F.lit(1)).over(same_second), F.lit(0)))
            .select(*cols, "items_count"))


def alert_columns(item_no, items_count):
    """Subject and message of an alert for an item number."""
    return [F.lit(ALERT_SUBJECT).alias("subject"),
            F.concat(F.col(item_no).cast("string"), F.lit(ALERT_SUFFIX)).alias("message")]


def hot_item_alerts(views: DataFrame, threshold: int = ALERT_THRESHOLD,
                    window: int = WINDOW_SECONDS) -> DataFrame:
    """One alert per view whose trailing count is above ``threshold``.

    Views need a time, an item and an item number (the trimmed ``item_id`` read
    as an integer). Repeats give repeated alerts; alerts of one item are not merged.
    """
    usable = views.where(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
    counted = trailing_item_counts(usable.select("item_id", "ts"), window)
    return (counted.where(F.col("items_count") > threshold)
            .select(item_number("item_id").alias("item_id"), "ts",
                    F.col("items_count").cast("int").alias("items_count"))
            .where(F.col("item_id").isNotNull())
            .select("item_id", "ts", "items_count", *alert_columns("item_id", "items_count")))


def alerts_with_description(alerts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Alerts with the catalog description of their item; one row per catalog match."""
    cat = catalog.select(F.col("item_id").alias("cat_item_id"), "description")
    return (alerts.join(cat, alerts["item_id"] == cat["cat_item_id"], "left")
            .select("item_id", "ts", "items_count", "message", "description"))


def item_counts_ordered(views: DataFrame, window: int = WINDOW_SECONDS) -> DataFrame:
    """Typed trailing counts ordered by time, then count descending."""
    counted = trailing_item_counts(
        views.where(F.col("item_id").isNotNull()).select("item_id", "ts"), window)
    return (counted.select(item_number("item_id").alias("item_id"), "ts",
                           F.col("items_count").cast("int").alias("items_count"))
            .orderBy(F.col("ts").asc(), F.col("items_count").desc()))


def item_peak_trailing_count(views: DataFrame, window: int = WINDOW_SECONDS) -> DataFrame:
    """Per item: highest trailing count and the first second it was reached.

    Works on the per-second counts alone; no view row is joined back.
    """
    counts = trailing_counts_by_second(per_second_counts(views), "item_id", window)
    best = counts.groupBy("item_id").agg(
        F.max(F.struct(F.col("items_count"), (-F.col("sec")).alias("neg_sec"))).alias("b"))
    return best.select("item_id", F.col("b.items_count").alias("peak_count"),
                       F.timestamp_seconds(-F.col("b.neg_sec")).alias("peak_second"))


def item_alert_summary(views: DataFrame, threshold: int = ALERT_THRESHOLD,
                       window: int = WINDOW_SECONDS) -> DataFrame:
    """Per item number: alerts raised, first and last alert time, highest count.

    Every view of an (item, second) shares that second's count, so the alerts of
    a second are its ``n`` views; the summary needs no per-view join.
    """
    counts = trailing_counts_by_second(per_second_counts(views), "item_id", window)
    hot = (counts.where(F.col("items_count") > threshold)
           .withColumn("item_no", item_number("item_id"))
           .where(F.col("item_no").isNotNull()))
    return (hot.groupBy(F.col("item_no").alias("item_id"))
            .agg(F.sum("n").cast("long").alias("alerts"),
                 F.min("min_ts").alias("first_ts"), F.max("max_ts").alias("last_ts"),
                 F.max("items_count").cast("int").alias("max_count")))


def tumbling_item_counts(views: DataFrame, seconds: int = 10) -> DataFrame:
    """Views per item in epoch-aligned, non-overlapping windows of exact event time."""
    win = F.window("ts", f"{seconds} seconds")
    return (views.where(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
            .groupBy(win.alias("w"), "item_id")
            .agg(F.count(F.lit(1)).alias("views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "item_id", "views"))


def item_spikes(views: DataFrame, min_views: int = 10, minutes: int = 60, deviations: int = 3) -> DataFrame:
    """Minutes in which an item's views jump far above its own past hour.

    A minute counts if it has ``min_views`` or more and lies more than
    ``deviations`` standard deviations above the average of the ``minutes``
    before it, in which minutes without views count 0. The first ``minutes`` of
    the data have no full past and give no rows. The test compares whole numbers
    (sums and sums of squares), so it does not depend on rounding.
    """
    per_minute = (views.where(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
                  .groupBy("item_id", F.floor(epoch_second("ts") / 60).alias("m"))
                  .agg(F.count(F.lit(1)).alias("views")))
    past = Window.partitionBy("item_id").orderBy("m").rangeBetween(-minutes, -1)
    whole = F.col("views").cast("decimal(18,0)")
    total = F.coalesce(F.sum("views").over(past), F.lit(0))
    squares = F.coalesce(F.sum((whole * whole).cast("decimal(28,0)")).over(past), F.lit(0))
    compared = (per_minute.withColumn("total", total).withColumn("squares", squares)
                .withColumn("above", (F.col("views") * minutes - F.col("total")).cast("decimal(18,0)")))
    spread = F.col("squares") * minutes - F.col("total").cast("decimal(18,0)") * F.col("total").cast("decimal(18,0)")
    return (compared.where((F.col("views") >= min_views) & (F.col("above") > 0)
                           & (F.col("above") * F.col("above") > spread * deviations ** 2)
                           & (F.col("m") >= per_minute.agg(F.min("m")).scalar() + minutes))
            .select("item_id", F.timestamp_seconds(F.col("m") * 60).alias("minute"), "views",
                    (F.col("total") / minutes).alias("baseline")))


def minutes_by_client(views: DataFrame) -> DataFrame:
    """Views per item, minute (numbered from 1970) and address."""
    return (views.where(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
            .groupBy("item_id", F.floor(epoch_second("ts") / 60).alias("m"), "user_ip").agg(F.count(F.lit(1)).alias("n")))


def alerts_with_followup(by_client: DataFrame, threshold: int = ALERT_THRESHOLD, minutes: int = 5,
                         due: Column | None = None) -> DataFrame:
    """Items' minutes with more than ``threshold`` views, and what follows in the ``minutes`` after each.

    Takes :func:`minutes_by_client`. ``due`` restricts the alerts by their minute
    ``m``. Each row is handed to the alerts it may follow, so nothing is joined by
    a range of times. An address counts for an alert in the first minute after it
    that has the address, so the handed-out rows are added up where they are made.
    """
    due = F.lit(True) if due is None else due
    alerts = by_client.where(due).groupBy("item_id", "m").agg(F.sum("n").alias("views")).where(F.col("views") > threshold)
    before = F.explode(F.sequence(F.col("m") - minutes, F.col("m") - 1))
    last = F.lag("m").over(Window.partitionBy("item_id", "user_ip").orderBy("m"))
    first = F.col("user_ip").isNotNull() & (F.col("last").isNull() | (F.col("last") <= F.col("m")))
    followed = (by_client.withColumn("last", last).select("item_id", before.alias("m"), "user_ip", "last", "n").where(due)
                .groupBy("item_id", "m").agg(F.sum("n").alias("n"), F.count_if(first).alias("clients")))
    return (alerts.join(followed, ["item_id", "m"], "left")
            .select("item_id", F.timestamp_seconds(F.col("m") * 60).alias("minute"), "views",
                    F.coalesce("n", F.lit(0)).alias("followup_views"), F.coalesce("clients", F.lit(0)).alias("followup_clients")))
