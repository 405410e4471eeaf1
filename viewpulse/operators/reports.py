"""Reports over view events: device types, time profiles, items and duplicates.

All are single aggregates with a map-side partial step; where a report needs
another table, the views are reduced first and the join runs on the reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions import epoch_second, item_number, period_start, second_start, strip_outer_space
from viewpulse.operators.blocklist import KEY, blocked_keys, first_block_times

LATE_AFTER_SECONDS = 5


def views_by_device_type(views: DataFrame) -> DataFrame:
    """Views per device type as exact text; null is its own group."""
    return views.groupBy("device_type").agg(F.count(F.lit(1)).alias("views"))


def clean_views_by_device_type(views: DataFrame, puts: DataFrame) -> DataFrame:
    """Views per device type after blocked addresses are removed.

    Views are first reduced to (address, device type) counts; the anti join then
    runs on those, and null addresses are kept.
    """
    parts = views.groupBy("user_ip", "device_type").agg(F.count(F.lit(1)).alias("rows"))
    keys = blocked_keys(puts)
    kept = parts.join(keys, parts["user_ip"] == keys[KEY], "left_anti")
    return kept.groupBy("device_type").agg(F.sum("rows").cast("long").alias("views"))


def hourly_views_by_device_type(views: DataFrame) -> DataFrame:
    """Views per UTC hour of event time and device type."""
    return (views.where(F.col("ts").isNotNull())
            .groupBy(period_start("ts", 3600).alias("hour"), "device_type")
            .agg(F.count(F.lit(1)).alias("views")))


def views_per_second(views: DataFrame) -> DataFrame:
    """Views in each second of event time that has any."""
    return (views.where(F.col("ts").isNotNull())
            .groupBy(second_start("ts").alias("second"))
            .agg(F.count(F.lit(1)).alias("views")))


def arrival_delay_profile(views: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per minute of arrival: rows, rows without event time, late rows and the largest delay."""
    delay_us = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    return (views.groupBy(period_start("arrival_ts", 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("ts").isNull()).alias("null_ts"),
                 F.count_if(delay_us > late_after * 1_000_000).alias("late_rows"),
                 F.max(delay_us / F.lit(1_000_000.0)).alias("max_delay_s")))


def duplicate_view_rows(views: DataFrame) -> DataFrame:
    """Rows identical in every column that occur more than once, with their copies."""
    cols = views.columns
    # Most rows have no copy, so counting before the shuffle would only fill memory.
    return (views.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def ip_device_counts(views: DataFrame) -> DataFrame:
    """Addresses showing more than one device, with device, type and view counts."""
    device = F.when(F.col("device_id") != "NULL", F.col("device_id"))
    return (views.where(F.col("user_ip").isNotNull())
            .groupBy("user_ip")
            .agg(F.countDistinct(device).alias("devices"),
                 F.countDistinct("device_type").alias("device_types"),
                 F.count(F.lit(1)).alias("views"))
            .where(F.col("devices") > 1))


def item_view_totals(views: DataFrame) -> DataFrame:
    """Per item text: views, distinct addresses, first and last view time."""
    return (views.where(F.col("item_id").isNotNull())
            .groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.countDistinct("user_ip").alias("distinct_ips"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def top_items_by_views(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed items, ties broken by item text; rank starts at 1.

    The sort keeps only ``k`` rows per task before the final merge.
    """
    totals = (views.where(F.col("item_id").isNotNull())
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("views")))
    top = totals.orderBy(F.col("views").desc(), F.col("item_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("views").desc(), F.col("item_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "item_id", "views")


def unknown_item_views(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Views whose item text does not resolve to a catalog item, per raw text.

    Views are reduced to one row per distinct item text before the lookup.
    """
    per_text = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("views"))
    known = catalog.select(F.col("item_id").alias("known_id")).distinct()
    numbered = per_text.withColumn("item_no", item_number("item_id"))
    return (numbered.join(known, numbered["item_no"] == known["known_id"], "left_anti")
            .select("item_id", "views"))


def sample_view_events(views: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    ``views`` must come straight from files: a row is chosen by its place in its
    file and the seed, so the sample does not depend on how the scan is split.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return views.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def views_by_normalized_device_type(views: DataFrame) -> DataFrame:
    """Views per device type with case and outer spaces folded, so variant spellings merge."""
    return (views.groupBy(F.lower(strip_outer_space("device_type")).alias("device_type"))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.countDistinct("device_type").alias("spellings")))


def burst_senders(views: DataFrame, min_per_second: int = 3) -> DataFrame:
    """Addresses with at least ``min_per_second`` views in some second, and their peak.

    Rows are counted per (address, second) first; the peak is a max over those.
    """
    per_second = (views.where(F.col("user_ip").isNotNull() & F.col("ts").isNotNull())
                  .groupBy("user_ip", epoch_second("ts").alias("sec"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_second.groupBy("user_ip")
            .agg(F.max("n").alias("peak_per_second"),
                 F.count_if(F.col("n") >= min_per_second).alias("burst_seconds"))
            .where(F.col("peak_per_second") >= min_per_second))


def unblocked_burst_senders(views: DataFrame, puts: DataFrame, min_per_second: int = 3) -> DataFrame:
    """Burst senders that have no blocklist entry: bots the blocklist misses."""
    bursts = burst_senders(views, min_per_second)
    keys = blocked_keys(puts)
    return bursts.join(keys, bursts["user_ip"] == keys[KEY], "left_anti")


def blocked_views_by_arrival_hour(views: DataFrame, puts: DataFrame) -> DataFrame:
    """Per hour of arrival: views, and views from addresses already blocked when they arrived."""
    since = first_block_times(puts)
    joined = views.join(since, views["user_ip"] == since[KEY], "left")
    blocked = F.col("blocked_since").isNotNull() & (F.col("blocked_since") <= F.col("arrival_ts"))
    return (joined.groupBy(period_start("arrival_ts", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("views"), F.count_if(blocked).alias("blocked_views")))


def catalog_revisions(catalog: DataFrame) -> DataFrame:
    """Items with more than one catalog row, with how many rows and distinct descriptions."""
    return (catalog.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("description").alias("descriptions"))
            .where(F.col("rows") > 1))
