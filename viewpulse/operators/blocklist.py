"""The blocklist: a key-value store of blocked client addresses, kept as put versions.

Every put is kept as one row (``suspicious_ip``, ``name``, ``put_ts``) in an
append-only Parquet table. The store's state at any moment is the latest put per
key at or before it; among puts at the same latest time the greatest name wins,
a null name counting lowest. Keys are exact text: case and spaces count, and a
put with a null key is dropped. Entries are never deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.schemas import BLOCKLIST_PUT
from viewpulse.workspace import path_exists

KEY = "suspicious_ip"


def latest_per_key(puts: DataFrame) -> DataFrame:
    """One row per non-null key with the name and time of its latest put.

    ``max`` over a (put_ts, name) struct orders by time, then name with nulls
    lowest, so this is a plain aggregate with a map-side partial step rather
    than a sort of every key's history.
    """
    latest = (puts.where(F.col(KEY).isNotNull())
              .groupBy(KEY)
              .agg(F.max(F.struct("put_ts", "name")).alias("v")))
    return latest.select(KEY, F.col("v.name").alias("name"), F.col("v.put_ts").alias("put_ts"))


def blocklist_as_of(puts: DataFrame, as_of) -> DataFrame:
    """The store's state from the puts made at or before ``as_of``."""
    return latest_per_key(puts.where(F.col("put_ts") <= F.lit(as_of).cast("timestamp")))


def blocklist_history(puts: DataFrame) -> DataFrame:
    """Per key: number of puts, first and last put time, distinct non-null names."""
    return (puts.where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("puts"),
                 F.min("put_ts").alias("first_put_ts"),
                 F.max("put_ts").alias("last_put_ts"),
                 F.countDistinct("name").alias("names")))


def blocked_keys(puts: DataFrame) -> DataFrame:
    """The distinct non-null blocked addresses, whatever their put time."""
    return puts.where(F.col(KEY).isNotNull()).select(KEY).distinct()


def first_block_times(puts: DataFrame) -> DataFrame:
    """Per blocked address, the time it was first put; it blocks from then on."""
    return (puts.where(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.min("put_ts").alias("blocked_since")))


def drop_blocklisted(views: DataFrame, puts: DataFrame, key: str = "user_ip") -> DataFrame:
    """Views whose address has no blocklist entry; null addresses and repeats are kept.

    A left anti join against the distinct keys. Spark broadcasts the key set only
    if its size in bytes allows; otherwise both sides shuffle on the address and
    adaptive execution splits a hot address across tasks.
    """
    keys = blocked_keys(puts)
    return views.join(keys, views[key] == keys[KEY], "left_anti")


def blocklist_lookup(views: DataFrame, puts: DataFrame) -> DataFrame:
    """For each distinct non-null address of the views: is it blocked, and by whom."""
    ips = views.where(F.col("user_ip").isNotNull()).select("user_ip").distinct()
    state = latest_per_key(puts)
    joined = ips.join(state, ips["user_ip"] == state[KEY], "left")
    return joined.select("user_ip", F.col(KEY).isNotNull().alias("is_suspicious"), "name")


def with_entry_in_force(views: DataFrame, puts: DataFrame) -> DataFrame:
    """Every view with ``name`` and ``put_ts`` of the blocklist entry in force when it arrived.

    That is the latest put for the address up to ``arrival_ts``, with the greatest
    name among puts of one time; both columns are null where there is none.

    Puts are gathered per address and hour, with the entry that the hour began
    with. So each view meets one row, however often its address was put, and a
    crawler's views can be split between tasks.
    """
    hour = lambda ts: F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).alias("hour")
    entries = (puts.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("ip"), "put_ts").agg(F.max("name").alias("name"))
               .groupBy("ip", hour("put_ts")).agg(F.array_sort(F.collect_list(F.struct("put_ts", "name"))).alias("made")))
    seen = views.select(F.col("user_ip").alias("ip"), hour("arrival_ts")).distinct().join(entries.select("ip"), "ip", "left_semi")
    earlier = Window.partitionBy("ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (seen.join(entries, ["ip", "hour"], "full")
             .withColumn("before", F.last(F.element_at("made", -1), ignorenulls=True).over(earlier)))
    made = F.filter(hours["made"], lambda put: put["put_ts"] <= views["arrival_ts"])
    entry = F.coalesce(F.try_element_at(made, F.lit(-1)), hours["before"])
    return (views.join(hours, (views["user_ip"] == hours["ip"]) & (hour(views["arrival_ts"]) == hours["hour"]), "left")
            .select(*[views[c] for c in views.columns], entry["name"].alias("name"), entry["put_ts"].alias("put_ts")))


def blocked_views_by_ip(views: DataFrame, puts: DataFrame) -> DataFrame:
    """Per blocked address seen in the views: rows removed, first and last event time.

    Views are reduced per address before they meet the key set.
    """
    per_ip = (views.where(F.col("user_ip").isNotNull())
              .groupBy("user_ip")
              .agg(F.count(F.lit(1)).alias("views"),
                   F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    keys = blocked_keys(puts)
    return per_ip.join(keys, per_ip["user_ip"] == keys[KEY], "left_semi")


class BlocklistStore:
    """A blocklist kept as an append-only Parquet table of put versions.

    Later jobs read :meth:`current`; :meth:`as_of` reads the state at any past
    time. Putting the same versions again adds nothing, so replays and reruns
    leave the store unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> DataFrame:
        # A store that has never been written is empty.
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], BLOCKLIST_PUT)
        return self.spark.read.schema(BLOCKLIST_PUT).parquet(self.path)

    def current(self) -> DataFrame:
        return latest_per_key(self.versions())

    def as_of(self, when) -> DataFrame:
        return blocklist_as_of(self.versions(), when)

    def put(self, puts: DataFrame) -> None:
        """Record put versions; versions already in the store are skipped."""
        fresh = (puts.where(F.col(KEY).isNotNull())
                 .select(KEY, "name", F.col("put_ts").cast("timestamp").alias("put_ts"))
                 .dropDuplicates())
        known = self.versions()
        fresh = fresh.join(
            known,
            fresh[KEY].eqNullSafe(known[KEY]) & fresh["name"].eqNullSafe(known["name"])
            & fresh["put_ts"].eqNullSafe(known["put_ts"]),
            "left_anti")
        fresh.write.mode("append").parquet(self.path)

    def put_new_keys(self, keys: DataFrame, name: str, key: str = "user_ip",
                     put_ts: dt.datetime | None = None) -> None:
        """Put each non-null address in ``keys`` that has no entry yet.

        An address that is already blocked is left alone, whoever blocked it, so
        neither a rerun nor a second detector changes the store.
        """
        when = put_ts or dt.datetime.now(dt.timezone.utc)
        candidates = (keys.where(F.col(key).isNotNull()).select(F.col(key).alias(KEY)).distinct()
                      .withColumn("name", F.lit(name))
                      .withColumn("put_ts", F.lit(when).cast("timestamp")))
        state = self.current()
        new = candidates.join(state, KEY, "left_anti")
        new.write.mode("append").parquet(self.path)
