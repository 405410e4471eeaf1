"""Per-address activity and the bot rate rule.

The rate of an address is ``number_of_events / ts_diff``: views with an item,
over the whole seconds between its first and last event. An address whose rate
is strictly above ``max_rate`` is a bot. A span of zero (a burst inside one
second) or an unknown span never qualifies, and there is no minimum count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions import epoch_second, period_start

DEFAULT_MAX_RATE = 1.0


def activity_parts(views: DataFrame, keys=("user_ip",), item: str = "item_id",
                   ts: str = "ts") -> DataFrame:
    """Partial activity per ``keys``: events with an item, first and last second, rows.

    These parts add up: counts sum and the bounds take min and max, so callers
    can roll them up to coarser keys without touching the rows again.
    """
    sec = epoch_second(ts)
    return views.groupBy(*keys).agg(
        F.count(item).alias("number_of_events"),
        F.min(sec).alias("first_sec"),
        F.max(sec).alias("last_sec"),
        F.count(F.lit(1)).alias("rows"),
    )


def is_bot_rate(number_of_events, ts_diff, max_rate: float = DEFAULT_MAX_RATE):
    """The strict rate test; a null or zero span gives null, which never passes."""
    return F.try_divide(F.col(number_of_events).cast("double"), F.col(ts_diff)) > F.lit(max_rate)


def ip_activity(views: DataFrame, key: str = "user_ip", item: str = "item_id",
                ts: str = "ts") -> DataFrame:
    """Per address: views with an item, and seconds from its first to its last event.

    One aggregate with a map-side partial step, so a crawler holding a large
    share of the rows costs one partial row per task, not a skewed shuffle.
    """
    return (activity_parts(views, (key,), item, ts)
            .select(key, "number_of_events",
                    (F.col("last_sec") - F.col("first_sec")).alias("ts_diff")))


def suspicious_ips(views: DataFrame, max_rate: float = DEFAULT_MAX_RATE,
                   key: str = "user_ip") -> DataFrame:
    """Addresses whose rate over the whole input is above ``max_rate``."""
    return (ip_activity(views, key)
            .where(is_bot_rate("number_of_events", "ts_diff", max_rate))
            .select(key))


def suspicious_ips_by_hour(views: DataFrame, max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    """The rate rule applied within each UTC hour of event time."""
    hourly = activity_parts(
        views.where(F.col("ts").isNotNull()).withColumn("hour", period_start("ts", 3600)),
        ("hour", "user_ip"))
    return (hourly
            .withColumn("ts_diff", F.col("last_sec") - F.col("first_sec"))
            .where(is_bot_rate("number_of_events", "ts_diff", max_rate))
            .select("hour", "user_ip", "number_of_events", "ts_diff"))


def _decade(n, d, k):
    """True when n / d >= 10**k, checked in exact arithmetic for integer k."""
    p = F.pow(F.lit(10.0), F.abs(k))
    return F.when(k >= 0, n >= d * p).otherwise(n * p >= d)


def ip_rate_distribution(views: DataFrame) -> DataFrame:
    """Addresses and their views per order of magnitude of rate, floor(log10(rate)).

    The logarithm gives a first guess; an exact comparison against powers of ten
    corrects it, so rates of exactly 0.1, 1 or 10 land in the right bucket.
    """
    act = ip_activity(views).where((F.col("ts_diff") > 0) & (F.col("number_of_events") > 0))
    n, d = F.col("number_of_events").cast("double"), F.col("ts_diff").cast("double")
    guess = F.floor(F.log10(n / d)).cast("int")
    bucket = (F.when(_decade(n, d, guess + 1), guess + 1)
              .when(_decade(n, d, guess), guess)
              .otherwise(guess - 1))
    return (act.withColumn("bucket", bucket)
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("addresses"),
                 F.sum("number_of_events").cast("long").alias("views")))


def bot_share_by_device_type(views: DataFrame, max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    """Per device type: views, views from flagged addresses, and their share.

    Rows are reduced once to (address, device type) parts; the rate rule runs on
    their roll-up per address, and the flags join back to the parts, never to
    the rows.
    """
    parts = activity_parts(views, ("user_ip", "device_type"))
    per_ip = (parts.groupBy("user_ip")
              .agg(F.sum("number_of_events").alias("number_of_events"),
                   (F.max("last_sec") - F.min("first_sec")).alias("ts_diff")))
    flagged = (per_ip.where(F.col("user_ip").isNotNull()
                            & is_bot_rate("number_of_events", "ts_diff", max_rate))
               .select("user_ip", F.lit(True).alias("is_bot")))
    joined = parts.join(flagged, "user_ip", "left")
    return (joined.groupBy("device_type")
            .agg(F.sum("rows").cast("long").alias("views"),
                 F.sum(F.when(F.col("is_bot"), F.col("rows")).otherwise(0)).cast("long")
                 .alias("bot_views"))
            .withColumn("bot_share", F.col("bot_views") / F.col("views")))


def hourly_block_replay(views: DataFrame, max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    """Hour-by-hour replay of detection and blocking over event time.

    An address is flagged at hour h when its rate over all its rows up to the end
    of h passes the rule, and blocked in every later hour. Rows are reduced to
    (address, hour) parts first; the running totals are a window per address over
    its hours, which is small however many rows the address sends.
    """
    timed = views.where(F.col("ts").isNotNull()).withColumn("hour", period_start("ts", 3600))
    parts = activity_parts(timed, ("user_ip", "hour"))
    upto = Window.partitionBy("user_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    running = (parts.where(F.col("user_ip").isNotNull())
               .withColumn("cum_events", F.sum("number_of_events").over(upto))
               .withColumn("cum_span", F.max("last_sec").over(upto) - F.min("first_sec").over(upto))
               .withColumn("flag_hour", F.when(is_bot_rate("cum_events", "cum_span", max_rate),
                                               F.col("hour"))))
    first_flag = running.groupBy("user_ip").agg(F.min("flag_hour").alias("first_flag_hour"))
    marked = parts.join(first_flag, "user_ip", "left")
    per_hour = marked.groupBy("hour").agg(
        F.sum("rows").cast("long").alias("views"),
        F.sum(F.when(F.col("hour") > F.col("first_flag_hour"), F.col("rows")).otherwise(0))
        .cast("long").alias("dropped"))
    newly = (first_flag.where(F.col("first_flag_hour").isNotNull())
             .groupBy(F.col("first_flag_hour").alias("hour"))
             .agg(F.count(F.lit(1)).alias("newly_blocked")))
    return (per_hour.join(newly, "hour", "left")
            .select("hour", "views", "dropped",
                    F.coalesce("newly_blocked", F.lit(0)).cast("long").alias("newly_blocked")))
