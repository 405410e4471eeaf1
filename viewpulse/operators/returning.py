"""Clients that come back, from a small summary of each hour.

An hour's clients are kept as a theta sketch: a sample of their hashes of bounded
size. Two sketches are enough to estimate how many clients the hours share, so the
views themselves are read only once, when their hour is summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import period_start

#: Hashes a sketch keeps, as a power of two: up to 128 KB an hour, and a standard error of 0.8 % of both hours' clients.
SKETCH_BITS = 14
#: Hours that are compared with as many others in one piece.
BLOCK = 128


def hourly_clients(views: DataFrame) -> DataFrame:
    """One sketch of the client addresses of each UTC hour of event time, as (hour, clients)."""
    return (views.where("ts IS NOT NULL AND user_ip IS NOT NULL")
            .groupBy(period_start("ts", 3600).alias("hour"))
            .agg(F.theta_sketch_agg("user_ip", SKETCH_BITS).alias("clients")))


def returning_clients(hours: DataFrame) -> DataFrame:
    """Estimate the clients seen in both hours, for every hour and each later one.

    The hours are compared block by block, so that no task takes them all.
    """
    block = F.floor(F.unix_seconds("hour") / F.lit(3600 * BLOCK))
    lowest, highest = hours.agg(F.min(block), F.max(block)).first()
    if lowest is None:
        return hours.select("hour", F.col("hour").alias("later_hour"), F.lit(0).cast("long").alias("clients_estimate"))
    others = F.explode(F.sequence(F.lit(lowest), F.lit(highest)))
    dealt = hours.withColumn("block", block).withColumn("other", others)
    earlier = dealt.where("block <= other").select("hour", "clients", F.col("block").alias("a"), F.col("other").alias("b"))
    later = dealt.where("block >= other").select(F.col("hour").alias("later_hour"), F.col("clients").alias("later_clients"),
                                                 F.col("other").alias("a"), F.col("block").alias("b"))
    both = F.theta_sketch_estimate(F.theta_intersection("clients", "later_clients"))
    return earlier.join(later, ["a", "b"]).where("hour < later_hour").select("hour", "later_hour", both.alias("clients_estimate"))
