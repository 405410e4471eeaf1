"""Joins that keep working when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on the integer column ``key``, whose rows may be very unevenly spread on the left.

    A side that was just aggregated by ``key`` is already partitioned by it, and
    adaptive execution cannot split a partition it did not shuffle for the join.
    Joining on the key's bitwise complement makes the join shuffle both sides, so
    that a hot key's rows are dealt to several tasks.
    """
    a = left.withColumn("_k", F.bitwise_not(key))
    b = right.withColumn("_k", F.bitwise_not(key)).drop(key)
    return a.join(b, "_k", how).drop("_k")
