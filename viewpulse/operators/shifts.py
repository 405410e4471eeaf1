"""Lasting shifts in an item's traffic, found by cumulative sums (Page, 1954).

An item's first hour gives its baseline. From then on, what each minute has above
the baseline, less a slack, adds up and never falls below 0; so does what it
lacks. Once a sum passes its limit, the traffic has shifted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions import epoch_second

# The functions that run on executors travel with the job, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Minutes that give a baseline; the slack, as a part of the baseline; and how many baselines a sum must pass.
BASELINE_MINUTES, SLACK, LIMIT = 60, 4, 15


def shifts_of(minutes: Sequence[int], counts: Sequence[int], length: int) -> Iterator[tuple[int, str, int, int]]:
    """One item's shifts, as (minute, direction, first minute of the drift, views in the baseline).

    Amounts are multiplied by ``BASELINE_MINUTES * SLACK``, which makes them whole.
    """
    views = np.zeros(length, np.int64)
    views[minutes] = counts
    start = BASELINE_MINUTES
    while start < length:
        total = int(views[start - BASELINE_MINUTES:start].sum())
        level = max(total, BASELINE_MINUTES)
        above = (views[start:] * BASELINE_MINUTES - total) * SLACK
        first = None
        for direction, steps in (("up", above - level), ("down", -above - level)):
            sums = np.append(0, np.cumsum(steps))
            lowest = np.minimum.accumulate(sums)
            over = np.flatnonzero(sums - lowest > LIMIT * SLACK * level)
            if len(over) and (first is None or over[0] - 1 < first[0]):
                first = int(over[0]) - 1, direction, int(np.flatnonzero(sums[:over[0]] == lowest[over[0]])[-1])
        if first is None:
            return
        yield start + first[0], first[1], start + first[2], total
        start += first[0] + 1 + BASELINE_MINUTES


def item_traffic_shifts(views: DataFrame) -> DataFrame:
    """When each item's traffic drifts lastingly up or down, too slowly to show as a spike.

    Minutes run from the first to the last with a view of any item. A baseline
    below one view a minute counts as one. After a shift the item begins anew: the
    next hour gives its new baseline. An item costs one number per minute, however
    often it is viewed. Views without a time or an item are left out.
    """
    per_minute = (views.where(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
                  .groupBy("item_id", F.floor(epoch_second("ts") / 60).alias("m")).agg(F.count(F.lit(1)).alias("n")))
    first, last = per_minute.agg(F.coalesce(F.min("m"), F.lit(0)), F.coalesce(F.max("m"), F.lit(0))).first()

    def search(minutes: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([list(shifts_of(at, n, last - first + 1)) for at, n in zip(minutes, counts)])

    found = F.pandas_udf(search, "array<struct<at:long,direction:string,since:long,total:long>>")
    time = lambda at: F.timestamp_seconds((F.col(at) + F.lit(first)) * 60)
    return (per_minute.groupBy("item_id").agg(F.collect_list(F.struct((F.col("m") - F.lit(first)).alias("m"), "n")).alias("v"))
            .select("item_id", F.inline(found("v.m", "v.n")))
            .select("item_id", time("at").alias("minute"), "direction", time("since").alias("started"),
                    (F.col("total") / BASELINE_MINUTES).alias("baseline")))
