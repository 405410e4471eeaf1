"""Samples of a bounded size for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int, *keys: str, seed: int = 1) -> DataFrame:
    """At most ``size`` rows, chosen and ordered by a seeded hash of ``keys``.

    Rows are thinned where they are read, so that all tasks together pass on
    about ``size`` of them, not ``size`` each. Rows with equal keys share their
    fate. Columns other than ``keys`` are untouched.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 40))
    total = max(rows.count(), 1)
    return rows.where(place < int(min(1.0, size / total) * (1 << 40))).orderBy(place, *keys).limit(size)


def even_sample(rows: DataFrame, size: int, group: str, *keys: str, seed: int = 1) -> DataFrame:
    """About ``size`` rows and no more, to which each value of ``group`` gives as many as the others, if it has them.

    Rows are thinned where they are read, by the number of rows that their group has.
    Only the ``size`` largest groups take part, as there is no row for any more.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 40))
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).orderBy(F.desc("_rows"), group).limit(size)
    quota = size / max(counts.count(), 1)
    return (rows.join(F.broadcast(counts), group).where(place < F.lit(quota) / F.col("_rows") * (1 << 40))
            .orderBy(place, *keys).limit(size).drop("_rows"))
