"""Approximate statistics over view events.

Distinct counts use HyperLogLog sketches, which merge map-side, so a hot item or device type never gathers its addresses in one
task. Quantiles use Spark's mergeable quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.activity import ip_activity

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Size of an item's sketch, as a power of two; about 1 % standard error.
ITEM_SKETCH_BITS = 14
# Quantile summary accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 1000
QUANTILES = (0.5, 0.9, 0.99, 0.999)
HEAVY_SHARE = 0.01


def approx_distinct_ips_per_item(views: DataFrame, bits: int = ITEM_SKETCH_BITS) -> DataFrame:
    """Estimated distinct non-null addresses per non-null item text.

    These sketches grow with what they hold, so the many items that few addresses
    view cost little.
    """
    return (views.where(F.col("item_id").isNotNull())
            .groupBy("item_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_ip", bits)).alias("ips_estimate")))


def approx_distinct_ips_by_device_type(views: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct addresses per device type, plus one row for all rows.

    One pass: ``rollup`` builds the per-type sketches and the overall one together.
    """
    rolled = (views.rollup("device_type")
              .agg(F.approx_count_distinct("user_ip", rsd).alias("ips_estimate"),
                   F.grouping("device_type").alias("g")))
    return rolled.select(
        F.when(F.col("g") == 1, F.lit("all")).otherwise(F.lit("device")).alias("scope"),
        "device_type", "ips_estimate")


def approx_ip_event_count_quantiles(views: DataFrame, quantiles=QUANTILES,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of views per address; each value is one of the observed counts."""
    qs = list(quantiles)
    agg = ip_activity(views).agg(
        F.percentile_approx("number_of_events", qs, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("values").alias("value"))
    return (agg.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.value").cast("long").alias("value")))


def approx_top_items(views: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Items holding at least ``share`` of all views with an item, with their counts.

    Counting per item is one aggregate whose map side emits one row per item
    and task, which is already as small as a sketch would be, so the counts here
    are exact; only the cut-off is fixed by the share.
    """
    with_item = views.where(F.col("item_id").isNotNull())
    per_item = with_item.groupBy("item_id").agg(F.count(F.lit(1)).alias("views_estimate"))
    total = with_item.count()
    return per_item.where(F.col("views_estimate") >= F.lit(total * share))
