"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node hands its larger
neighbours its smallest neighbour, then its smaller ones (the large-star and
small-star operations of Kiveris et al., 2014). Each round is two shuffled joins
over a link table that never grows beyond the input's size; the rounds needed
grow with the logarithm of the longest chain. Every round is written to the
shared folder, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.joins import spread_join
from viewpulse.workspace import new_folder


def _relink(links: DataFrame, nearest: DataFrame) -> DataFrame:
    """For links (u, v): link v to the smallest node seen from u."""
    return (spread_join(links, nearest, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .where("u > v"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return _relink(both.where("v > u"), nearest).union(
        nearest.where("low < u").select("u", F.col("low").alias("v"))).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("u").agg(F.min("v").alias("low"))
    return _relink(links, nearest).union(
        nearest.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two integer columns, the ends of each link, in any order;
    repeats and loops are allowed, null ends are not. Returns (node, root), one
    row for each node that has a link to another. No links give no rows.
    """
    spark = links.sparkSession
    a, b = links.columns[:2]
    now = (links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
           .where("u > v").distinct())
    before = None
    while True:
        path = new_folder(spark, "links")
        now.write.parquet(path)
        links = spark.read.schema("u long, v long").parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        now = _small_star(_large_star(links))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
