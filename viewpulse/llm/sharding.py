"""Shuffling a corpus into shards in two passes.

The first pass deals rows to buckets by a seeded hash of their key, the second
shuffles each bucket, which fits in memory, and writes it (the external shuffle
of Rao, 1961). The text moves once, and the row order depends on the seed alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.ranks import running_offsets

#: Text bytes that a bucket holds on average, and the most tasks that shuffle buckets.
BUCKET_BYTES, MOST_TASKS = 8 << 20, 50_000


def write_shards(docs: DataFrame, folder: str, shards: int = 8, key: str = "doc_id",
                 text_col: str = "text", seed: int = 17) -> DataFrame:
    """Write ``docs`` in random order to ``folder``/shard=0, 1, … and return what was written.

    Row counts of shards differ by at most one. The rows keep all their columns
    and gain ``shard`` and ``slot``, their position in the shard, gapless from 0;
    columns of those names are replaced. Rows with equal or null keys go to one
    bucket, so ``key`` should be close to unique. Null texts are kept. An empty
    table writes an empty folder. ``folder`` must not exist.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.count("*").alias("n"), F.sum(F.octet_length(text_col)).alias("bytes")).first()
    buckets = (size["bytes"] or 0) // BUCKET_BYTES + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets))
    counts = docs.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_n"))
    starts = running_offsets(counts, "_bucket", "_n").select("_bucket", "before")

    dealt = (docs.select(bucket.alias("_bucket"), F.struct(*docs.columns).alias("_row"))
             .repartition(min(buckets, MOST_TASKS), "_bucket")
             .sortWithinPartitions("_bucket", F.xxhash64(F.col(f"_row.{key}"))))
    shuffled = (dealt.groupBy("_bucket").agg(F.collect_list("_row").alias("_rows"))
                .select("_bucket", F.posexplode(F.shuffle("_rows", seed)).alias("_at", "_row")))
    place = F.col("before") + F.col("_at")
    shard = F.floor(place * shards / F.lit(max(size["n"], 1)))
    first = F.ceil(shard * F.lit(size["n"]) / F.lit(shards))
    (shuffled.join(F.broadcast(starts) if buckets <= MOST_TASKS else starts, "_bucket")
     .select("_row.*", shard.cast("int").alias("shard"), (place - first).cast("long").alias("slot"))
     .write.partitionBy("shard").parquet(folder))
    return spark.read.schema(docs.withColumns({"slot": F.lit(0).cast("long"), "shard": F.lit(0)}).schema).parquet(folder)
