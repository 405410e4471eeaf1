"""Interleaving sources so that every stretch of the corpus follows target weights.

Each source is cut into blocks of equal size. A source with weight w should have
had w·t of its blocks by time t, so its k-th block is released at k/w and due at
(k+1)/w. Serving the released block that is due first keeps every source within
one block of its target at all times (the Pfair scheduling of Baruah et al.,
1996). When a source runs out, time passes faster for the others, which continue
in their proportions (the fair queueing of Bennett and Zhang, 1996).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.ranks import place_rows
from viewpulse.workspace import new_folder

#: Text bytes in a block, unless the corpus would then have more than ``MOST_BLOCKS``: its blocks are larger.
BLOCK_BYTES, MOST_BLOCKS = 1 << 16, 1_000_000
#: Times closer than this share of them count as equal.
CLOSE = 1e-12
#: Blocks that are stored at once.
BATCH = 1_000_000


def serve_blocks(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int]]:
    """All blocks in mixed order, as (source, number of the block in its source)."""
    # A source is used up at time n/w. Between two such ends, time passes at one over the weight still active.
    ends = sorted((n / w, w) for w, n in zip(weights, blocks))
    active = list(accumulate(w for _, w in reversed(ends)))[::-1]
    since, slot, i = 0.0, 0.0, 0
    ready, waiting = [(1 / w, s) for s, w in enumerate(weights)], []
    heapify(ready)
    served = [0] * len(weights)
    for t in range(1, sum(blocks) + 1):
        while i < len(ends) and slot + (ends[i][0] - since) * active[i] <= t:
            slot += (ends[i][0] - since) * active[i]
            since = ends[i][0]
            i += 1
        now = since + (t - slot) / active[i] if i < len(ends) else float("inf")
        while waiting and (waiting[0][0] < now * (1 - CLOSE) or not ready):
            s = heappop(waiting)[1]
            heappush(ready, ((served[s] + 1) / weights[s], s))
        s = heappop(ready)[1]
        yield s, served[s]
        served[s] += 1
        if served[s] < blocks[s]:
            heappush(waiting, (served[s] / weights[s], s))


def plan_slots(sizes: DataFrame, weights: Mapping[str, float] | None, block_bytes: int) -> DataFrame:
    """The time slot of every block: (source, block, slot) from (source, bytes).

    Each slot depends on those before it, so the blocks are dealt one by one here
    and stored in batches. Only a few numbers per source stay in memory.
    """
    spark = sizes.sparkSession
    given = {s: w for s, w in (weights or {}).items() if w > 0}
    least = min(given.values(), default=0)
    table = sorted(sizes.select("source", "bytes").collect())
    names = pa.array([s for s, _ in table], pa.string())
    targets = [given.get(s, least) if given else n ** 0.5 for s, n in table]
    order, slot, path = serve_blocks(targets, [(n - 1) // block_bytes + 1 for _, n in table]), 0, new_folder(spark, "slots")
    while (some := list(islice(order, BATCH))) or not slot:
        sources, numbers = (pa.array([x[i] for x in some], pa.int64()) for i in (0, 1))
        batch = pa.table({"source": names.take(sources), "block": numbers, "slot": pa.array(range(slot, slot + len(some)), pa.int64())})
        spark.createDataFrame(batch).write.mode("append").parquet(path)
        slot += len(some)
        if not some:
            break
    return spark.read.schema("source string, block long, slot long").parquet(path)


def place_in_mix(rows: DataFrame, weights: Mapping[str, float] | None, block_bytes: int, seed: int) -> DataFrame:
    """Add ``start``, ``block`` and ``slot`` to stored rows of (source, bytes, key)."""
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    block_bytes = max(block_bytes, total // MOST_BLOCKS)
    plan = plan_slots(rows.groupBy("source").agg(F.sum("bytes").alias("bytes")), weights, block_bytes)
    started = place_rows(rows, "bytes", rows.count(), "key", seed, "source")
    return started.withColumn("block", F.floor(F.col("start") / block_bytes)).join(plan, ["source", "block"])


def measured(docs: DataFrame, name: str, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """Store what mixing needs of every row: column ``name``, source, bytes and a key by which rows are shuffled."""
    rows = docs.select(F.col(name).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("bytes"),
                       F.xxhash64(id_col, text_col).alias("key"))
    path = new_folder(docs.sparkSession, "sizes")
    rows.write.parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def mix_order(docs: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id",
              source_col: str = "source", text_col: str = "text", block_bytes: int = BLOCK_BYTES,
              seed: int = 5) -> DataFrame:
    """The place of every row in the mixed corpus.

    ``weights`` gives each source's target share of the text; sources it does not
    name each weigh as much as the smallest named one, and without weights each
    source weighs the square root of its size. Rows without a source form one of
    their own. Returns (id, source, bytes, block, slot, start): the row's block
    within its source, the time slot of that block, and the bytes of its source
    before it. Sorting by (slot, start) gives the mixed order. A row longer than a
    block holds its slot, and its source then waits until the others have caught
    up. Every row is kept, also with a null or repeated id; null texts count one
    byte, as any row does on top of its text.
    """
    rows = measured(docs, id_col, id_col, source_col, text_col)
    return place_in_mix(rows, weights, block_bytes, seed).select(F.col("id").alias(id_col), "source", "bytes", "block", "slot", "start")


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id",
          source_col: str = "source", text_col: str = "text", task_bytes: int = 64 << 20) -> DataFrame:
    """The rows of ``docs`` in mixed order: sorted within and across partitions, columns unchanged.

    Rows are stored with a number first, by which they find their places: ids may
    be null or repeated.
    """
    spark = docs.sparkSession
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row"))
    path = new_folder(spark, "numbered")
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    fields = numbered.select("number", *[F.col(f"row.{c}").alias(n) for c, n in ((id_col, "id"), (source_col, "source"), (text_col, "text"))])
    path = new_folder(spark, "mix")
    order = place_in_mix(measured(fields, "number", "id", "source", "text"), weights, BLOCK_BYTES, 5)
    order.select(F.col("id").alias("number"), "slot", "start", "bytes").write.parquet(path)
    order = spark.read.parquet(path)
    end = order.agg(F.max("slot").alias("slot"), F.sum("bytes").alias("bytes")).first()
    tasks = (end["bytes"] or 0) // task_bytes + 1
    return (numbered.join(order.drop("bytes"), "number")
            .repartitionById(tasks, F.floor(F.col("slot") * tasks / F.lit((end["slot"] or 0) + 1)).cast("int"))
            .sortWithinPartitions("slot", "start").select("row.*"))
