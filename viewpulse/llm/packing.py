"""Packing tokenised documents into training sequences with little padding.

Documents longer than a sequence are cut into full sequences and a rest. How the
rests share sequences is a cutting-stock problem over the histogram of their
lengths, which stays small however many documents there are: a linear program
chooses how often to use each pattern of lengths, and a knapsack over the
program's prices finds patterns worth adding (Gilmore and Gomory, 1961). Every
document then finds its pattern from its rank among those of its length. Each
pattern is used evenly over the whole corpus, so that sequences hold documents
from about the same place and follow the order of the corpus.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.ranks import rank_rows
from viewpulse.workspace import new_folder

LENGTH, END_ID = 2048, 1
#: Lengths are planned in the largest of these units of tokens that wastes at most ``WASTE`` of all tokens.
UNITS, WASTE = (8, 4, 2, 1), 0.01
#: How much patterns are priced by earlier prices, and how near its bound the program may stop.
SMOOTH, CLOSE = 0.85, 1e-3
#: Stretches of the corpus over which the uses of each pattern are spread.
STRETCHES = 256
#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


#: The one special token: texts that spell it out get its id.
SPECIAL = {"<|endoftext|>": 50256}
#: Runs of white space so long that the splitting pattern would run out of stack.
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{10000,}+)")


class Encoder:
    """Token ids of whole texts as little-endian 32-bit bytes."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.coding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=SPECIAL,
                                        mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs})

    def plain(self, text: str) -> bytes:
        return np.array(self.coding.encode(text, allowed_special="all"), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if len(text) < 10000:
            return self.plain(text)
        first, *rest = LONG_SPACE.split(text)
        ids = [self.plain(first)]
        for space, after in zip(rest[::2], rest[1::2]):
            # The last white space before a word belongs to what follows it.
            cut = len(space) - bool(after)
            ids += self.plain(space[:cut]), self.plain(space[cut:] + after)
        return b"".join(ids)


def cut_documents(docs: DataFrame, ranks: bytes, keep_ids: bool, id_col: str, text_col: str,
                  order_col: str | None) -> DataFrame:
    """The pieces of every document, at most ``LENGTH`` tokens each; ``place`` is -1 where no order is given."""
    ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                rows = []
                for key, text, place in batch.iloc[lo:lo + 500].itertuples(index=False):
                    ids = (encoder.ids(text) if text else b"") + END_ID.to_bytes(4, "little")
                    for at in range(0, len(ids), 4 * LENGTH):
                        piece = ids[at:at + 4 * LENGTH]
                        rows.append((key, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4, piece if keep_ids else None, place))
                yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "ids", "place"])

    place = F.coalesce(F.col(order_col), F.lit(-1)) if order_col else F.lit(-1)
    return (docs.select(F.col(id_col).cast("long").cast("string").alias("id"), F.col(text_col).alias("text"), place.cast("long").alias("place"))
            .mapInPandas(pieces, "id string, start long, length long, ids_crc32 long, doc_tokens long, ids binary, place long"))


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """How many items of each size make the dearest pattern that fits."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        fit = np.searchsorted(sizes, w, "right")
        worth[w] = worth[w - 1]
        if fit:
            values = prices[:fit] + worth[w - sizes[:fit]]
            i = int(values.argmax())
            if values[i] > worth[w]:
                worth[w], last[w] = values[i], i
    pattern = np.zeros(len(sizes))
    w = room
    while w:
        if last[w] < 0:
            w -= 1
        else:
            pattern[last[w]] += 1
            w -= sizes[last[w]]
    return pattern


def plan_patterns(demand: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns of sizes that fit in ``room``, with their uses, that together hold ``demand`` (size: number)."""
    sizes = np.array(sorted(s for s, n in demand.items() if n))
    if not len(sizes):
        return []
    left = np.array([demand[int(s)] for s in sizes])
    basis, cost = np.diag(room // sizes).astype(float), np.ones(len(sizes))
    inverse, uses = np.diag(1 / (room // sizes)), left / (room // sizes)
    # Prices swing between steps, so patterns are priced near the prices that gave the best bound so far.
    centre, bound = sizes / room, 0.0
    for _ in range(12 * len(sizes)):
        prices = (cost[:, None] * inverse).sum(axis=0)
        cheapest = int(prices.argmin())
        if prices[cheapest] < -1e-9:  # holding more items of this size than there are would pay
            new, new_cost = np.zeros(len(sizes)), 0.0
            new[cheapest] = -1
        else:
            new_cost = 1.0
            for trial in (SMOOTH * centre + (1 - SMOOTH) * prices, prices):
                new = best_pattern(trial, sizes, room)
                scale = max(trial @ new, 1.0)
                if trial @ left / scale > bound:
                    centre, bound = trial / scale, trial @ left / scale
                if prices @ new > 1 + 1e-7:
                    break
            if prices @ new <= 1 + 1e-7 or uses @ cost <= bound * (1 + CLOSE):
                break
        change = (inverse * new).sum(axis=1)
        ratio = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out], cost[out] = new, new_cost
        uses = uses - ratio[out] * change
        uses[out] = ratio[out]
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    plan = []
    basis, uses = basis[:, cost > 0], uses[cost > 0]
    part = uses - np.floor(uses + 1e-6)
    for i, most in [*((i, int(uses[i] + 1e-6)) for i in range(len(uses))), *((i, 1) for i in np.argsort(-part))]:
        pattern = basis[:, i].astype(int)
        used = min(most, int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if used > 0:
            left = left - used * pattern
            plan.append((used, {int(s): int(k) for s, k in zip(sizes, pattern) if k}))
    bins: list[tuple[int, Counter]] = []
    for i in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[i])):
            fits = [j for j, (free, _) in enumerate(bins) if free >= sizes[i]]
            if fits:
                j = min(fits, key=lambda j: bins[j][0])
                bins[j] = (bins[j][0] - int(sizes[i]), bins[j][1])
            else:
                j = len(bins)
                bins.append((room - int(sizes[i]), Counter()))
            bins[j][1][int(sizes[i])] += 1
    return plan + [(1, dict(held)) for _, held in bins]


def pack_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                   keep_ids: bool = False, seed: int = 3, order_col: str | None = None) -> DataFrame:
    """Tokenise all documents and assign their pieces to sequences of at most 2048 tokens.

    ``ranks`` is the content of a tiktoken rank file. Each document's ids are
    followed by the end id. Returns one row per piece: the id, ``start`` and
    ``length`` in the document, ``ids_crc32`` and, with ``keep_ids``, ``ids``
    (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Null and empty texts hold the end id alone; a text that spells out
    the special token gets its id. Sequences are numbered in the order of
    ``order_col``, a whole number per document, or else in a seeded random order.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "pieces")
    cut_documents(docs, ranks, keep_ids, id_col, text_col, order_col).write.parquet(path)
    pieces = spark.read.parquet(path)
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    unit = next(u for u in UNITS if sum(-n % u * k for n, k in lengths.items()) <= WASTE * sum(n * k for n, k in lengths.items()))
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / unit).cast("int"))
    demand: Counter = Counter()
    for n, k in lengths.items():
        demand[-(-n // unit)] += k

    total = sum(demand.values())
    plan = plan_patterns(demand, LENGTH // unit)
    stretches = min(STRETCHES, sum(used for used, _ in plan))
    ranges, sequence = [], 0
    taken: Counter = Counter()
    for stretch in range(stretches):
        for i, (used, pattern) in enumerate(plan):
            # Patterns used less than once a stretch start at different ones.
            shift = i * 89 % stretches
            now = (used * (stretch + 1) + shift) // stretches - (used * stretch + shift) // stretches
            if now:
                for size, k in pattern.items():
                    ranges.append((size << 44 | taken[size], k, sequence))
                    taken[size] += k * now
                sequence += now
    begins, each, firsts = (np.array(x, np.int64) for x in zip(*sorted(ranges))) if ranges else [np.zeros(0, np.int64)] * 3

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        place = (size.to_numpy().astype(np.int64) << 44) | rank.to_numpy()
        i = np.searchsorted(begins, place, "right") - 1
        return pd.Series(firsts[i] + (place - begins[i]) // each[i])

    anywhere = F.pmod(F.xxhash64(F.lit(seed), "id", "from", "ids_crc32"), F.lit(max(total, 1)))
    placed = (pieces.withColumnRenamed("start", "from")
              .withColumn("place", F.when(F.col("place") < 0, anywhere).otherwise(F.col("place"))))
    held = rank_rows(placed, "place", ["id", "from"], "size").withColumn("planned", sequence_of("size", "rank"))
    filled = Window.partitionBy("planned").orderBy(F.desc("length"), "place", "id", "from")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    path = new_folder(spark, "sequences")
    held.select("id", "from", "length", "ids_crc32", "doc_tokens", "planned", "place",
                F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), *["ids"] * keep_ids).write.parquet(path)
    held = spark.read.parquet(path)
    # A sequence stands where its longest piece does.
    numbers = rank_rows(held.where("offset = 0").select("planned", "place"), "place", ["planned"])
    return (held.join(numbers.select("planned", F.col("rank").alias("sequence_id")), "planned")
            .select(F.col("id").cast("long").alias(id_col), F.col("from").alias("start"), "length", "ids_crc32", "doc_tokens", "sequence_id",
                    "offset", *["ids"] * keep_ids))
