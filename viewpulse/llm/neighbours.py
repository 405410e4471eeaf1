"""Near duplicates among embedding vectors.

Vectors are normalised, projected on random Gaussian directions and quantised;
vectors that agree in all directions of one of several tables are compared
exactly (Datar et al., 2004). The more vectors there are, the more directions a
table has, so that a vector meets about as many others by chance in any corpus;
and the more tables there are, so that a pair at the least cosine is still found
with probability ``FOUND`` and closer pairs almost surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.components import connected_components
from viewpulse.llm.joins import spread_join
from viewpulse.workspace import new_folder

WIDTH, SEED = 1.8, 11
#: How surely a pair at the least cosine is found, and how many vectors at a right angle share a cell with a vector.
FOUND, BY_CHANCE = 0.945, 1.0
#: Members of a bucket that are compared with each other in one piece.
BLOCK = 512
#: Rows that one call compares, in many buckets.
CALL_ROWS = 4096


def agreement(cosine: float) -> float:
    """The chance that two unit vectors fall into the same cell of one direction."""
    cells = WIDTH / math.sqrt(max(2 - 2 * cosine, 1e-12))
    return math.erf(cells / math.sqrt(2)) - math.sqrt(2 / math.pi) / cells * -math.expm1(-cells * cells / 2)


def table_shape(vectors: int, least: float) -> tuple[int, int]:
    """How many tables, and how many directions in each, suit so many vectors."""
    directions = max(4, math.ceil(math.log(max(vectors, 2) / BY_CHANCE) / -math.log(agreement(0))))
    return math.ceil(math.log(1 - FOUND) / math.log1p(-agreement(least) ** directions)), directions


def bucket_keys(unit: np.ndarray, tables: int, directions: int) -> np.ndarray:
    """For each row of unit vectors, one 64-bit bucket key per table."""
    rng = np.random.default_rng(SEED)
    n = tables * directions
    axes = rng.standard_normal((unit.shape[1], n))
    shifts = rng.uniform(0, WIDTH, n)
    cells = np.floor((unit @ axes + shifts) / WIDTH).astype(np.int64)
    odd = rng.integers(0, 2**62, n, dtype=np.int64) * 2 + 1
    mixed = (cells * odd).reshape(-1, tables, directions).sum(2)
    return mixed ^ rng.integers(-2**63, 2**63 - 1, tables, dtype=np.int64)


def _hashed(tables: int, directions: int):
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), CALL_ROWS):
                rows = batch.iloc[lo:lo + CALL_ROWS]
                for _, same in rows.groupby(rows["vector"].str.len()):
                    x = np.stack(same["vector"].to_numpy()).astype(np.float64)
                    x /= np.abs(x).max(axis=1, keepdims=True)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    yield pd.DataFrame({"id": same["id"], "copies": same["copies"], "unit": list(x),
                                        "keys": list(bucket_keys(x, tables, directions))})
    return hashed


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 with links (a, b), the smallest node each is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for at in (a, b, root[a], root[b]):
            np.minimum.at(new, at, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(least: float):
    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        """Links found in each cell and in no earlier table: their number by vector, and a spanning link."""
        rows = rows.sort_values(["key", "low", "high", "id"], ignore_index=True)
        new = rows[["key", "low", "high"]].ne(rows[["key", "low", "high"]].shift()).any(axis=1).to_numpy()
        starts = np.append(np.flatnonzero(new), len(rows))
        ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
        out = []
        for lo, hi in zip(starts[:-1], starts[1:]):
            if hi - lo < 2:
                continue
            sizes = {len(u) for u in rows["unit"].iloc[lo:hi]}
            if len(sizes) > 1:
                continue
            x, keys = (np.stack(rows[c].iloc[lo:hi].to_numpy()) for c in ("unit", "keys"))
            a, b = np.nonzero(np.triu(x @ x.T >= least, 1))
            if rows["low"].iat[lo] != rows["high"].iat[lo]:
                apart = part[lo + a] != part[lo + b]
                a, b = a[apart], b[apart]
            table = int(rows["table"].iat[lo])
            fresh = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
            n = hi - lo
            count = (np.bincount(a[fresh], copies[lo + b[fresh]], n) + np.bincount(b[fresh], copies[lo + a[fresh]], n))
            root, linked = local_roots(a, b, n), np.flatnonzero(count)
            out.append(pd.DataFrame({"id": ids[lo + linked], "links": count[linked].astype(np.int64),
                                     "root": ids[lo + root[linked]]}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    return links_of


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group what the links connect.

    Returns one row per input row: the id (an integer, unique), ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (whether the row names its group). Equal vectors are compared once
    and counted as often as they occur. Vectors that are null, empty, zero, or
    hold null or non-finite components link with nothing, and vectors of
    different lengths never link. Every pair is compared in blocks where a bucket
    is large; no bucket is capped.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.when(F.coalesce(usable, F.lit(False)), v).alias("vector"))
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    path = new_folder(spark, "vectors")
    distinct.mapInPandas(_hashed(*table_shape(rows.count(), least)), "id long, copies long, unit array<double>, keys array<long>").write.parquet(path)
    hashed = spark.read.parquet(path)

    members = hashed.select("id", F.posexplode("keys").alias("table", "key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (spread_join(members, shared, "key")
              .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("id", "table", "key", "part", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high")))
    total = shared.agg(F.sum(F.col("n") * parts)).first()[0] or 0
    calls = max(total // CALL_ROWS + 1, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    found_at = new_folder(spark, "neighbours")
    (placed.join(hashed, "id").withColumn("call", F.pmod(F.xxhash64("key", "low", "high"), F.lit(calls)))
     .groupBy("call").applyInPandas(_compare(least), "id long, links long, root long").write.parquet(found_at))
    found = spark.read.parquet(found_at)

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root"))
    same = (hashed.select("id", "copies").join(counts, "id", "left")
            .join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias("first_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("root", "id").alias("component_id")))
    first = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first_id"))
    copies = rows.join(first, "vector", "left").select("id", "first_id")
    return (spread_join(copies, same, "first_id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
