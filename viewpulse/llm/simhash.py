"""Near duplicates by SimHash fingerprints.

A document's fingerprint is the bitwise majority of its shingles' hashes, so
similar texts get fingerprints that differ in few bits. To find all pairs within
a distance without comparing every pair, each distinct fingerprint emits every
variant within half that distance; two fingerprints are close enough exactly if
they share a variant. The shuffle therefore carries a fixed number of rows for
each distinct fingerprint, and no variant gathers more rows than it has
neighbours, however many documents share a fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.components import connected_components
from viewpulse.llm.joins import spread_join
from viewpulse.workspace import new_folder


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's lower-cased (A-Z) word shingles; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(r, 42) for r in runs), ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fp) for every row; a null text counts as a text without words."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")
    return docs.select(F.col(id_col).alias("id"), F.pandas_udf(of, "long")(F.col(text_col)).alias("fp"))


def ball(bits: int) -> list[int]:
    """Signed 64-bit masks with at most ``bits`` bits set."""
    masks = [sum(1 << b for b in c) for n in range(bits + 1) for c in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` at most ``max_bits`` apart.

    All fingerprints that share a variant lie within ``max_bits`` of each other,
    so linking each to the group's smallest keeps every connection without
    writing out the pairs.
    """
    variants = distinct.select("fp", F.explode(F.array(*map(F.lit, ball(max_bits // 2)))).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    low = F.min("fp").over(Window.partitionBy("variant"))
    return (variants.select("fp", low.alias("low")).where("low < fp").distinct()
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("low"))) <= max_bits)
            .select(F.col("fp").alias("a"), F.col("low").alias("b")))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fp`` (signed 64-bit fingerprint) and
    ``component_id``, the smallest id in its group. ``max_bits`` must be even.
    Null and wordless texts have fingerprint 0 and group like any others; rows
    with a null id keep a null id and never name a group unless all its ids are
    null. Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    spark = docs.sparkSession
    path = new_folder(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, shingle).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_links(distinct.select("fp"), max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = spread_join(rooted.select("fp", "root"), named, "root").select("fp", "component_id")
    return spread_join(marked, groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep, of each group of near duplicates, the row with the smallest id, with all its columns.

    Rows with one id are told apart by their texts, and of those with one text too
    a single one stays. Rows without an id come after all others.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    groups = simhash_groups(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", shingle, max_bits)
    gone = groups.where("key != component_id").select("key")
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(gone, "key", "left_anti").dropDuplicates(["key"]).select("row.*")
