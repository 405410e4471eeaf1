"""The corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import (languages, mixing, neighbours, packing, passages, quality, secrets, sharding,
                           simhash, toxicity, urls)
from viewpulse.sources.tables import load_table
from viewpulse.workspace import new_folder


def near_duplicate_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = simhash.simhash_groups(load_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates (cosine 0.9 or more) and its group."""
    return neighbours.similar_vectors(load_table(spark, data_dir, "embeddings"), least=0.9)


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by at most one."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    shards = sharding.write_shards(docs, new_folder(spark, "shards"), shards=8)
    return shards.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                         F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_urls(load_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    return quality.judge(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a corpus whose sources weigh the square root of their sizes."""
    return mixing.mix_order(load_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    cut = passages.drop_repeated_passages(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.array_join(quality.split_words(F.col("text")), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary's rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    return packing.pack_documents(load_table(spark, data_dir, "documents"), token_ranks())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    named = languages.name_languages(docs, docs.where(~held_out))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is expected to be."""
    return toxicity.grade_toxicity(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials; the hash covers those found by their form alone."""
    found = secrets.find_secrets(load_table(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    formal = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *[of(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS],
                        F.sha2(joined(formal), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
