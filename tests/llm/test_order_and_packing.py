"""Sharding, mixing and packing: nothing is lost and the promised balance holds."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from viewpulse.llm import mixing, packing, sharding
from viewpulse.llm.queries import token_ranks
from viewpulse.workspace import new_folder


def small_docs(spark, n=203):
    rng = random.Random(4)
    rows = [(i, None if i % 50 == 7 else "wörd  " * rng.randrange(0, 900), rng.choice(["a", "a", "a", "b", None]), i)
            for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot long")


def test_shards_are_even_gapless_and_keep_every_row(spark):
    docs = small_docs(spark)
    got = sharding.write_shards(docs, new_folder(spark, "test"), shards=8)
    rows = got.collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (25, 26)
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert order != sorted(order)
    assert sharding.write_shards(docs.limit(0), new_folder(spark, "test")).count() == 0


@pytest.mark.parametrize("weights", [{"a": 0.5, "b": 0.2, "c": 0.3}, {"a": 1, "b": 1}, {"a": 97, "b": 2, "c": 1},
                                     {"a": 1, "b": 0.0001, "c": 0.7}, {i: 1 + i % 7 for i in range(1500)}])
def test_sources_stay_within_one_block_of_the_given_weights(weights):
    total, slots = sum(weights.values()), 60_000
    share = np.array([w / total for w in weights.values()])
    served = np.zeros(len(share))
    order = mixing.serve_blocks(list(weights.values()), [int(x * slots) + 2 for x in share])
    for t, (s, k) in zip(range(1, slots - 1), order):
        assert k == served[s]
        served[s] += 1
        if t % 97 == 0 or len(share) < 9:
            assert np.abs(served - share * t).max() < 1 + 1e-6


def test_sources_that_run_out_leave_the_others_in_proportion():
    order = list(mixing.serve_blocks([1, 2, 4], [10, 500, 400]))
    assert sorted(order) == [(s, k) for s, n in enumerate([10, 500, 400]) for k in range(n)]
    late = Counter(s for s, _ in order[100:400])
    assert late[0] == 0 and abs(late[2] - 200) <= 2


def test_any_number_of_sources_is_mixed(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
                                    (F.col("id") % 1500).cast("string").alias("source"))
    order = mixing.mix_order(docs).collect()
    assert len(order) == 3000 and {r["slot"] for r in order} == set(range(1500))


def test_mixing_keeps_rows_with_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None if i % 3 == 0 else i % 7, f"text {i}", "ab"[i % 2]) for i in range(60)] * 2,
                                 "doc_id long, text string, source string")
    assert Counter(mixing.mixed(docs).collect()) == Counter(docs.collect())


def test_mixing_gives_every_block_its_own_slot(spark):
    order = mixing.mix_order(small_docs(spark), {"a": 3, "b": 1}, block_bytes=1000).collect()
    assert len({r["doc_id"] for r in order}) == len(order) == 203
    assert len({r["slot"] for r in order}) == len({(r["source"], r["block"]) for r in order})
    for source in ("a", "b", ""):
        mine = sorted((r for r in order if r["source"] == source), key=lambda r: r["start"])
        assert [r["slot"] for r in mine] == sorted(r["slot"] for r in mine)
        assert [r["start"] for r in mine] == [sum(x["bytes"] for x in mine[:i]) for i in range(len(mine))]
    docs = small_docs(spark)
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed(docs).count() == 203
    assert mixing.mix_order(docs.limit(0)).count() == 0


ODD_SPACES = [None, "", " ", "  ", "a b", " a  b", "a   b \n c\n\n d", "x \u00a0y", "it's 12's  ok ", "a\t b", "<|endoftext|> é ß", "\x1c a \x1c b", "日本 語 "]


def test_packed_pieces_hold_the_tokenizer_s_ids(spark):
    rng = random.Random(9)
    texts = ODD_SPACES + ["".join(rng.choice("ab \n\t.1é'\u2003") for _ in range(200)) for _ in range(60)] + ["word " * n for n in (2046, 2047, 2048, 5000)] + [
        "a" + " " * 20_000 + "b" + "\n" * 15_000, " " * 1_000_000 + "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, token_ranks(), keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], repr(text)
        assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] and r["doc_tokens"] == len(ids) for r in pieces)
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == by_sequence.get(r["sequence_id"], 0)
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by_sequence.values()) <= packing.LENGTH
    assert packing.pack_documents(docs.limit(0), token_ranks()).count() == 0


def test_sequences_keep_the_shares_of_the_mixed_order(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "word " * rng.randrange(100, 3000), "b" if i % 10 == 0 else "a") for i in range(2000)],
                                 "doc_id long, text string, source string")
    path = new_folder(spark, "test")
    mixing.mixed(docs, {"a": 1, "b": 1}, task_bytes=1 << 20).write.parquet(path)
    pieces = corpus_pipeline.packed(spark, spark.read.parquet(path), "").collect()
    last = max(r["sequence_id"] for r in pieces)
    assert {r["sequence_id"] for r in pieces} == set(range(last + 1))
    assert {r["doc_id"] for r in pieces} == set(range(2000))
    # Source b holds a tenth of the text, so it lasts for the first fifth of the sequences.
    for tenth, share in enumerate([0.5, 0.5, 0, 0, 0, 0, 0, 0, 0, 0]):
        held = Counter()
        for r in pieces:
            if r["sequence_id"] * 10 // (last + 1) == tenth:
                held[r["doc_id"] % 10 == 0] += r["length"]
        assert abs(held[True] / held.total() - share) < 0.12, (tenth, held)


def test_plans_waste_little_and_meet_the_demand():
    rng = random.Random(6)
    demand = Counter(rng.randrange(1, 257) for _ in range(20_000))
    plan = packing.plan_patterns(dict(demand), 256)
    held = Counter()
    for used, pattern in plan:
        assert sum(s * k for s, k in pattern.items()) <= 256
        held.update({s: k * used for s, k in pattern.items()})
    assert held == demand
    assert sum(used for used, _ in plan) <= 1.01 * sum(s * n for s, n in demand.items()) / 256 + 2
