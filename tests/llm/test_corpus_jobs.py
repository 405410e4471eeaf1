"""The jobs over a data folder, and inputs that once grew too costly or lost rows."""

import hashlib
import time
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from viewpulse.llm import languages, mixing, neighbours, packing, queries, simhash, toxicity, urls


def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def words(text):
    return (text or "").encode().split()


def test_columns_that_the_jobs_derive(spark, sf0001):
    docs = documents(spark, sf0001)
    for r in queries.near_duplicate_fingerprints(spark, sf0001).collect():
        want = simhash.text_fingerprint(docs[r.doc_id].text, 3) % (1 << 64)
        assert r.fingerprint == f"{want:016x}" and r.component_id <= r.doc_id
    slots = Counter()
    for r in queries.corpus_shards(spark, sf0001).collect():
        text = (docs[r.doc_id].text or "").encode()
        assert (r["size"], r.law, r.grown_shard) == (len(text) + 1, "rows", None)
        assert r.text_crc32 == (None if docs[r.doc_id].text is None else zlib.crc32(text))
        slots[r.shard] += 1
    assert slots.total() == len(docs) and max(slots.values()) - min(slots.values()) <= 1
    for r in queries.repeated_passages(spark, sf0001).collect():
        text = words(docs[r.doc_id].text)
        assert r.n_words == len(text)
        if not r.n_removed:
            assert r.kept_sha256 == hashlib.sha256(b" ".join(text)).hexdigest()
    found = queries.document_languages(spark, sf0001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    held = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and docs[r.doc_id].lang and words(docs[r.doc_id].text)]
    assert sum(held) >= 0.9 * len(held) > 0
    for r in queries.document_secrets(spark, sf0001).collect():
        kinds = Counter(s.split(":")[0] for s in r.spans.split(",") if s)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])


def test_the_whole_pipeline(spark, sf0001):
    docs = documents(spark, sf0001)
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    assert {r.doc_id for r in pieces} <= docs.keys() and len({r.doc_id for r in pieces}) > len(docs) / 3
    ends: dict = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.LENGTH


def test_short_documents_pack_densely(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"))
    pieces = packing.pack_documents(docs, queries.token_ranks())
    used, sequences = pieces.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert used > 0.95 * packing.LENGTH * (sequences - 1)


def test_mixing_leaves_columns_of_any_name_alone(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "'t' AS text", "'s' AS source", "id AS _row", "id AS slot", "id AS number", "id AS row", "id AS _slot", "id AS start")
    assert Counter(mixing.mixed(docs).collect()) == Counter(docs.collect())


def test_grams_of_a_url_and_a_very_long_url(spark):
    texts = ["", "a", "ab", "abc", "aé😀bc"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", urls.grams(F.col("t")).alias("g")).collect()
    for r in found:
        assert r.g == [r.t[i:i + n] for n in urls.GRAMS for i in range(len(r.t) - n + 1)]
    pages = spark.createDataFrame([(i, f"http://a.net/{c}" + "xyz" * n) for i, (c, n) in enumerate([("a", 1), ("b", 33_000)])], "page_id long, url string")
    begun = time.time()
    assert urls.judge_urls(pages).count() == 2
    pages.select(F.size(urls.grams(F.col("url")))).collect()
    assert time.time() - begun < 30


def test_more_vectors_meet_few_more_by_chance():
    rng = np.random.default_rng(3)
    pairs = []
    for n in (500, 2000):
        x = rng.standard_normal((n, 32))
        near = x[:100] + rng.standard_normal((100, 32)) * 0.33
        x, near = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, near))
        keys = neighbours.bucket_keys(np.concatenate([x, near]), *neighbours.table_shape(n, 0.9))
        close = (x[:100] * near).sum(axis=1) >= 0.9
        assert (keys[:100] == keys[n:]).any(axis=1)[close].mean() >= 0.94
        pairs.append(sum(k * (k - 1) // 2 for table in keys[:n].T for k in Counter(table.tolist()).values()))
    assert pairs[1] < 9 * max(pairs[0], 100)


def test_rare_labels_are_learned(spark):
    """A made-up language and made-up insults, each in one of 200 labelled texts."""
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "IF(id % 200 = 0, 'bb', 'aa') AS lang", "int(id % 200 = 0) AS toxic",
        "concat_ws(' ', transform(sequence(1, 20), i -> IF(id % 200 = 0 AND i % 4 = 0, element_at(array('zorg', 'blarg'), int(1 + pmod(hash(id, i), 2))), "
        "concat(char(97 + pmod(hash(id, i), 20)), char(97 + pmod(hash(i, id), 20)), 'o')))) AS text")
    rare = docs.where("toxic = 1").count()
    graded = toxicity.grade_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert graded.where("toxic AND doc_id % 200 = 0").count() > rare / 2 and graded.where("toxic AND doc_id % 200 != 0").count() < 60
    named = languages.name_languages(docs, docs).where("doc_id % 200 = 0 AND lang_pred = 'bb'").count()
    assert named > rare / 2
