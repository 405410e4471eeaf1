"""Near duplicates and repeated passages against brute-force versions on small rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from viewpulse.llm import neighbours, passages, quality, simhash
from viewpulse.llm.automata import SuffixAutomaton
from viewpulse.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def joined(ids, linked):
    """The smallest id that each id is connected to, comparing every pair."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_of_chains_rings_and_repeats(spark):
    rng = random.Random(3)
    chain = list(range(100, 140))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1, 2), (2, 1), (3, 3), (7, 5), (5, 9), (9, 7), (-4, 9)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(100, 140), 100), 1: 1, 2: 1, -4: -4, 5: -4, 7: -4, 9: -4}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def naive_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_comparing_all_pairs(spark):
    rng = random.Random(1)
    base = [rng.choice("ABCDEFGH") + str(rng.randrange(300)) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "two words", "Ä ä", " ".join(base), " ".join(base)]
    for _ in range(25):
        words = list(base)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(400)] = "new" + str(rng.randrange(99))
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    prints = {i: naive_fingerprint(t) for i, t in enumerate(texts)}
    root = joined(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r["fp"] % (1 << 64) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == root
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(root.values())
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.simhash_groups(docs, max_bits=3)


def test_vectors_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal((6, 16))
    rows = [(i, [float(x) for x in centre[i % 6] + rng.normal(0, 0.1, 16)]) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, []), (2005, [1.0]), (2006, [2.0])]
    got = {r[0]: tuple(r[1:]) for r in neighbours.similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    ids = [i for i, _ in rows]
    want = near.sum(axis=1) - 1
    assert all(got[i][0] <= n for i, n in zip(ids, want))
    assert sum(got[i][0] for i in ids) >= 0.95 * want.sum()
    for k in range(6):
        members = [i for i in ids if (i < 1000 and i % 6 == k) or (i >= 1000 and k == 0)]
        assert {got[i][1] for i in members} == {min(members)}
    assert all(got[i] == (0, i, True) for i in range(2000, 2005))
    assert got[2005] == (1, 2005, True) and got[2006] == (1, 2005, False)


def naive_cut(texts):
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        words = WORDS.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_automaton_matches_searching_each_text():
    rng = random.Random(8)
    for letters in ("a", "ab", "abcd"):
        known, texts = SuffixAutomaton(), []
        for _ in range(40):
            text = "".join(rng.choices(letters, k=rng.randrange(12)))
            want = [max(n for n in range(i + 1) if any(text[i - n:i] in t for t in ["", *texts])) for i in range(1, len(text) + 1)]
            assert known.matches(text) == want
            assert all(text[a:b] in "|".join(texts) and b - a >= 3 for a, b in known.spans(text, 3))
            assert {i for a, b in known.spans(text, 3) for i in range(a, b)} == {
                i for end, n in enumerate(want, 1) if n >= 3 for i in range(end - n, end)}
            known.add(text)
            texts.append(text)


@pytest.mark.parametrize("shard_words", [60, 1500, passages.SHARD_WORDS])
def test_passages_match_looking_up_every_run(spark, shard_words):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefg") * rng.randrange(1, 4) + rng.choice(["", "é", "!", "\u00a0x"])
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 120, 400)]
    texts = {0: None, 1: "", 2: "a " * 500, 3: "a\n" * 60, 4: " lead " + " ".join(shared[3]) + "\t"}
    for i in range(5, 60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(shared)
            cut = rng.randrange(len(source))
            parts += [word() for _ in range(rng.randrange(40))] + rng.choice([source, source[cut:], source[:cut]])
        texts[i] = rng.choice([" ", "\n", " \t "]).join(parts)
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in texts.items()], "doc_id long, text string, at string, n_words int")
    got = passages.drop_repeated_passages(docs, shard_words=shard_words)
    assert got.columns == ["doc_id", "text", "at", "n_words", "n_removed"]
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], " ".join(WORDS.findall(r["text"] or ""))) for r in got.collect()} == naive_cut(texts)
    assert got.where("doc_id = 0 AND text IS NULL AND at = 'x'").count() == 1
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_many_variants_of_one_text_are_told_apart_by_longer_anchors(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"w{rng.randrange(500)}" for _ in range(130)]
    texts = {}
    for i in range(300):
        words = list(base)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(130)] = f"new{rng.randrange(40)}"
        texts[i] = " ".join(words)
    tables, stored = [], passages.stored
    monkeypatch.setattr(passages, "stored", lambda df, name: tables.append((name, stored(df, name))) or tables[-1][1])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = passages.drop_repeated_passages(docs, shard_words=500)
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join(r.text.split())) for r in got.collect()} == naive_cut(texts)
    rows = sum(df.count() for name, df in tables if name == "runs")
    assert rows < 300 * 81 / 5


def test_rows_with_one_id_are_judged_one_by_one(spark):
    rng = random.Random(7)
    a, b, c = (" ".join(f"{x}{rng.randrange(900)}" for _ in range(80)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (2, b), (3, "too short"), (3, c), (None, "short"), (None, c), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", 5) for i, t in rows], "doc_id long, text string, lang string, id int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    good = quality.keep_good(docs, labels)
    assert good.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in good.collect()) == Counter([(1, a), (2, a), (2, b), (2, b), (3, c), (None, c)])
    single = simhash.drop_near_duplicates(good)
    assert single.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in single.collect()) == Counter([(1, a), (2, b), (3, c)])
    cut = passages.drop_repeated_passages(docs)
    assert Counter((r.doc_id, (r.text or "").strip(), r.n_removed) for r in cut.collect()) == Counter(
        [(1, a, 0), (2, "", 80), (2, b, 0), (2, b, 0), (3, "too short", 0), (3, c, 0), (None, "short", 0), (None, c, 0), (None, "", 0)])
