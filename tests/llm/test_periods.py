"""Periodic runs against a search that tries every period at every place."""

import random

import pandas as pd

from viewpulse.llm.periods import LEAST, find_runs


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, by start and period."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end - start >= p:
                found.setdefault((start, end + p), p)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items() if e - s >= LEAST), key=lambda r: (r[0], r[2]))


def some_words(rng: random.Random) -> list[str]:
    words = [str(rng.randrange(rng.choice([1, 2, 3, 6, 40]))) for _ in range(rng.choice([0, 1, 11, 12, 13, 40, 150]))]
    if len(words) > 2 and rng.random() < 0.6:
        a = rng.randrange(len(words))
        p = 1 + (len(words) - a) // rng.randint(3, 10)
        words[a:] = [words[a + i % p] for i in range(len(words) - a)]
    return words


def test_all_runs_of_random_texts(spark):
    rng = random.Random(5)
    texts = [some_words(rng) for _ in range(600)] + [["x"] * 5000, ["a", "b", "é"] * 700 + ["a"]]
    rows = spark.createDataFrame(pd.DataFrame({"doc_id": range(len(texts)), "text": [rng.choice([" ", "\n\t"]).join(t) for t in texts]}))
    for r in find_runs(rows).collect():
        words = texts[r.doc_id]
        runs = every_run(words) if len(words) < 3000 else [(0, len(words), 3 if "b" in words else 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.n_words == len(words)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a " * 12, 1), (3, None, 2), (3, "", 3), (3, " \n ", 4), (3, "a a " * 12, 5)],
                                 "doc_id long, text string, runs int")
    found = find_runs(rows).collect()
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (None, 12, [(0, 12, 1)], "a"), (3, 0, [], ""), (3, 0, [], ""), (3, 0, [], ""), (3, 12, [(0, 12, 1)], "a a")]
    assert find_runs(rows.limit(0)).collect() == []
