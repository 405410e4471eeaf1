"""Quality rules, URL rules and the trained models on small rows. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from viewpulse.llm import languages, quality, toxicity, urls

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def naive_measures(text):
    text = text or ""
    words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
    runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_counting(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "x " * 300, "#*$ %&|\n<>\n<>\r\n\u00a0", "😀 é\x0bß\x0c"]
    texts += [rng.choice(" \n").join(rng.choice(["a", "b", "cé", "#", "\n"]) for _ in range(rng.randrange(200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality.judge(docs, labels).collect():
        want = naive_measures(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and r["kept"] != r["base_failed"]
    assert quality.judge(docs.limit(0), labels).count() == 0


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    rng = random.Random(2)
    text = lambda junk: " ".join(f"w{rng.randrange(10**6)}" + "$$$" * (rng.random() < junk) for _ in range(30))
    rows = [(i, text(0.9 if i % 10 == 0 else 0.01), "en") for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 3000)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    assert not any(i % 10 == 0 for i in kept) and len(kept) >= 0.96 * 2700


def test_binomial_bound_is_exact():
    want = sum(math.comb(40, k) * 0.1**k * 0.9**(40 - k) for k in range(4))
    assert quality.at_most(3, 40, 0.1) == pytest.approx(want)


def test_url_parts_and_longest_rule(spark):
    cases = {
        None: ("", "", None), "no scheme.org/": ("", "", None), "http://A.Org/x?y": ("a.org", "/x", "org/"),
        "http://example.org/es/1#a": ("example.org", "/es/1", "example.org/es/"), "http://m.example.org/en/12": ("m.example.org", "/en/12", "example.org/en/1"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"), "x://b.com/de/?a://c.org/": ("b.com", "/de/", "com/de/"),
        "http://a.org": ("a.org", "", None), "http://a.org?b/c": ("a.org", "", None), "http://forg/": ("forg", "/", None), "http://É.com/fr/": ("É.com", "/fr/", "com/fr/"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r["page_id"]: r for r in urls.judge_urls(pages).collect()}
    verdicts = dict(urls.RULES)
    for i, want in enumerate(cases.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == want
        assert got[i]["verdict"] == verdicts[want[2]] if want[2] else got[i]["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_the_url_model_carries_verdicts_over(spark):
    rng = random.Random(1)
    host = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = [(i, f"http://{host()}.{rng.choice(['com', 'net'])}/{rng.choice(['de', 'fr'])}/{i}") for i in range(800)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).where("rule IS NULL").collect()
    right = [(r["verdict"] == "block") == ("/de/" in r["path"]) for r in got]
    assert len(got) > 200 and sum(right) > 0.95 * len(right)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["tor", "lin", "mek", "sa"], "bb": ["oui", "éla", "que", "ron"], "cc": ["sch", "ung", "ver", "ö"]}
    text = lambda k: " ".join("".join(rng.choice(parts[k]) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(3, 80)))
    rows = [(i, text(k), k) for i, k in enumerate(rng.choice(list(parts)) for _ in range(600))]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "", "aa"), (902, "12 ² ½ !", "bb")], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in languages.name_languages(docs, docs.where("doc_id < 400")).collect()}
    assert len(got) == 603 and all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (900, 901, 902))
    held = [(got[i]["lang_pred"] == k) for i, _, k in rows if i >= 400]
    assert sum(held) >= 0.97 * len(held)
    assert {r["lang_pred"] for r in languages.name_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_toxic_texts_are_graded_by_how_toxic_they_are(spark):
    rng = random.Random(4)
    rude = ["zorg", "blarg", "fnord"]
    def text(n):
        words = [f"w{rng.randrange(400)}" .translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(60)]
        for _ in range(n):
            words.insert(rng.randrange(60), rng.choice(rude))
        return " ".join(words)
    counts = [0 if i % 5 else rng.choice([2, 4, 12]) for i in range(1000)]
    docs = spark.createDataFrame([(i, text(n)) for i, n in enumerate(counts)] + [(2000, None), (2001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(n > 0)) for i, n in enumerate(counts) if i < 700], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.grade_toxicity(docs, labels).collect()}
    held = [i for i in range(700, 1000)]
    assert sum(got[i]["toxic"] == (counts[i] > 0) for i in held) >= 0.97 * len(held)
    mean = lambda n: sum(got[i]["severity"] for i in held if counts[i] == n) / max(1, sum(counts[i] == n for i in held))
    assert mean(0) < mean(2) < mean(4) < mean(12)
    assert not got[2000]["toxic"] and not got[2001]["toxic"]
    assert not any(r["toxic"] for r in toxicity.grade_toxicity(docs, labels.limit(0)).collect())
