"""Credential scans against plain patterns and an entropy measured anew for each window. All credentials are made up."""

import math
import random
import re
import string
from collections import Counter

from viewpulse.llm.secrets import WINDOW, find_secrets, random_spans

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def entropy(window: str) -> float:
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def test_sliding_entropy_equals_each_window_on_its_own():
    rng = random.Random(2)
    for letters in ("ab", "0123456789abcdef", string.ascii_letters + string.digits):
        text = "".join(rng.choice(letters) for _ in range(300))
        for least in (0.97, 3.3, 4.0):
            covered = set()
            for i in range(len(text) - WINDOW + 1):
                if entropy(text[i:i + WINDOW]) >= least - 1e-9:
                    covered.update(range(i, i + WINDOW))
            assert {i for a, b in random_spans(text, least) for i in range(a, b)} == covered


TEXTS = [
    None, "", "no secrets here, only words: password and token",
    "token=token:abcdefgh", "PassWord : 'hunter22' then api_key=\"x1\" and apikey='0123456'", "ſecret=abcdefgh toKen=abcdefgh",
    "é AKIA" + "Q7" * 8 + " AKIAQ7 " + "ab12" * 6 + "z " + "ab12" * 5,
    "card 4845168114407329 4845168114407329845168 id 550e8400-e29b-41d4-a716-446655440000",
    "key Zk3vQ9pXw7LmT2rYb8NcJ5hG and the-quick-brown-fox-jumps-over-the-lazy-dog",
    "aws " + "0F9E8D7C6B5A43210F9E8D7C",
]


def test_credentials_by_form_and_by_entropy(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, secrets string")
    found = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.secrets] for r in find_secrets(rows).collect()}
    order = ("assign", "access", "hex", "random")
    for i, text in enumerate(TEXTS):
        named = [("assign", m.start(), m.end()) for m in re.finditer(ASSIGN, text or "", re.I | re.A) if len(m[2]) >= 6]
        named += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        named += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [s for s in found[i] if s[0] != "random"] == sorted(named, key=lambda s: (s[1], order.index(s[0])))
        assert found[i] == sorted(found[i], key=lambda s: (s[1], order.index(s[0])))
    extra = {i: [TEXTS[i][a:b] for kind, a, b in s if kind == "random"] for i, s in found.items()}
    assert {i for i, s in extra.items() if s} == {8, 9}
    assert extra[8] == ["Zk3vQ9pXw7LmT2rYb8NcJ5hG"]


def test_allow_list_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "key Zk3vQ9pXw7LmT2rYb8NcJ5hG")], "doc_id long, text string")
    assert find_secrets(rows, allowed=["Zk3.*"]).first().secrets == []
    assert len(find_secrets(rows, allowed=[]).first().secrets) == 1
    assert find_secrets(rows.limit(0)).collect() == []
