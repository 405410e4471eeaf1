"""Finding credentials that were left in texts.

Three patterns name credentials by their form: assignments to names such as
``password``, access keys and long hexadecimal strings. What has no such form
still looks random: the Shannon entropy of a window that slides over a candidate
string shows it, measured for each character class against its own limit. The
window keeps counts of its characters, so each step costs the same however long
the window is. Strings of a known harmless form are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each kind of credential looks like. An assigned value must have ``VALUE`` characters.
PATTERNS = {
    "assign": re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
VALUE = 6
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
#: Characters that the sliding window holds.
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes and the entropy, in bits a character, from which a window counts as random.
CLASSES = ((re.compile(r"[0-9A-Fa-f]{%d,}" % WINDOW), 3.2), (re.compile(r"[A-Z0-9]{%d,}" % WINDOW), 3.6), (CANDIDATE, 3.9))
#: Candidates that are harmless as a whole: numbers, words joined by signs, UUIDs.
ALLOWED = (r"[0-9+/_=-]+", r"[+/_=-]*(?:[A-Z]?[a-z]+|[A-Z]+)(?:[+/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*",
           r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: n log2 n for the counts a window can hold.
WEIGHT = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def random_spans(text: str, least: float) -> list[tuple[int, int]]:
    """The stretches of ``text`` covered by windows of at least ``least`` bits a character."""
    counts: Counter = Counter()
    weight, limit, spans = 0.0, WINDOW * (math.log2(WINDOW) - least) + 1e-9, []
    for i, new in enumerate(text):
        if i >= WINDOW:
            old = text[i - WINDOW]
            weight += WEIGHT[counts[old] - 1] - WEIGHT[counts[old]]
            counts[old] -= 1
        weight += WEIGHT[counts[new] + 1] - WEIGHT[counts[new]]
        counts[new] += 1
        if i >= WINDOW - 1 and weight <= limit:
            begin = i + 1 - WINDOW
            if spans and begin <= spans[-1][1]:
                spans[-1] = spans[-1][0], i + 1
            else:
                spans.append((begin, i + 1))
    return spans


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(begin, kind, end) of every credential, the kind as its place in ``KINDS``, in that order."""
    found = [(m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS.values())
             for m in pattern.finditer(text) if not m.lastindex or len(m[1]) >= VALUE]
    named = list(found)
    for candidate in CANDIDATE.finditer(text):
        if allowed.fullmatch(candidate[0]):
            continue
        spans = sorted((candidate.start() + run.start() + a, candidate.start() + run.start() + b)
                       for letters, least in CLASSES for run in letters.finditer(candidate[0])
                       if not run[0].isdigit() for a, b in random_spans(run[0], least))
        end = -1
        for a, b in spans:
            if a <= end:
                begin, end = found.pop()[0], max(end, b)
            else:
                begin, end = a, b
            found.append((begin, len(PATTERNS), end))
    covered = lambda a, b: any(x <= a and b <= y for x, _, y in named)
    return sorted(x for x in found if x[1] < len(PATTERNS) or not covered(x[0], x[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Where each whole text holds credentials.

    Returns one row per row of ``docs``: the id and ``secrets``, an array of (kind,
    begin, end) in characters, the end excluded, ordered by begin and kind. A
    random-looking stretch inside a credential of another kind is not repeated.
    Candidates that match one of the ``allowed`` patterns as a whole are never
    called random. Null and empty texts hold none; ids may be null or repeated.
    """
    harmless = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pattern = re.compile(harmless)
        for batch in texts:
            rows = [secret_spans(t, pattern) if t else [] for t in batch]
            yield pd.DataFrame({"kinds": [[KINDS[k] for _, k, _ in r] for r in rows],
                                "begins": [[a for a, _, _ in r] for r in rows], "ends": [[b for _, _, b in r] for r in rows]})

    found = F.pandas_udf(find, "kinds array<string>, begins array<int>, ends array<int>")
    return (docs.select(F.col(id_col), found(F.col(text_col)).alias("s"))
            .select(id_col, F.transform("s.kinds", lambda kind, i: F.struct(
                kind.alias("kind"), F.get("s.begins", i).alias("begin"), F.get("s.ends", i).alias("end"))).alias("secrets")))
