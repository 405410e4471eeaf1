"""Finding stretches of a text that repeat themselves, such as a sentence pasted over and over.

A run is a stretch of words that keeps a period: words so many places apart are
equal. Any run with period p that is at least 2p long holds two equal words at
neighbouring multiples of p, so these places (about n ln n of them in n words)
are the only candidates. How far each extends is read off a grammar of the text
built by recompression (Jeż, 2015): equal neighbours are merged into blocks, then
pairs of neighbours into new symbols, over and over. Which symbols merge depends
on the symbols alone, so equal stretches are merged alike and are compared in a
few steps at each level, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a run must have.
LEAST = 12
#: Text bytes that are searched at a time (a longer text is searched alone), and candidates looked at in one step.
CHUNK_BYTES, STEP = 1 << 20, 1 << 20


class Level(NamedTuple):
    """One level of the grammar. The last level has no parents."""

    symbols: np.ndarray
    #: For each symbol, where the equal symbols from it on end.
    until: np.ndarray
    #: For each symbol, the one of the next level that holds it, and whether it comes first in there.
    parent: np.ndarray
    opens: np.ndarray
    #: For each symbol of the next level, its first one here.
    first: np.ndarray


def renamed(*parts: np.ndarray) -> np.ndarray:
    """Small numbers that are equal where all ``parts`` are."""
    key = parts[0]
    for part in parts[1:]:
        key = key * (part.max() + 1) + part
    return np.unique(key, return_inverse=True)[1]


def grammar(symbols: np.ndarray, fixed: np.ndarray) -> list[Level]:
    """Recompress ``symbols`` until few are left between the ``fixed`` ones, which are never merged."""
    rng, levels, blocks = np.random.default_rng(7), [], True
    while True:
        n = len(symbols)
        opens = np.ones(n, bool)
        opens[1:] = symbols[1:] != symbols[:-1]
        ends = np.append(np.flatnonzero(opens)[1:], n)
        until = ends[np.cumsum(opens) - 1]
        if np.diff(np.flatnonzero(fixed)).max(initial=0) <= 4:
            return [*levels, Level(symbols, until, *[np.zeros(0, np.int64)] * 3)]
        if not blocks:
            left = rng.random(symbols.max() + 1) < 0.5
            opens[1:] = ~(left[symbols[:-1]] & ~left[symbols[1:]]) | fixed[1:] | fixed[:-1]
        if not opens.all():
            first = np.flatnonzero(opens)
            size = np.diff(np.append(first, n))
            levels.append(Level(symbols, until, np.cumsum(opens) - 1, opens, first))
            second = np.where(size > 1, symbols[np.minimum(first + 1, n - 1)] + 1, 0)
            symbols, fixed = renamed(symbols[first], size if blocks else second), fixed[first]
        blocks = not blocks


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from the end."""
    out = []
    for level, above in zip(levels, [*levels[1:], None]):
        n = len(level.symbols)
        starts = np.flatnonzero(np.append(True, level.symbols[1:] != level.symbols[:-1]))
        until = n - np.repeat(starts, np.diff(np.append(starts, n)))
        if above is None:
            out.append(Level(level.symbols[::-1], until[::-1], *level[2:]))
            continue
        last = np.append(level.first[1:], n) - 1
        closes = np.zeros(n, bool)
        closes[last] = True
        out.append(Level(level.symbols[::-1], until[::-1], len(above.symbols) - 1 - level.parent[::-1], closes[::-1], n - 1 - last[::-1]))
    return out


def common(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` and from ``b`` on are equal, for many pairs of different places."""
    x, y = a.copy(), b.copy()
    stopped = np.zeros(len(a), np.int64)

    def match(level: Level, some: np.ndarray, h: int, rise: bool) -> np.ndarray:
        """Move pairs on over equal symbols; return those that can go on a level higher."""
        higher = []
        while len(some):
            i, j = x[some], y[some]
            if rise:
                up = level.opens[i] & level.opens[j]
                higher.append(some[up])
                some, i, j = some[~up], i[~up], j[~up]
            same = level.symbols[i] == level.symbols[j]
            stopped[some[~same]] = h
            some, i, j = some[same], i[same], j[same]
            step = np.minimum(level.until[i] - i, level.until[j] - j)
            x[some], y[some] = i + step, j + step
        return np.concatenate(higher) if higher else some

    live, top = np.arange(len(a)), len(levels) - 1
    for h, level in enumerate(levels):
        live = match(level, live, h, h < top)
        if h < top:
            x[live], y[live] = level.parent[x[live]], level.parent[y[live]]
    for h in range(top - 1, -1, -1):
        some = np.flatnonzero(stopped > h)
        x[some], y[some] = levels[h].first[x[some]], levels[h].first[y[some]]
        match(levels[h], some, h + 1, False)
    return x - a


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts``, its index so many times, beside the numbers from 0."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)


def grid(begins: np.ndarray, sizes: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Neighbouring multiples of every period from ``low`` up to ``high`` in every text, as (place, period)."""
    text, period = spread(np.clip(np.minimum(sizes // 2 + 1, high) - low, 0, None))
    period = period + low
    counts = (sizes[text] - 1) // period
    cuts = np.searchsorted(np.cumsum(counts), np.arange(STEP, counts.sum() + STEP, STEP), "left") + 1
    for lo, hi in zip(np.append(0, cuts), cuts):
        of, k = spread(counts[lo:hi])
        yield begins[text[lo:hi]][of] + k * period[lo:hi][of], period[lo:hi][of]


def periodic_runs(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in several texts, as (start, end, smallest period), sorted.

    ``words`` holds numbers for the words of all texts, each text after a number
    that occurs once, and one such number at the end.
    """
    fixed = np.ones(len(words), bool)
    of, k = spread(sizes)
    fixed[begins[of] + k] = False
    forward = grammar(words, fixed)
    backward = mirrored(forward)
    found = [np.zeros((3, 0), np.int64)]
    # The first run found over each word: a multiple of its period finds nothing new inside it.
    known_period, known_end = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    low = 1
    while low <= sizes.max(initial=0) // 2:
        runs = []
        for place, period in grid(begins, sizes, low, 2 * low):
            some = words[place] == words[place + period]
            place, period = place[some], period[some]
            known = known_period[place]
            some = (known == 0) | (period % np.maximum(known, 1) > 0) | (place + period >= known_end[place])
            place, period = place[some], period[some]
            end = place + period + common(forward, place, place + period)
            start = place + 1 - common(backward, len(words) - 1 - place, len(words) - 1 - place - period)
            long = end - start >= 2 * period
            runs.append(np.stack([start[long], end[long], period[long]]))
        new = np.unique(np.concatenate(runs, axis=1), axis=1) if runs else found[0]
        found.append(new)
        of, k = spread(new[1] - new[0])
        at = new[0][of] + k
        free = known_period[at] == 0
        at, of = at[free][::-1], of[free][::-1]
        known_period[at], known_end[at] = new[2][of], new[1][of]
        low *= 2
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A run found again by a multiple of its period has the same ends.
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)] & (end - start >= LEAST)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Stretches of texts with up to ``CHUNK_BYTES``, or one text."""
    lo = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield lo, i
            lo, size = i, 0
        size += len(text)
    if lo < len(texts):
        yield lo, len(texts)


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t.encode("utf-8", "replace") if t else b"" for t in batch["text"]]
        for lo, hi in chunks(texts):
            some = [t.split() for t in texts[lo:hi]]
            sizes = np.array([len(w) for w in some])
            begins = np.cumsum(np.append(0, sizes[:-1])) + np.arange(1, len(some) + 1)
            numbers, names = pd.factorize(np.array([w for words in some for w in words], object))
            line = np.arange(len(names), len(names) + sizes.sum() + len(some) + 1)
            of, k = spread(sizes)
            line[begins[of] + k] = numbers
            start, end, period = periodic_runs(np.unique(line, return_inverse=True)[1], begins, sizes)
            edge = np.bincount(start + period, minlength=len(line)) - np.bincount(end, minlength=len(line))
            repeated = np.cumsum(edge) > 0
            first = np.searchsorted(start, np.append(begins, len(line)))
            rows = []
            for i, words in enumerate(some):
                at = slice(first[i], first[i + 1])
                if at.start < at.stop:
                    gone = repeated[begins[i]:begins[i] + sizes[i]]
                    words = [words[j] for j in np.flatnonzero(~gone)]
                rows.append((start[at] - begins[i], (end - start)[at], period[at], b" ".join(words).decode()))
            found = pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])
            yield found.assign(id=batch["id"].to_numpy()[lo:hi], n_words=sizes)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every whole text, in words cut at ASCII white space.

    A run keeps its smallest period over at least two periods and ``LEAST`` words
    and cannot be extended. Returns one row per row of ``docs``: the id,
    ``n_words``, ``runs`` (an array of start, length and period, ordered by start
    and period) and ``collapsed``, the words joined by single spaces without those
    that a run holds after its first period. Null and empty texts have no words;
    ids may be null or repeated, and other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        _search, f"id {id_type}, n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    runs = F.transform("starts", lambda start, i: F.struct(
        start.alias("start"), F.get("lengths", i).alias("length"), F.get("periods", i).alias("period")))
    return found.select(F.col("id").alias(id_col), "n_words", runs.alias("runs"), "collapsed")
