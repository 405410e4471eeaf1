"""Removing passages that an earlier document already holds.

A word goes if a run of ``WINDOW`` words around it also occurs in a document with
a smaller id. Suffix automata find such runs, but one automaton cannot hold the
corpus, so it is sharded: of the ten-word grams in a run, the one with the smallest
hash is its anchor (winnowing, Schleimer et al., 2003). Equal runs have equal
anchors and neighbouring runs mostly share one, so each stretch of text needs only
the automaton of its anchor's shard. An anchor that only one document has settles
all its runs. A stretch whose whole text an earlier document repeats goes at once,
and only the first copy of each different stretch passes through an automaton.
Where very many documents vary one phrase, its stretches outgrow a shard: they are
cut again around longer grams, which fewer of the variants share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.automata import SuffixAutomaton
from viewpulse.llm.joins import spread_join
from viewpulse.workspace import stored

WINDOW = 50
#: Words of the grams that anchor runs, and of those that anchor them where the shorter ones have too much text.
GRAMS = (10, 30, 42)
#: Words that an automaton holds on average.
SHARD_WORDS = 50_000
#: Text bytes that are hashed at a time; a longer text is hashed alone.
CHUNK_BYTES = 1 << 18
#: Texts that are cut before they are passed on.
CUT_ROWS = 500
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_powers: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, sign: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, or -(n-1) for a negative sign, modulo 2**64."""
    have = _powers.get((base, sign))
    if have is None or len(have) < n:
        step = np.full(max(n, CHUNK_BYTES) + 1, pow(base, sign, 1 << 64), np.uint64)
        step[0] = 1
        have = _powers[base, sign] = np.cumprod(step)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hashed:
    """Word hashes of several texts in a row, from which any run of words is hashed in one step."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        edge = np.diff(((data == 32) | ((data >= 9) & (data <= 13))).view(np.int8))
        self.begins, self.ends = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
        summed = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers(BASES[0], 1, len(data))))
        words = mix((summed[self.ends] - summed[self.begins]) * powers(BASES[0], -1, len(data))[self.begins])
        self.text_at = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.begins, self.text_at)
        self.summed = np.append(np.uint64(0), np.cumsum(words * powers(BASES[1], 1, len(words))))

    def runs(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``begin`` up to ``end``."""
        return mix((self.summed[end] - self.summed[begin]) * powers(BASES[1], -1, len(self.summed))[begin])


def chunks(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, Hashed]]:
    """The rows a few at a time, with their texts hashed."""
    lo, size, texts = 0, 0, []
    for i, text in enumerate(map(_encoded, rows["text"])):
        if size and size + len(text) > CHUNK_BYTES:
            yield rows.iloc[lo:i], Hashed(texts)
            lo, size, texts = i, 0, []
        texts.append(text)
        size += len(text) + 1
    if texts:
        yield rows.iloc[lo:], Hashed(texts)


def _encoded(text: str | bytes) -> bytes:
    return text if isinstance(text, bytes) else text.encode("utf-8", "replace")


def _stretches(gram: int):
    """Runs that follow each other and share their anchor of ``gram`` words: their place, number and text hash."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, h in chunks(batch):
                n = len(h.begins)
                if n < WINDOW:
                    continue
                at = np.arange(n - gram + 1)
                low, width = h.runs(at, at + gram), 1
                while 2 * width <= WINDOW - gram + 1:
                    low, width = np.minimum(low[:-width], low[width:]), 2 * width
                rest = WINDOW - gram + 1 - width
                low = np.minimum(low[:len(low) - rest], low[rest:])
                text = np.repeat(np.arange(len(rows)), np.diff(h.first))
                whole = text[:len(low)] == text[WINDOW - 1:]
                new = whole.copy()
                new[1:] &= ~whole[:-1] | (low[1:] != low[:-1]) | (text[1:len(low)] != text[:len(low) - 1])
                begin = np.flatnonzero(new)
                if not len(begin):
                    continue
                runs = np.add.reduceat(whole, begin, dtype=np.int64)
                of_row = rows[["id", "row", "piece"]].iloc[text[begin]].reset_index(drop=True)
                yield of_row.assign(
                    at=(begin - h.first[text[begin]]).astype(np.int32), runs=runs.astype(np.int32),
                    anchor=low[begin].view(np.int64), content=h.runs(begin, begin + runs + WINDOW - 1).view(np.int64))
    return of


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of each listed stretch, and the word of the document at which it starts."""
    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["shard", "id", "row", "piece", "text"]).astype({"shard": "Int64"})

    for batch in batches:
        rows, size = [], 0
        for doc, row, piece, text, stretches in zip(*(batch[c] for c in ("id", "row", "piece", "packed", "s"))):
            words = zstandard.decompress(text).split()
            for s in stretches:
                rows.append((s["shard"], doc, row, piece + s["at"], b" ".join(words[s["at"]:s["at"] + s["runs"] + WINDOW - 1])))
                size += len(rows[-1][-1])
                if size > CHUNK_BYTES:
                    yield table(rows)
                    rows, size = [], 0
        yield table(rows)


def _known_earlier(shard: pd.DataFrame) -> pd.DataFrame:
    """The spans in a shard's stretches that stretches with smaller ids hold."""
    known, found = SuffixAutomaton(), []
    shard = shard.sort_values("id")
    for doc, stretches in groupby(zip(shard["id"], shard["row"], shard["piece"], shard["text"]), itemgetter(0)):
        new = []
        for _, row, at, text in stretches:
            words = text.split()
            spans = list(known.spans(words, WINDOW))
            found += [(doc, row, at + begin, at + end) for begin, end in spans]
            if spans != [(0, len(words))]:
                new.append(words)
        for words in new:
            known.add(words)
    return pd.DataFrame(found, columns=["id", "row", "at", "until"])


def _each_run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash and place of every run in the given stretches."""
    for batch in batches:
        for rows, h in chunks(batch):
            text = np.repeat(np.arange(len(rows)), np.diff(h.first))
            start = np.flatnonzero(text[:1 - WINDOW] == text[WINDOW - 1:])
            text = text[start]
            yield pd.DataFrame({"run": h.runs(start, start + WINDOW).view(np.int64), "id": rows["id"].to_numpy()[text],
                                "row": rows["row"].to_numpy()[text],
                                "at": (rows["piece"].to_numpy()[text] + start - h.first[text]).astype(np.int32)})


def cut(text: bytes, at: np.ndarray, until: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the words in the given spans, and how many words it had and lost."""
    h = Hashed([text])
    n = len(h.begins)
    change = np.bincount(at, minlength=n + 1)[:n + 1] - np.bincount(until, minlength=n + 1)[:n + 1]
    gone = np.cumsum(change)[:n] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).view(np.int8)))
    places = np.append(h.begins, h.text_at[1])[edges] - 1
    kept = np.concatenate([[0], places, [len(text)]]).reshape(-1, 2)
    return b"".join(text[a:b] for a, b in kept), n, int(gone.sum())


def _cut_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lo in range(0, len(batch), CUT_ROWS):
            rows = batch.iloc[lo:lo + CUT_ROWS]
            texts, words, removed = [], [], []
            for packed, at, until in zip(rows["packed"], rows["at"], rows["until"]):
                text = None if packed is None else zstandard.decompress(packed)
                if at is None or text is None:
                    n, gone = len((text or b"").split()), 0
                else:
                    text, n, gone = cut(text, at, until)
                texts.append(None if text is None else text.decode())
                words.append(n)
                removed.append(gone)
            yield rows.drop(columns=["packed", "at", "until"]).assign(text=texts, n_words=words, n_removed=removed)


def packed(text_col: str) -> Column:
    """Texts compressed, as the shuffles that follow carry every one of them."""
    def squeeze(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=1).compress
        return texts.map(lambda t: None if t is None else compress(_encoded(t)))
    return F.pandas_udf(squeeze, "binary")(F.col(text_col))


def several() -> Column:
    """Whether a group's rows come from more than one id."""
    return (F.min("id") < F.max("id")).alias("several")


def shared_stretches(texts: DataFrame, gram: int) -> DataFrame:
    """The stretches whose anchor several documents have, and the ``first`` document with all of their text."""
    all_stretches = stored(texts.mapInPandas(
        _stretches(gram), "id long, row long, piece int, at int, runs int, anchor long, content long"), "stretches")
    shared = all_stretches.groupBy("anchor").agg(several()).where("several").select("anchor")
    stretches = stored(spread_join(all_stretches, shared, "anchor"), "shared-stretches")
    first = stretches.groupBy("content").agg(F.min("id").alias("first"))
    return stored(spread_join(stretches, first, "content").drop("content"), "first-stretches")


def repeated_spans(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """For each document (id, row, text) that repeats earlier ones: the word spans ``at`` to ``until`` to remove.

    ``row`` tells texts with one id apart. Automata hold about ``shard_words``
    words each. An anchor with more different text than that, such as a phrase
    that very many documents use, would outgrow its task; the runs around it get
    longer anchors. Those that even the longest leave together are looked up by
    their hashes instead.
    """
    texts = docs.where("id IS NOT NULL AND text IS NOT NULL").withColumn("piece", F.lit(0))
    size = F.col("runs") + WINDOW - 1
    begin = F.col("piece") + F.col("at")
    found = []
    for gram in GRAMS:
        stretches = shared_stretches(texts, gram)
        found.append(stretches.where("first < id").select("id", "row", begin.alias("at"), (begin + size).alias("until")))
        copies = stretches.where("first = id")
        anchors = copies.groupBy("anchor").agg(several(), F.sum(size).alias("words")).where("several").drop("several")
        compared = stored(spread_join(copies, anchors, "anchor"), "compared-stretches")
        total = compared.where(F.col("words") <= shard_words).agg(F.sum(size)).first()[0] or 0
        shard = F.when(F.col("words") <= shard_words, F.pmod(F.xxhash64("anchor"), F.lit(total // shard_words + 1)))
        listed = compared.groupBy("id", "row", "piece").agg(F.collect_list(F.struct("at", "runs", shard.alias("shard"))).alias("s"))
        pieces = stored(texts.select("id", "row", "piece", packed("text").alias("packed")).join(listed, ["id", "row", "piece"])
                        .mapInPandas(_pieces, "shard long, id long, row long, piece int, text binary"), "pieces")
        found.append(pieces.where("shard IS NOT NULL").groupBy("shard")
                     .applyInPandas(_known_earlier, "id long, row long, at int, until int"))
        texts = pieces.where("shard IS NULL").drop("shard")
        if texts.isEmpty():
            break
    else:
        runs = stored(texts.mapInPandas(_each_run, "run long, id long, row long, at int"), "runs")
        earlier = runs.groupBy("run").agg(several(), F.min("id").alias("first")).where("several").drop("several")
        found.append(spread_join(runs, earlier, "run").where("first < id").select("id", "row", "at", F.col("at") + WINDOW))
    return (reduce(DataFrame.union, found).groupBy("id", "row").agg(F.collect_list(F.struct("at", "until")).alias("s"))
            .select("id", "row", "s.at", "s.until"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shard_words: int = SHARD_WORDS) -> DataFrame:
    """Cut from each text the words that lie in a run of 50 words of a document with a smaller id.

    Runs are judged on the texts as given, not on what is left of them. Returns
    the rows of ``docs`` with the text replaced, and ``n_words`` and
    ``n_removed``, which replace columns of those names. White space between kept
    words stays as it was. Ids are integers. Rows with one id never remove
    anything from each other; rows without an id, a null text or fewer than 50
    words never lose or remove anything. A null text stays null and has no words.
    """
    rest = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    key = [F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("row")]
    spans = repeated_spans(docs.select(*key, F.col(text_col).alias("text")), shard_words)
    row = docs.select(*key, F.struct(*rest).alias("fields"), packed(text_col).alias("packed"))
    whole = row.join(spans, ["id", "row"], "left").drop("id", "row")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
    return (whole.mapInPandas(_cut_all, f"fields struct<{fields.replace('` ', '`:')}>, text string, n_words long, n_removed long")
            .select("fields.*", F.col("text").alias(text_col), "n_words", "n_removed")
            .select(*[c for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed"))
