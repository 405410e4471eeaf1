"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents with too much of something: symbols, capitals,
repeated lines, repeated passages. Its cutoff is the strictest one that, by an
exact binomial bound on documents labelled good, rejects at most a set share of
the good documents of a stratum. Cutoffs are tried from lenient to strict and the
first that fails ends the search, so only the number of rules and strata needs
correcting for (Learn then Test, Angelopoulos et al., 2021).
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.workspace import new_folder

SPACE = r"[\x20\x09-\x0D]+"
#: Words of a passage that counts as repeated.
PASSAGE = 5
#: Share of good documents a rule may reject in a stratum, and the chance that any rule rejects more.
FALSE_REJECTIONS, ERROR = 0.01, 0.05
#: Cutoffs tried for each rule, from lenient to strict.
CUTOFFS = [x / 100 for x in (400, 300, 200, 150, 100, 90, 80, 70, 60, 50, 40, 35, 30, 25, 20, 15, 12, 10, 8, 6, 5)]
RULES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text, cut at ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _repeated(words: Column) -> Column:
    """Words covered by passages of ``PASSAGE`` words that occur twice or more.

    Each passage's hash and position share one integer, as many low bits as the
    positions need, so that sorting plain integers brings equal passages together.
    """
    bits = F.length(F.bin(F.size(words)))

    def count(hashes: Column, bits: Column) -> Column:
        at = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(PASSAGE)])
        keyed = F.transform(F.sequence(F.lit(0), F.size(hashes) - PASSAGE),
                            lambda i: F.call_function("shiftleft", at(i), bits).bitwiseOR(i.cast("long")))
        key = lambda x: F.call_function("shiftright", x, bits)
        same = lambda x, y: F.coalesce(key(x) == key(y), F.lit(False))
        places = bound(F.sort_array(keyed), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))),
            lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))))
        return bound(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(PASSAGE).cast("long"), F.get(p, k + 1) - x)),
            F.lit(0).cast("long"), lambda total, x: total + x))

    return F.when(F.size(words) <= PASSAGE, F.lit(0).cast("long")).otherwise(
        bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: bound(bits, lambda b: count(h, b))))


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty.

    n_words; word_chars (code points in words); n_symbols (of ``#*$%&|<>``);
    n_capitals; n_lines (lines with a word); n_dup_lines (those equal to an
    earlier one); n_repeat_words (words in repeated five-word passages).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated(w).alias("n_repeat_words"))
    of_lines = lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                  (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return F.struct(bound(split_words(text), of_words).alias("words"), bound(lines, of_lines).alias("lines"),
                    F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def at_most(hits: int, n: int, share: float) -> float:
    """The chance of at most ``hits`` rejections among ``n`` if each happens with chance ``share``."""
    log = lambda k: (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                     + k * math.log(share) + (n - k) * math.log1p(-share))
    return min(1.0, math.fsum(math.exp(log(k)) for k in range(hits + 1)))


def choose_cutoffs(measures: DataFrame, good: DataFrame, id_col: str, stratum: str,
                   share: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """One row per stratum with each rule's cutoff; null where none can be guaranteed.

    ``good`` holds the ids of documents labelled good. The strata should be few.
    """
    spark = measures.sparkSession
    counts = (measures.join(good.select(id_col).distinct(), id_col, "left_semi").groupBy(stratum)
              .agg(F.count("*").alias("n"), *[F.count_if(F.expr(f"try_divide({rule.replace(' / ', ', ')})") > c).alias(f"{name}_{i}")
                                              for name, rule in RULES.items() for i, c in enumerate(CUTOFFS)]).collect())
    level = error / max(1, len(counts) * len(RULES))
    rows = []
    for r in counts:
        chosen = []
        for name in RULES:
            best = None
            for i, c in enumerate(CUTOFFS):
                if r[f"{name}_{i}"] > share * r["n"] or at_most(r[f"{name}_{i}"], r["n"], share) > level:
                    break
                best = c
            chosen.append(best)
        rows.append((r[stratum], *chosen))
    return spark.createDataFrame(rows, f"{stratum} string, " + ", ".join(f"max_{name} double" for name in RULES))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang", carried: Mapping[str, Column] = {}) -> DataFrame:
    """Measure every text and decide whether to keep it.

    ``labels`` has the id and ``quality`` (1 is good) of some documents. Returns
    one row per row of ``docs``: the id, the counts of :func:`text_measures`,
    ``base_failed`` (under ten words, or over a fifth of them repeated) and
    ``kept`` (neither that nor over any cutoff of its stratum). Null and empty
    texts fail the base rule. Without labels only the base rule rejects. Columns
    in ``carried`` are returned as well.
    """
    spark = docs.sparkSession
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum")
    path = new_folder(spark, "measures")
    (docs.select(F.col(id_col), stratum, text_measures(F.col(text_col)).alias("m"), *[c.alias(name) for name, c in carried.items()])
     .select(id_col, "stratum", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_capitals", *carried).write.parquet(path))
    measures = spark.read.parquet(path)
    cutoffs = choose_cutoffs(measures, labels.where("quality = 1"), id_col, "stratum")
    over = [F.coalesce(F.expr(f"try_divide({rule.replace(' / ', ', ')})") > F.col(f"max_{name}"), F.lit(False))
            for name, rule in RULES.items()]
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    bad = over[0]
    for x in over[1:]:
        bad = bad | x
    return (measures.join(F.broadcast(cutoffs), "stratum", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~bad).drop("stratum", *[f"max_{name}" for name in RULES]))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, unchanged.

    Each row is judged by itself, also if its id is null or repeated.
    """
    content = F.xxhash64(text_col, F.col(stratum_col).cast("string"))
    judged = judge(docs, labels, id_col, text_col, stratum_col, {"content": content})
    rejected = judged.where("NOT kept").select(F.struct(F.col(id_col).alias("id"), "content").alias("key"))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), content.alias("content")).alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(rejected, "key", "left_anti").select("row.*")
