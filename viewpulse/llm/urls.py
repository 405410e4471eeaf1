"""Allowing and blocking URLs by rules, and by a model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.
It learns from a bounded number of URLs that the rules decide, and so carries
their verdicts over to similar URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.quality import bound
from viewpulse.llm.sampling import bounded_sample

#: (rule, verdict): a host with its subdomains, and the start of a path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
#: Labelled URLs that the model learns from at most; n-gram lengths; hashed features.
LABELLED, GRAMS, FEATURES = 20_000, (2, 3, 4), 1 << 14


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct (rule, verdict) of the longest fitting rule, or null. For rule lists of up to a few hundred."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        best = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def grams(text: Column) -> Column:
    """All character n-grams of a text. The text is cut into characters once, so the work grows with its length."""
    def joined(chars: Column, n: int) -> Column:
        return F.transform(F.slice(chars, F.lit(1), F.greatest(F.size(chars) - n + 1, F.lit(0))),
                           lambda c, i: F.concat(c, *[F.get(chars, i + k) for k in range(1, n)]))
    return bound(F.split(text, ""), lambda chars: F.flatten(F.array(*[joined(chars, n) for n in GRAMS])))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict (``allow`` or ``block``) of every URL.

    The longest fitting rule decides; where none fits, ``rule`` is null and the
    model decides. If the rules decide no URL, or all alike, there is nothing to
    tell apart: the remaining URLs then get that one verdict, or ``allow``.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    table = (ruled.where("fit IS NOT NULL").select("host", "path", (F.col("fit.verdict") == "block").cast("double").alias("label"))
             .distinct())
    labelled = hashing.transform(bounded_sample(table, LABELLED, "host", "path").withColumn("grams", grams(text))).select("features", "label").cache()
    seen = [r[0] for r in labelled.select("label").distinct().collect()]
    if len(seen) == 2:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(labelled)
        judged = model.transform(hashing.transform(ruled.withColumn("grams", grams(text))))
    else:
        judged = ruled.withColumn("prediction", F.lit(seen[0] if seen else 0.0))
    labelled.unpersist()
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(id_col, "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", guess).alias("verdict"))
