"""Grading how toxic texts are.

A cumulative-link regression (McCullagh, 1980): one weight per word, shared by
all grades, and one threshold per grade. The chance that a text reaches a grade
falls with the grade's threshold, and their sum is the expected severity.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.sampling import bounded_sample

#: Severity runs from 0 (clean) to this grade.
GRADES = 3
#: Labelled documents that the model learns from at most: half of them toxic, half clean, as far as there are any.
SAMPLE = 6000
#: Different words after which a telling word must first stand in its texts, so that copies of one text count once.
CONTEXTS = 8
WORDS = 500
STEPS, RATE, DECAY = 600, 0.05, 2e-5
WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    weights: dict[str, float]
    thresholds: list[float]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_words(texts: list[list[str]], toxic: np.ndarray) -> dict[str, float]:
    """The words whose contexts differ most between toxic and clean texts, with their log odds."""
    seen: tuple[set, set] = (set(), set())
    for words, t in zip(texts, toxic):
        seen[int(t)].update(dict(zip(reversed(words), reversed([""] + words[:-1]))).items())
    clean, bad = (Counter(w for w, _ in s) for s in seen)
    n, m = max(clean.total(), 1), max(bad.total(), 1)
    odds = {w: math.log((bad[w] + 0.5) / m) - math.log((clean[w] + 0.5) / n)
            for w in clean.keys() | bad.keys() if clean[w] + bad[w] >= CONTEXTS}
    error = lambda w: math.sqrt(1 / (bad[w] + 0.5) + 1 / (clean[w] + 0.5))
    return {w: odds[w] for w in sorted(odds, key=lambda w: (-abs(odds[w]) / error(w), w))[:WORDS] if abs(odds[w]) > 3 * error(w)}


def severity_grades(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades for texts labelled only toxic or not: toxic ones by how many toxic words they hold."""
    grades = np.zeros(len(toxic), int)
    if toxic.any():
        steps = np.quantile(counts[toxic], np.arange(1, GRADES) / GRADES)
        grades[toxic] = 1 + (counts[toxic][:, None] > steps).sum(axis=1)
    return grades


def train(texts: list[str], toxic: list[int]) -> Model:
    """Fit weights and thresholds by gradient descent on the labelled texts."""
    split, bad = [WORD.findall(t.lower()) for t in texts], np.array(toxic, bool)
    odds = telling_words(split, bad)
    names = list(odds)
    at = {w: i for i, w in enumerate(names)}
    found = [Counter(w for w in words if w in at) for words in split]
    row = np.repeat(np.arange(len(texts)), [len(c) for c in found])
    col = np.array([at[w] for c in found for w in c], int)
    value = np.log1p(np.array([n for c in found for n in c.values()], float))
    marked = np.array([sum(n for w, n in c.items() if odds[w] > 0) for c in found])
    reached = severity_grades(marked, bad)[:, None] >= np.arange(1, GRADES + 1)

    params = np.concatenate([np.zeros(len(names)), [2.0], np.zeros(GRADES - 1)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        w, first, gaps = params[:len(names)], params[len(names)], np.exp(params[len(names) + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, value * w[col], len(texts))
        wrong = (sigmoid(score[:, None] - thresholds) - reached) / len(texts)
        by_threshold = -wrong.sum(axis=0)
        slope = np.concatenate([np.bincount(col, value * wrong.sum(axis=1)[row], len(names)) + DECAY * w,
                                [by_threshold.sum()], gaps * np.cumsum(by_threshold[:0:-1])[::-1]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params = params - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    thresholds = params[len(names)] + np.concatenate([[0], np.cumsum(np.exp(params[len(names) + 1:]))])
    return Model(dict(zip(names, params.tolist())), thresholds.tolist())


def grade_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The expected severity of every text, from 0 to ``GRADES``.

    The model learns from a bounded sample of the rows that ``labels`` (id,
    ``toxic`` 0 or 1) covers. Returns the id, ``severity``, ``grade`` (the highest
    grade that is more likely reached than not) and ``toxic`` (grade 1 or more).
    Null and wordless texts are clean, as is every text when no label says toxic.
    """
    known = labels.where("toxic IS NOT NULL").select(id_col, (F.col("toxic") > 0).cast("int").alias("label"))
    picked = [bounded_sample(known.where(F.col("label") == kind), SAMPLE // 2, id_col) for kind in (0, 1)]
    sample = (docs.select(id_col, F.col(text_col).alias("text")).where(F.char_length("text") > 0)
              .join(F.broadcast(picked[0].union(picked[1])), id_col).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE)
              .select("text", "label").collect())
    model = train([r["text"] for r in sample], [r["label"] for r in sample]) if any(r["label"] for r in sample) else None

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, thresholds = model if model else ({}, [math.inf])
        for batch in batches:
            scores = np.zeros(len(batch))
            for i, text in enumerate(batch["text"]):
                found = Counter(w for w in WORD.findall(text.lower()) if w in weights) if text else {}
                scores[i] = sum(weights[w] * math.log1p(n) for w, n in found.items())
            chances = sigmoid(scores[:, None] - np.array(thresholds)) if model else np.zeros((len(batch), 1))
            yield pd.DataFrame({"id": batch["id"], "severity": chances.sum(axis=1), "grade": (chances >= 0.5).sum(axis=1).astype(np.int32)})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(grade, f"id {id_type}, severity double, grade int")
            .select(F.col("id").alias(id_col), "severity", "grade", (F.col("grade") >= 1).alias("toxic")))
