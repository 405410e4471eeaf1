"""Naming the language of texts from their subwords.

Every byte n-gram hashes to a small learned vector; a text is the average of its
n-grams' vectors, which a linear softmax turns into a chance for each language
(Joulin et al., 2017). As all of this is linear, the trained model folds into one
table of scores by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.sampling import even_sample

GRAMS, BUCKET_BITS, WIDTH = (2, 3, 4), 15, 16
#: Labelled documents that the model learns from at most, dealt evenly to the languages.
SAMPLE = 6000
EPOCHS, RATE, SEED = 4, 8.0, 1
#: Share of right answers that accepted predictions should reach.
ACCEPTED_RIGHT = 0.99
NONE = "und"


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    least: float


def gram_ids(text: str) -> np.ndarray:
    """The hashed n-grams of a text, case and outer space aside."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    out, key = [], data
    for n in range(2, max(GRAMS) + 1):
        key = key[:-1] * np.uint32(257) + data[n - 1:]
        if n in GRAMS and len(key):
            out.append((key * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(out)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def text_scores(text: str, scores: np.ndarray, bias: np.ndarray, chunk: int = 1 << 18) -> np.ndarray:
    """The average score of a whole text's n-grams, taken a part at a time."""
    total, n = np.zeros(len(bias)), 0
    for at in range(0, len(text), chunk):
        ids = gram_ids(text[at:at + chunk])
        total += scores[ids].sum(axis=0)
        n += len(ids)
    return total / max(n, 1) + bias


def train(texts: list[str], languages: list[str]) -> Model:
    """Fit the vectors by stochastic gradient descent; a fifth of the texts calibrates the chances.

    Each text is learned as a whole and once more by a short stretch of it, as texts to be named may be short.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(SEED)
    known = np.array([names.index(x) for x in languages])
    known = np.append(known, known)
    stretches = [t[(at := int(rng.integers(len(t)))):at + int(rng.integers(8, 600))] for t in texts]
    bags = [np.unique(gram_ids(t), return_counts=True) for t in [*texts, *stretches]]
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, WIDTH))
    weights, bias = np.zeros((WIDTH, len(names))), np.zeros(len(names))
    order = rng.permutation(len(texts))
    held, fit = (np.append(x, x + len(texts)) for x in (order[:len(texts) // 5], order[len(texts) // 5:]))
    steps, step = EPOCHS * max(len(fit), 1), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(fit):
            rate = RATE * (1 - step / steps) / 10
            ids, n = bags[i]
            share = (n / n.sum())[:, None]
            mean = (vectors[ids] * share).sum(axis=0)
            error = softmax(mean @ weights + bias)
            error[known[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            vectors[ids] -= RATE * (1 - step / steps) * share * back
            step += 1
    scores = np.einsum("bw,wl->bl", vectors, weights)
    sharpness, least = 1.0, 0.0
    if len(held):
        raw = np.array([(scores[ids] * (n / n.sum())[:, None]).sum(axis=0) + bias for ids, n in (bags[i] for i in held)])
        loss = lambda s: -np.log(softmax(raw * s)[np.arange(len(held)), known[held]] + 1e-12).mean()
        sharpness = float(min(np.geomspace(0.1, 10, 41), key=loss))
        chances = softmax(raw * sharpness)
        best, right = chances.max(axis=1), chances.argmax(axis=1) == known[held]
        down = np.argsort(-best)
        enough = np.flatnonzero(np.cumsum(right[down]) / np.arange(1, len(down) + 1) >= ACCEPTED_RIGHT)
        least = float(best[down[enough[-1]]]) if len(enough) else 1.0
    return Model(names, scores.astype(np.float32), bias, sharpness, least)


def name_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "lang") -> DataFrame:
    """Predict the language of every text of ``docs`` from its characters alone.

    The model learns from a bounded sample of ``labelled`` (same columns). Returns
    the id, ``lang_pred`` (a learned language, or ``und`` for a text that is null
    or has no letter), ``score`` (its calibrated chance, 0 for ``und``) and
    ``accepted`` (whether the chance is high enough to rely on). With no
    labelled text every prediction is ``und``.
    """
    texts = (labelled.where(F.col(label_col).isNotNull() & (F.char_length(text_col) > 0))
             .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("lang")))
    sample = even_sample(texts, SAMPLE, "lang", "id").collect()
    model = docs.sparkSession.sparkContext.broadcast(
        tuple(train([r["text"] for r in sample], [r["lang"] for r in sample])) if sample else None)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = Model(*model.value) if model.value else None
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if m is None or text is None or not any(map(str.isalpha, text)):
                    rows.append((NONE, 0.0, False))
                    continue
                chances = softmax(text_scores(text, m.scores, m.bias) * m.sharpness)
                i = int(chances.argmax())
                rows.append((m.languages[i], float(chances[i]), bool(chances[i] >= m.least)))
            yield pd.concat([batch[["id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(predict, f"id {id_type}, lang_pred string, score double, accepted boolean")
            .withColumnRenamed("id", id_col))
