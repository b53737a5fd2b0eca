"""A toxicity classifier that does not punish the mention of a group of people.

Logistic regression on the presence of the words that best tell the classes
apart. For every labelled text that names a group, the name is swapped for
others of its kind; differences between the scores of the text and its swapped
versions are penalised while fitting, so all groups of a kind end up alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeyline.llm.storage import stored

WORD = re.compile(r"\w+")
#: Names of groups of people, by kind.
GROUPS = {
    "gender": ("women", "men", "girls", "boys", "transgender", "nonbinary"),
    "faith": ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "muslim", "christian", "jewish", "hindu", "buddhist"),
    "origin": ("african", "american", "arab", "asian", "european", "latino", "immigrants", "refugees", "black", "white"),
    "orientation": ("gay", "lesbian", "bisexual", "straight", "heterosexual", "homosexual"),
    "age": ("elderly", "young", "teenagers", "pensioners"),
    "ability": ("disabled", "deaf", "blind", "autistic"),
}
#: Labelled rows used for fitting at most, and words in the model.
SAMPLE, WORDS = 20_000, 512
THRESHOLD = 0.3
#: Lengths of the beginnings of words that are features as well.
STEMS = (4, 5)


def with_beginnings(words: set[str]) -> set[str]:
    """The words and, marked with ``*``, their beginnings, which inflected forms share."""
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def words_of(text: str | None) -> set[str]:
    """The words of a text and their beginnings."""
    return with_beginnings(set(WORD.findall(text.lower())) if text else set())


def swapped(words: set[str]) -> Iterator[set[str]]:
    """``words_of`` each text that has another group of the same kind in place of one that ``words`` names.

    Each comes a second time with the old beginnings, as other forms of the name may keep them in a text.
    """
    whole = {w for w in words if not w.endswith("*")}
    for names in GROUPS.values():
        for name in whole.intersection(names):
            for other in names:
                if other != name:
                    yield with_beginnings(whole - {name} | {other})
                    yield words - {name} | {other}


@dataclass
class Model:
    """Weights of words and the score of a text without any of them, as log-odds."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0

    def score(self, text: str | None) -> float:
        odds = self.bias + sum(self.weights[w] for w in words_of(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit_weights(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, fairness: float, ridge: float = 1.0) -> np.ndarray:
    """Newton steps for the penalised log-loss; the last column of ``x`` is the constant.

    ``swaps`` has the change of ``x`` for each swapped text.
    """
    penalty = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-3)) + fairness * swaps.T @ swaps
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _telling_words(sample: DataFrame, count: int) -> list[str]:
    """The words whose share of toxic texts is furthest from the average, in standard errors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(words_of(x)) for x in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for x in found for w in x], pa.string()), batch.column("toxic").take(pa.array(rows))], names=["word", "toxic"]
            )

    total, toxic = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    rate = (toxic or 0) / max(total, 1)
    counts = sample.mapInArrow(run, "word string, toxic int").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
    apart = F.abs(F.col("t") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)) + 1)
    return [r["word"] for r in counts.where("n >= 3").orderBy(apart.desc(), "word").limit(count).collect()]


def train(docs: DataFrame, labels: DataFrame, fairness: float = 1.0, sample: int = SAMPLE, words: int = WORDS) -> Model:
    """Fit a model on documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    Of more than ``sample`` labels, those with the smallest hash of doc_id are
    used. Null labels and ids are ignored. Without both classes the model gives
    every text the share of toxic labels.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    texts = stored(texts.select("text", "toxic"), "labelled")
    vocabulary = sorted({*_telling_words(texts, words), *(name for names in GROUPS.values() for name in names)})
    place = {w: i for i, w in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words_of(x) for x in batch.column("text").to_pylist()]
            # A swap is what it adds (place) and what it takes away (-1 - place).
            swaps = [
                [sorted([place[w] for w in (new - old) & place.keys()] + [-1 - place[w] for w in (old - new) & place.keys()]) for new in swapped(old)]
                for old in found
            ]
            found = [sorted(place[w] for w in x & place.keys()) for x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), pa.array(swaps, pa.list_(pa.list_(pa.int32()))), batch.column("toxic")], names=["found", "swaps", "toxic"]
            )

    rows = texts.mapInArrow(run, "found array<int>, swaps array<array<int>>, toxic int").collect()  # at most `sample` short rows, and as many again for repeated ids
    y = np.array([r["toxic"] for r in rows], float)
    if not len(y) or y.min() == y.max():
        rate = np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6)
        return Model({}, float(np.log(rate / (1 - rate))))
    x = np.zeros((len(rows), len(vocabulary) + 1), np.float32)
    x[:, -1] = 1
    for i, row in enumerate(rows):
        x[i, row["found"]] = 1
    # Equal swaps are one row that weighs as much as all of them.
    swaps = Counter(tuple(change) for row in rows for change in row["swaps"])
    changes = np.zeros((len(swaps), x.shape[1]), np.float32)
    for i, (change, count) in enumerate(swaps.items()):
        for k in change:
            changes[i, k if k >= 0 else -1 - k] = np.sqrt(count) * (1 if k >= 0 else -1)
    w = fit_weights(x, y, changes, fairness)
    return Model({word: float(w[i]) for word, i in place.items() if abs(w[i]) > 1e-9}, float(w[-1]))


def scored(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each text (0 to 1); null and empty texts get the score of no words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(x if isinstance(x, str) else None) for x in texts], dtype=float)

    return docs.withColumn(column, score(F.col("text").cast("string")))
