"""A quality score from hashed word n-grams, learned by following the regularised leader.

A text becomes a sparse vector of its words, punctuation marks and pairs of
neighbours, hashed into a fixed number of places. Logistic regression over
it is trained with per-place learning rates and L1 and L2 regularisation
(FTRL-Proximal), which leaves most places at exactly zero.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.llm.tables import sampled

TOKEN = re.compile(r"\w+|[^\w\s]")
PLACES = 1 << 18


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's tokens and pairs of tokens, and their weights (length 1 in all).

    Place 0 is always set, so an empty text has a score as well. One more
    place tells the order of magnitude of the number of tokens.
    """
    tokens = TOKEN.findall((text or "").lower())
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ one[1:]
    places, counts = np.unique(np.concatenate([one, two]) % np.uint64(PLACES - 64), return_counts=True)
    weights = np.log1p(counts)
    weights /= max(np.sqrt((weights**2).sum()), 1e-9)
    fixed = [0, 1 + len(tokens).bit_length()]
    return np.concatenate([fixed, places.astype(np.int64) + 64]), np.concatenate([[0.5, 0.5], weights])


class Ftrl:
    """Follow-the-regularised-leader logistic regression over sparse vectors."""

    def __init__(self, rate: float = 2.0, smooth: float = 1.0, l1: float = 0.002, l2: float = 0.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.pull, self.spread = np.zeros(PLACES), np.zeros(PLACES)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Current weights; places whose evidence is within L1 are zero."""
        pull = self.pull[places]
        scale = (self.smooth + np.sqrt(self.spread[places])) / self.rate + self.l2
        return np.where(np.abs(pull) <= self.l1, 0.0, (np.sign(pull) * self.l1 - pull) / scale)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update with one example."""
        weights = self.weights(places)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        spread = self.spread[places]
        self.pull[places] += slope - (np.sqrt(spread + slope**2) - np.sqrt(spread)) / self.rate * weights
        self.spread[places] = spread + slope**2


def fit(docs: DataFrame, labels: DataFrame, sample: int = 10_000, learners: int = 4, passes: int = 6) -> np.ndarray:
    """Weights learned from ``docs`` whose ``doc_id`` has a ``label`` (1 or 0) in ``labels``.

    About ``sample`` ids of each label are used, chosen by their hash and dealt
    to ``learners`` tasks. Each task trains its own model, and the result is
    their average. NULL ids and labels teach nothing; an id with several
    labels counts with each. Without any label all weights are zero.
    """
    labels = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "label")
    labels = sampled(labels, "label", sample)
    # The sample bounds this side of the join, so the texts needn't be shuffled for it.
    chosen = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        model = Ftrl()
        examples = [(*features(t), y) for t, y in zip(rows["text"], rows["label"], strict=True)]
        order = np.random.default_rng(3)
        for _ in range(passes):
            for k in order.permutation(len(examples)):
                model.learn(*examples[k])
        weights = model.weights()
        places = np.flatnonzero(weights)
        return pd.DataFrame({"place": places, "weight": weights[places]})

    dealt = chosen.withColumn("learner", F.pmod(F.xxhash64("doc_id", F.lit("learner")), F.lit(learners)))
    learned = dealt.groupBy("learner").applyInPandas(learn, "place long, weight double")
    sums = learned.groupBy("place").agg((F.sum("weight") / learners).alias("weight")).toPandas()  # PLACES rows at most
    weights = np.zeros(PLACES)
    weights[sums["place"].to_numpy(np.int64)] = sums["weight"].to_numpy(float)
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``: how likely each whole text has label 1. NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def likely(text: pd.Series) -> pd.Series:
        found = [features(t) for t in text]
        return pd.Series([1 / (1 + np.exp(-float(shared.value[places] @ values))) for places, values in found], dtype=float)

    return docs.withColumn("score", likely("text"))
