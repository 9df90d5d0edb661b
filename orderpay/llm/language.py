"""Language identification by words, backing off to character n-grams.

The model holds the commonest words of every language with their relative
frequency, and the commonest character n-grams of each length. A word that
the model knows is scored as a word. For any other word the longest n-grams
of which at least one is known decide, with the word's edges as characters.
A text goes to the language in which its words are likeliest on average.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.llm.tables import sampled, with_fields

WORD = re.compile(r"[^\W\d_]+")
UNDECIDED = "und"
WORDS_AT_ONCE = 200_000


@dataclass
class LanguageModel:
    """Log10 frequencies by term and language.

    ``terms[0]`` leads from words to rows of ``table``, ``terms[n]`` from
    n-grams. A language that lacks a term which another has gets ``unseen``.
    """

    languages: list[str]
    terms: list[dict[str, int]]
    table: np.ndarray
    unseen: float
    places: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def score(self, word: str) -> np.ndarray | float:
        """Log10 likelihood of one word in every language."""
        if word in self.terms[0]:
            return self.table[self.terms[0][word]]
        edged = f" {word} "
        for n in range(len(self.terms) - 1, 0, -1):
            known = self.terms[n]
            grams = [known[g] for i in range(len(edged) - n + 1) if (g := edged[i : i + n]) in known]
            if grams:
                return self.table[grams].mean(axis=0)
        return self.unseen

    def total(self, words: list[str]) -> np.ndarray:
        """Sum of the scores of at most ``WORDS_AT_ONCE`` words. Scores are kept for the next texts."""
        if self.scores is None or len(self.places) > WORDS_AT_ONCE:
            self.places, self.scores = {}, np.empty((2 * WORDS_AT_ONCE + 1, len(self.languages)), np.float32)
        places = self.places
        for word in set(words).difference(places):
            self.scores[len(places)] = self.score(word)
            places[word] = len(places)
        return self.scores[[places[w] for w in words]].sum(axis=0, dtype=float)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language, and its share of the likelihood of an average word."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDECIDED, 0.0
        words = WORD.findall(text.lower())
        parts = [words[k : k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        mean = sum(map(self.total, parts)) / max(len(words), 1)
        likely = 10 ** (mean - np.max(mean))
        best = int(np.argmax(likely))
        return self.languages[best], float(1 / likely.sum())


def _commonest(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` commonest terms of each language and length, ties by the term itself."""
    rank = F.row_number().over(Window.partitionBy("lang", "n").orderBy(F.desc("count"), "term"))
    total = F.sum("count").over(Window.partitionBy("lang", "n"))
    return counts.withColumn("total", total).withColumn("rank", rank).where(F.col("rank") <= most)


def fit(docs: DataFrame, sample: int = 2_500, words: int = 10_000, grams: int = 5_000, longest: int = 4) -> LanguageModel:
    """Learn from the documents with a ``text`` and a ``lang``.

    Of each language about ``sample`` are read, chosen by their hash, and the
    model keeps ``words`` words and ``grams`` n-grams of each length up to
    ``longest``. Without such documents it knows nothing
    and calls every text undecided.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    known = sampled(known, "lang", sample)
    term = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term")
    counts = known.select("lang", term).where("term != ''").groupBy("lang", "term").count()
    counts = counts.withColumn("n", F.lit(0)).cache()
    edged = F.concat(F.lit(" "), "term", F.lit(" "))
    parts = [counts]
    for n in range(1, longest + 1):
        starts = F.sequence(F.lit(1), F.greatest(F.length(edged) - n + 1, F.lit(1)))
        gram = F.explode(F.transform(starts, lambda i, n=n: edged.substr(i, F.lit(n)))).alias("term")
        parts.append(counts.select("lang", gram, "count").groupBy("lang", "term").agg(F.sum("count").alias("count"), F.lit(n).alias("n")))
    kept = [_commonest(p.select("lang", "n", "term", "count"), grams if n else words) for n, p in enumerate(parts)]
    rows = reduce(DataFrame.union, kept).toArrow().to_pandas()
    counts.unpersist()
    rows["score"] = np.log10(rows["count"] / rows["total"])
    unseen = float(rows["score"].min()) - 1 if len(rows) else 0.0
    table = rows.pivot(index=["n", "term"], columns="lang", values="score").fillna(unseen)
    terms: list[dict[str, int]] = [{} for _ in parts]
    for place, (n, word) in enumerate(table.index):
        terms[n][word] = place
    return LanguageModel([str(c) for c in table.columns], terms, table.to_numpy(np.float32), unseen)


def predictor(docs: DataFrame, model: LanguageModel) -> Callable[[str], Column]:
    """A column function from a text to ``struct<lang_pred, score>``. Every executor gets the model once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predict(text: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(t) for t in text]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), one row for each row.

    ``lang_pred`` is ``und`` and ``score`` 0 if the text is NULL or has no letter.
    """
    return with_fields(docs, predictor(docs, model)("text"), ["lang_pred", "score"])


def in_known_languages(docs: DataFrame, model: LanguageModel, least_score: float) -> DataFrame:
    """The documents with letters whose language scores ``least_score`` or more, with all their columns."""
    found = predictor(docs, model)("text")
    return docs.where((found.getField("lang_pred") != UNDECIDED) & (found.getField("score") >= least_score))
