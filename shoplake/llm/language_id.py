"""Language identification by words first, and by character n-grams for unseen words.

The model keeps the log frequency of frequent words in each language. A word that it does
not know is scored by its 4-grams, or by ever shorter ones while none is known; the word's
ends count as characters. A text's language is the one with the highest sum over all its
words, and its score is that language's share of the likelihood of all languages.

Letters of any script make words. A null text, or one without letters, gets ``und`` and the
score 0. So does every text if there was nothing to learn from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import stored
from shoplake.llm.samples import labelled_sample

UNKNOWN = "und"
LONGEST = 4
_WORD = regex.compile(r"\p{L}+")
_REMEMBERED = 200_000


def _count_columns(langs: list[str]) -> list[str]:
    """Columns are numbered, since a language may have any name."""
    return [f"n_{i}" for i in range(len(langs))]


def _log_frequencies(table: pd.DataFrame, langs: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Row numbers of the terms, and each term's log frequency per language with add-half smoothing."""
    counts = table[_count_columns(langs)].to_numpy(float)
    smooth = counts + 0.5
    return {term: i for i, term in enumerate(table["term"])}, np.log(smooth / smooth.sum(axis=0, keepdims=True))


class LanguageModel:
    """Word and n-gram frequencies; ``predict`` gives a text's language and score."""

    def __init__(self, langs: list[str], words: pd.DataFrame, grams: pd.DataFrame):
        self.langs = langs
        self.words, self.word_scores = _log_frequencies(words, langs)
        self.grams, self.gram_scores = _log_frequencies(grams, langs)
        self._seen: dict[str, np.ndarray] = {}

    def _back_off(self, word: str) -> np.ndarray:
        """Mean log frequency of the longest n-grams of the word that are known."""
        padded = f" {word} "
        for n in range(LONGEST, 0, -1):
            known = [self.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in self.grams]
            if known:
                return self.gram_scores[known].mean(axis=0)
        return np.zeros(len(self.langs))

    def _unseen(self, word: str) -> np.ndarray:
        if len(word) > 40:
            return self._back_off(word)
        if word not in self._seen:
            if len(self._seen) >= _REMEMBERED:
                self._seen.clear()
            self._seen[word] = self._back_off(word)
        return self._seen[word]

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = Counter(_WORD.findall(text.lower())) if text else None
        if not counts or not self.langs:
            return UNKNOWN, 0.0
        rows, times, total = [], [], np.zeros(len(self.langs))
        for word, n in counts.items():
            row = self.words.get(word)
            if row is None:
                total += n * self._unseen(word)
            else:
                rows.append(row)
                times.append(n)
        if rows:
            total += np.array(times, float) @ self.word_scores[rows]
        likelihood = np.exp(total - total.max())
        best = int(likelihood.argmax())
        return self.langs[best], float(likelihood[best] / likelihood.sum())


def _top_terms(counts: DataFrame, langs: list[str], size: int) -> pd.DataFrame:
    """The ``size`` most frequent terms with a column of counts for each language."""
    of_each = [F.sum(F.when(F.col("lang") == v, F.col("n")).otherwise(0)).alias(c) for v, c in zip(langs, _count_columns(langs))]
    wide = counts.groupBy("term").agg(F.sum("n").alias("all"), *of_each)
    return wide.orderBy(F.desc("all"), "term").limit(size).toPandas()


def fit_language_model(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = 3000,
    model_words: int = 100_000,
    model_grams: int = 50_000,
) -> LanguageModel:
    """Learn from a sample of about ``docs_per_language`` labelled documents of each language.

    Rows without a language or a text teach nothing. The model's size is bounded by
    ``model_words`` and ``model_grams``, which is why every task can hold it.
    """
    known = labelled.where(F.col(text).isNotNull())
    sample = labelled_sample(known, lang, doc_id, docs_per_language)
    letters = F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))
    words = sample.select(F.col(lang).alias("lang"), F.explode(letters).alias("term"))
    words = stored(words.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")), "language-words")
    langs = sorted(row[0] for row in words.select("lang").distinct().collect())
    padded = F.concat(F.lit(" "), F.col("term"), F.lit(" "))
    # Each distinct word counts once here: unseen words resemble rare words, not frequent ones.
    grams = words.select("lang", padded.alias("term")).select(
        "lang",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.lit(LONGEST)),
                    lambda n: F.transform(
                        F.sequence(F.lit(1), F.greatest(F.char_length("term") - n + 1, F.lit(1))),
                        lambda i: F.substring(F.col("term"), i, n),
                    ),
                )
            )
        ).alias("term"),
    )
    grams = grams.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n"))
    return LanguageModel(langs, _top_terms(words, langs, model_words), _top_terms(grams, langs, model_grams))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = predict(F.col(text))
    return docs.withColumns({"lang_pred": found["lang_pred"], "score": found["score"]})
