"""A small convolutional network over the bytes of a text that estimates its quality.

The text's UTF-8 bytes are cut into overlapping chunks that cover it to its end. Learned
filters look at every chunk; each filter keeps its highest answer over the whole text, and a
logistic unit combines these into one probability. For bytes, a filter is a table with a
weight for every position in the chunk and every byte value, so that applying it is a
lookup and a sum.

A null text counts as empty; an empty text is one chunk of zeros and gets a score, too.
Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import stored
from shoplake.llm.samples import labelled_sample

CHUNK, STEP, FILTERS = 12, 4, 16
_BLOCK = 1 << 15


def chunks(text: str | None) -> np.ndarray:
    """The overlapping chunks of a text, padded with zeros at the end: one row for every ``STEP`` bytes."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    count = max(-(-(len(data) - CHUNK) // STEP), 0) + 1
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteNet:
    """Filters, their offsets, and the weights and offset of the logistic unit."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.1, (CHUNK, 256, FILTERS)).astype(np.float32)
        self.offsets = np.zeros(FILTERS, np.float32)
        self.weights = draw.normal(0, 0.1, FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def pool(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest answer over all chunks, and the chunk that gave it."""
        best, at = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for start in range(0, len(found), _BLOCK):  # bounds the memory for very long texts
            block = found[start : start + _BLOCK]
            answers = self.filters[0][block[:, 0]]
            for i in range(1, CHUNK):
                answers += self.filters[i][block[:, i]]
            where = answers.argmax(axis=0)
            top = answers[where, np.arange(FILTERS)]
            at = np.where(top > best, start + where, at)
            best = np.maximum(top, best)
        return best + self.offsets, at

    def score(self, text: str | None) -> float:
        pooled, _ = self.pool(chunks(text))
        return float(1 / (1 + np.exp(-(np.tanh(pooled) @ self.weights + self.offset[0]))))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int, batch: int = 32, rate: float = 0.01) -> ByteNet:
        """Gradient descent (Adam) on the log loss; only the chunks that won the pooling change the filters."""
        cut = [chunks(t) for t in texts]
        values = [self.filters, self.offsets, self.weights, self.offset]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        draw, step, every = np.random.default_rng(11), 0, np.arange(FILTERS)
        for _ in range(epochs):
            order = draw.permutation(len(cut))
            for start in range(0, len(order), batch):
                slopes = [np.zeros_like(v) for v in values]
                chosen = order[start : start + batch]
                for i in chosen:
                    pooled, at = self.pool(cut[i])
                    answer = np.tanh(pooled)
                    error = 1 / (1 + np.exp(-(answer @ self.weights + self.offset[0]))) - labels[i]
                    back = error * self.weights * (1 - answer**2)
                    winners = cut[i][at]  # one row of bytes for each filter
                    slopes[0][np.arange(CHUNK)[:, None], winners.T, every] += back
                    slopes[1] += back
                    slopes[2] += error * answer
                    slopes[3] += error
                step += 1
                for value, slope, mean, square in zip(values, slopes, means, squares):
                    slope /= len(chosen)
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self


def fit_quality_net(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
    docs_per_label: int = 1500,
    longest: int = 20_000,
    epochs: int = 12,
) -> ByteNet:
    """Learn from about ``docs_per_label`` documents of quality 0 and of 1 in ``labels``, but not from very long ones.

    The labels are sampled first, so that only a few ids are looked up among the documents.
    Both bounds, ``docs_per_label`` and ``longest`` characters, hold for learning only, which
    happens in one process; scoring reads whole texts.
    """
    chosen = labelled_sample(labels.where(F.col(quality).isin(0, 1)), quality, doc_id, docs_per_label)
    chosen = stored(chosen.select(F.col(doc_id).alias("doc_id"), F.col(quality).alias("quality")), "quality-labels")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = texts.where(F.char_length("text") <= longest).join(chosen, "doc_id")
    rows = sample.toPandas().sort_values(["doc_id", "text"])
    if rows.empty:
        net = ByteNet()
        net.weights[:] = 0
        return net
    return ByteNet().fit(rows["text"].tolist(), rows["quality"].to_numpy(np.float32), epochs)


def score_quality(docs: DataFrame, net: ByteNet, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``: the probability that the text is of good quality."""

    @F.pandas_udf("double")
    def estimate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([net.score(t) for t in texts], dtype=float)

    return docs.withColumn(score, estimate(F.col(text)))
