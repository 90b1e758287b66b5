"""Text quality classifier: logistic regression on hashed word n-grams, trained by FTRL.

Runs of letters and runs of punctuation are words; single words and pairs
are hashed into ``2 ** bits`` weights. A word that repeats one of the two
before it counts as the word "repeated", since no vocabulary holds all words
that spam may repeat. Training follows the regularised leader: each weight is
solved in closed form from its accumulated gradients, with an L1 term that
keeps rare n-grams at zero. Scoring a text is one sparse dot product,
whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratasnap.llm import texts
from stratasnap.llm.words import LETTERS_OR_MARKS, ngrams, split_words, sums_by_text

BITS = 20
#: Stands for any word that equals one of the two words before it.
REPEATED = np.uint64(0x5265706561746564)


def hashed_ngrams(column: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and word pair, text by text, and where each text's buckets begin."""
    words = split_words(*texts.utf8_bytes(column), LETTERS_OR_MARKS, fold_case=True)
    again = np.zeros(len(words.hash), bool)
    for back in (1, 2):
        again[back:] |= words.hash[back:] == words.hash[:-back]
    words.hash[again] = REPEATED
    pairs, at = ngrams(words, 2)
    shift = np.uint64(64 - bits)
    buckets = np.concatenate([words.hash >> shift, pairs >> shift]).astype(np.int32)
    order = np.argsort(np.concatenate([np.arange(len(words.hash)), at]), kind="stable")
    first = words.first + np.searchsorted(at, words.first)
    return buckets[order], first


def ftrl_train(rows: list[np.ndarray], labels: np.ndarray, bits: int = BITS, alpha: float = 0.5,
               beta: float = 1.0, l1: float = 0.5, l2: float = 0.1, epochs: int = 3
               ) -> np.ndarray:
    """Weights from one array of n-gram buckets for each text; the last one is the bias."""
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * l1 - z[i]
        return np.where(np.abs(z[i]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[i])) / alpha + l2))

    prepared = []
    for buckets in rows:
        index, count = np.unique(buckets, return_counts=True)
        scale = 1 / np.sqrt(max(1, len(buckets)))
        prepared.append((np.append(index, size - 1), np.append(count * scale, 1.0)))
    for _ in range(epochs):
        for (index, value), y in zip(prepared, labels, strict=True):
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - y) * value
            z[index] += gradient - (np.sqrt(n[index] + gradient ** 2)
                                    - np.sqrt(n[index])) / alpha * w
            n[index] += gradient ** 2
    return weights(np.arange(size)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          text: str = "text", max_rows: int = 12_000) -> np.ndarray:
    """Fit on at most ``max_rows`` labelled documents; without any, all scores are 0.5."""
    sample = texts.labelled_sample(docs, labels, key, label, max_rows)
    rows = texts.gather(texts.map_texts(
        sample.select("__key", "__label", F.col(text).alias("text")), "text", "grams binary",
        _grams, ["__key", "__label"]), "__key")
    grams = [np.frombuffer(g, np.int32) for g in rows["grams"]]
    marks = np.array(rows["__label"], np.int64)
    order = np.random.default_rng(1).permutation(len(grams))
    return ftrl_train([grams[i] for i in order], marks[order])


def _grams() -> Callable:
    def compute(column: pa.Array) -> list:
        buckets, first = hashed_ngrams(column)
        return [pa.array([buckets[a:b].tobytes() for a, b in zip(first[:-1], first[1:],
                                                                 strict=True)], pa.binary())]
    return compute


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score",
          keep: list[str] | None = None) -> DataFrame:
    """Append the probability of label 1; null and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make() -> Callable:
        w = shared.value

        def compute(column: pa.Array) -> list:
            buckets, first = hashed_ngrams(column)
            total = sums_by_text(w[buckets], first) / np.sqrt(np.maximum(1, np.diff(first)))
            return [1 / (1 + np.exp(-np.clip(total + w[-1], -30, 30)))]
        return compute

    return texts.map_texts(docs, text, f"{name} double", make, keep)
