"""Toxicity by multiple-instance learning: documents are labelled, sentences are judged.

Each sentence gets a probability from the words in it. A document is toxic
unless all its sentences are clean (noisy-or), so training on document labels
alone finds the sentences and words that explain them. The same sentence
scores then point at the offending places.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratasnap.llm import texts
from stratasnap.llm.words import LETTERS_DIGITS, byte_table, split_words

BITS = 18
SENTENCES = 1 - byte_table(b".!?\n")


def sentence_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and sentence of each word; the text of each sentence; its first and last byte."""
    data, offsets = texts.utf8_bytes(column)
    sentences = split_words(data, offsets, SENTENCES)
    words = split_words(data, offsets, LETTERS_DIGITS, fold_case=True)
    within = np.searchsorted(sentences.start, words.start, "right") - 1
    doc = sentences.doc
    spans = np.stack([sentences.start, sentences.end]) - offsets[doc] if len(doc) \
        else np.zeros((2, 0), np.int64)
    return (words.hash >> np.uint64(64 - BITS)).astype(np.int32), within, doc, spans


def softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def telling_words(bucket: np.ndarray, doc: np.ndarray, labels: np.ndarray,
                  least: float = 4.0) -> np.ndarray:
    """Buckets that more toxic than clean documents hold, by ``least`` standard errors."""
    toxic, clean = np.zeros((2, 1 << BITS), np.int64)
    first = np.searchsorted(doc, np.arange(len(labels) + 1))
    for a, b, label in zip(first[:-1], first[1:], labels, strict=True):
        (toxic if label == 1 else clean)[np.unique(bucket[a:b])] += 1
    n_toxic, n_clean = max(1, int(labels.sum())), max(1, int((labels == 0).sum()))
    common = (toxic + clean) / (n_toxic + n_clean)
    error = np.sqrt(common * (1 - common) * (1 / n_toxic + 1 / n_clean)) + 1e-12
    return np.flatnonzero((toxic / n_toxic - clean / n_clean) / error >= least)


def fit(bucket: np.ndarray, sentence: np.ndarray, doc: np.ndarray, labels: np.ndarray,
        steps: int = 400, rate: float = 0.5, shrink: float = 1e-6) -> np.ndarray:
    """Word weights (the last one is the bias) that maximise the noisy-or likelihood.

    Only telling words get a weight. A constant leak in the noisy-or explains
    documents that are called toxic without any toxic sentence, so that such
    labels don't make every sentence of a long text suspicious.
    """
    weights = np.zeros((1 << BITS) + 1)
    telling = telling_words(bucket, doc[sentence], labels)
    kept = np.isin(bucket, telling)
    word, sentence = np.searchsorted(telling, bucket[kept]), sentence[kept]
    w = np.zeros(len(telling) + 2)
    w[-2:] = -8.0, -3.0  # bias and leak
    seen = np.zeros_like(w)
    for _ in range(steps):
        z = np.bincount(sentence, w[word], len(doc)) + w[-2]
        clean = np.bincount(doc, softplus(z), len(labels)) + softplus(w[-1])
        excess = 1 - labels / np.maximum(-np.expm1(-clean), 1e-9)
        slope = excess[doc] / (1 + np.exp(-z))
        gradient = np.concatenate([np.bincount(word, slope[sentence], len(telling)),
                                   [slope.sum(), excess.sum() / (1 + np.exp(-w[-1]))]])
        gradient[:-2] += shrink * len(labels) * w[:-2]
        seen += gradient ** 2
        w -= rate / np.sqrt(seen + 1e-8) * gradient
    weights[telling], weights[-1] = w[:-2], w[-2]
    return weights.astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic",
          text: str = "text", max_rows: int = 12_000) -> np.ndarray:
    """Fit on at most ``max_rows`` labelled documents; without any, nothing is toxic."""
    sample = texts.labelled_sample(docs, labels, key, label, max_rows)
    rows = texts.gather(texts.map_texts(
        sample.select("__key", "__label", F.col(text).alias("text")), "text",
        "words binary, sentences binary", _bags, ["__key", "__label"]), "__key")
    bags = [np.frombuffer(x, np.int32) for x in rows["words"]]
    within = [np.frombuffer(x, np.int32) for x in rows["sentences"]]
    counts = [int(s[-1]) + 1 if len(s) else 0 for s in within]
    starts = np.cumsum([0, *counts])
    if not starts[-1]:
        weights = np.zeros((1 << BITS) + 1, np.float32)
        weights[-1] = -30
        return weights
    sentences = np.concatenate([s + np.int32(a) for s, a in zip(within, starts[:-1], strict=True)])
    return fit(np.concatenate(bags), sentences,
               np.repeat(np.arange(len(counts), dtype=np.int32), counts),
               np.array(rows["__label"], np.int64))


def _bags() -> Callable:
    def compute(column: pa.Array) -> list:
        bucket, sentence, doc, _ = sentence_words(column)
        used, local = np.unique(sentence, return_inverse=True)
        owner = doc[used]
        cut = np.searchsorted(owner[local] if len(local) else local,
                              np.arange(len(column) + 1))
        first = np.searchsorted(owner, np.arange(len(column)))
        spans = list(zip(cut[:-1], cut[1:], first, strict=True))
        return [pa.array([bucket[a:b].tobytes() for a, b, _ in spans], pa.binary()),
                pa.array([(local[a:b] - f).astype(np.int32).tobytes() for a, b, f in spans],
                         pa.binary())]
    return compute


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score",
          spans: str | None = None, span_score: float = 0.5, keep: list[str] | None = None
          ) -> DataFrame:
    """Append the probability that a text is toxic; texts without words get 0.

    With ``spans``, also append a column of that name: the first and last
    byte and score of each sentence that scores at least ``span_score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                               ("score", pa.float64())]))
    fields = f"{name} double" + (f", {spans} array<struct<start: bigint, end: bigint, "
                                 "score: double>>" if spans else "")

    def make() -> Callable:
        w = shared.value

        def compute(column: pa.Array) -> list:
            bucket, sentence, doc, places = sentence_words(column)
            z = np.bincount(sentence, w[bucket], len(doc)) + w[-1]
            with_word = np.bincount(sentence, minlength=len(doc)) > 0
            clean = np.bincount(doc, np.where(with_word, softplus(z), 0), len(column))
            out = [-np.expm1(-clean)]
            if spans:
                found: list[list[dict]] = [[] for _ in range(len(column))]
                chance = 1 / (1 + np.exp(-z))
                for i in np.flatnonzero(with_word & (chance >= span_score)):
                    found[doc[i]].append({"start": int(places[0, i]), "end": int(places[1, i]),
                                          "score": float(chance[i])})
                out.append(pa.array(found, kind))
            return out
        return compute

    return texts.map_texts(docs, text, fields, make, keep)


def remove_toxic(docs: DataFrame, weights: np.ndarray, text: str = "text", limit: float = 0.7
                 ) -> DataFrame:
    """The documents that score below ``limit``, with their own columns only."""
    return texts.select_rows(docs, text, lambda rows, body: score(rows, weights, body).filter(
        F.col("score") < limit))
