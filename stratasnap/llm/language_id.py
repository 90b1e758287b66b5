"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes, the last one padded. Each
byte gets a short vector; filters of two, three and four bytes slide over
them; the largest response of each filter feeds a softmax over the languages.
The network is trained here with numpy on windows of labelled texts. A whole
text gets the softmax of its windows' mean output, weighted by their bytes.

Texts that are null, empty or without any letter get ``UNDETERMINED`` and
score 0, as do all texts when no language could be learned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratasnap.llm import texts

UNDETERMINED = "und"
#: More than there are human languages; of a dirty column with more values, the commonest are learned.
MAX_LANGUAGES = 10_000
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
DEPTH = 8
REACH = max(WIDTHS)


@dataclass
class ByteNetwork:
    languages: list[str]
    vectors: np.ndarray  # (256, DEPTH); byte 0 pads and stays zero
    filters: np.ndarray  # (DEPTH * REACH, filters of all widths)
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Vectors of every ``REACH`` neighbouring bytes: (windows, places, DEPTH * REACH)."""
        near = np.lib.stride_tricks.sliding_window_view(self.vectors[windows], REACH, axis=1)
        return near.reshape(len(windows), WINDOW - REACH + 1, DEPTH * REACH)

    def logits(self, windows: np.ndarray, step: int = 256) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), step):
            response = (self.patches(windows[i:i + step]) @ self.filters).max(axis=1)
            out[i:i + step] = np.maximum(response + self.filter_bias, 0) @ self.output
        return out + self.output_bias


def to_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into zero-padded windows; also return each text's first window."""
    size = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(-(-size // WINDOW))])
    flat = np.zeros(first[-1] * WINDOW, np.uint8)
    for begin, end, at in zip(offsets[:-1], offsets[1:], first[:-1] * WINDOW, strict=True):
        flat[at:at + end - begin] = data[begin:end]
    return flat.reshape(-1, WINDOW), first


def train_network(samples: list[str], labels: list[str], epochs: int = 4, batch: int = 64,
                  rate: float = 0.004, seed: int = 1) -> ByteNetwork:
    """Fit by Adam on one window for each sample, some of them cut short."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows = np.zeros((len(samples), WINDOW), np.uint8)
    for i, sample in enumerate(samples):
        data = np.frombuffer(sample.encode()[:WINDOW], np.uint8)
        data = data[:max(12, random.integers(len(data)))] if len(data) and i % 3 == 0 else data
        windows[i, :len(data)] = data
    truth = np.array([languages.index(x) for x in labels])
    total = FILTERS * len(WIDTHS)
    mask = np.repeat(np.arange(REACH)[None, :, None] < np.repeat(WIDTHS, FILTERS), DEPTH, axis=0)
    mask = mask.reshape(DEPTH * REACH, total).astype(np.float32)

    def start(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    net = ByteNetwork(languages, start(256, DEPTH, scale=0.5),
                      start(DEPTH * REACH, total, scale=0.2) * mask, np.zeros(total, np.float32),
                      start(total, len(languages), scale=0.2),
                      np.zeros(len(languages), np.float32))
    net.vectors[0] = 0
    params = [net.vectors, net.filters, net.filter_bias, net.output, net.output_bias]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    t = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for i in range(0, len(order), batch):
            gradients = _gradients(net, windows[order[i:i + batch]], truth[order[i:i + batch]])
            gradients[0][0] = 0
            gradients[1] *= mask
            t += 1
            for p, g, m, v in zip(params, gradients, mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return net


def _gradients(net: ByteNetwork, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy, for vectors, filters, their bias, output and its bias."""
    rows, total = len(windows), net.filters.shape[1]
    patches = net.patches(windows)
    responses = patches @ net.filters
    place = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, place[:, None], 1)[:, 0] + net.filter_bias
    active = np.maximum(pooled, 0)
    logits = active @ net.output + net.output_bias
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    chance[np.arange(rows), truth] -= 1
    chance /= rows
    back = (chance @ net.output.T) * (pooled > 0)
    best = patches[np.arange(rows)[:, None], place]
    vectors = np.zeros_like(net.vectors)
    moved = (back[:, :, None] * net.filters.T).reshape(rows, total, DEPTH, REACH)
    for k in range(REACH):
        np.add.at(vectors, windows[np.arange(rows)[:, None], place + k], moved[..., k])
    return [vectors, np.einsum("bf,bfd->df", back, best), back.sum(axis=0),
            active.T @ chance, chance.sum(axis=0)]


def train(docs: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id",
          per_language: int = 2000, max_texts: int = 400_000) -> ByteNetwork | None:
    """Fit on about ``per_language`` texts, picked by key, of each language.

    With very many languages each gives fewer texts, ``max_texts`` together.
    Three places of each text are sampled, so no whole text reaches the
    driver. Returns None if no text has both a language and a letter.
    """
    labelled = docs.filter(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sizes = (labelled.groupBy(language).count().orderBy(F.desc("count"), language)
             .limit(MAX_LANGUAGES).collect())
    if not sizes:
        return None
    wanted = min(per_language, max_texts / len(sizes))
    shares = docs.sparkSession.createDataFrame(
        [(name, min(1.0, wanted / n)) for name, n in sizes], "__language string, __share double")
    draw = F.pmod(F.xxhash64(F.col(key), F.length(text)), F.lit(1 << 20)) / (1 << 20)
    places = [F.substring(F.col(text), (F.pmod(F.xxhash64(F.col(key), F.lit(k)), F.greatest(
        F.length(text) - 200, F.lit(1))) + 1).cast("int"), F.lit(WINDOW)) for k in range(3)]
    rows = (labelled.join(F.broadcast(shares), F.col(language) == F.col("__language"))
            .filter(draw < F.col("__share"))
            .select(F.col(language).alias("language"), F.explode(F.array(*places)).alias("text"))
            .orderBy(F.xxhash64("text"), "language").toArrow())
    return train_network(rows.column("text").to_pylist(), rows.column("language").to_pylist())


def predict(docs: DataFrame, network: ByteNetwork | None, text: str = "text",
            name: str = "lang_pred", score: str = "score", keep: list[str] | None = None
            ) -> DataFrame:
    """Append the predicted language of each whole text and its probability."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    marked = docs.withColumn("__letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    keep = list(docs.columns if keep is None else keep) + ["__letters"]

    def make() -> Callable:
        net = shared.value

        def compute(column: pa.Array) -> list:
            if net is None:
                return [pa.nulls(len(column), pa.string()), np.zeros(len(column))]
            data, offsets = texts.utf8_bytes(column)
            windows, first = to_windows(data, offsets)
            weight = np.full(len(windows), float(WINDOW))
            size = np.diff(offsets)
            some = size > 0
            weight[first[1:][some] - 1] = (size[some] - 1) % WINDOW + 1
            total = np.zeros((len(column), len(net.languages)))
            np.add.at(total, np.repeat(np.arange(len(column)), np.diff(first)),
                      net.logits(windows) * weight[:, None])
            mean = total / np.maximum(size, 1)[:, None]
            chance = np.exp(mean - mean.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            return [pa.array([net.languages[i] for i in chance.argmax(axis=1)], pa.string()),
                    chance.max(axis=1)]
        return compute

    found = texts.map_texts(marked, text, f"{name} string, {score} double", make, keep)
    known = F.col("__letters") & F.col(name).isNotNull()
    return found.withColumns({
        name: F.when(known, F.col(name)).otherwise(UNDETERMINED),
        score: F.when(known, F.col(score)).otherwise(0.0)}).drop("__letters")


def remove_undetermined(docs: DataFrame, network: ByteNetwork | None, text: str = "text",
                        least_score: float = 0.4) -> DataFrame:
    """The documents whose language is found with ``least_score``, with their own columns only.

    Without a network, all documents with a letter are kept.
    """
    if network is None:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    return texts.select_rows(docs, text, lambda rows, body: predict(rows, network, body).filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)))
