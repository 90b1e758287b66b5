"""Score texts with a word trigram model learned from the whole corpus.

A text is a sequence of words and one end mark. A word's probability after the
two words before it mixes three shares: how often training texts continue
these two words with it, how often they continue the last one with it, and how
common it is at all. The more often a context was seen, the more its own share
counts (Dirichlet priors). Words never seen in training share the weight that
words seen once suggest for them.

N-gram counts grow with the corpus, so they are never gathered in one place.
Each block of texts sends every distinct n-gram once, as a number of 48 bits,
to the shard that holds its range of numbers. The shard adds up the counts of
all blocks and answers each block with the totals of what it sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratasnap.llm import texts
from stratasnap.llm.number_sets import pack_counts, pack_sorted, unpack_counts, unpack_sorted
from stratasnap.llm.words import BETWEEN_SPACES, mix, split_words

END = np.uint64(0x656E64206F662074)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
GRAM_BITS = 48
#: Weight of the shorter context's share, in tokens seen after one word and after two.
PRIOR_ONE, PRIOR_TWO = 3000.0, 10.0
BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 60_000


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the n-grams that end at each token, and where each text's tokens start.

    First come all single tokens (odd numbers), then all pairs, then all
    triples (even numbers). A text starts as after an end mark; its first
    token has no triple, and its pair stands in for it.
    """
    words = split_words(data, offsets, BETWEEN_SPACES, fold_case=True)
    n = len(words.counts)
    bounds = words.first + np.arange(n + 1)
    tokens = np.full(bounds[-1], END)
    tokens[np.arange(len(words.hash)) + words.doc] = words.hash
    pairs = mix(np.roll(tokens, 1) * FACTOR + tokens)
    triples = mix(np.roll(pairs, 1) * FACTOR + tokens)
    triples[bounds[:-1]] = pairs[bounds[:-1]]
    grams = np.concatenate([tokens, pairs, triples]) >> np.uint64(64 - GRAM_BITS)
    grams[:len(tokens)] |= np.uint64(1)
    grams[len(tokens):] &= ~np.uint64(1)
    return grams, bounds


def _numbered_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for large in texts.text_blocks(batch, "text", BLOCK_BYTES):
            for i in range(0, len(large), BLOCK_ROWS):
                yield number, large.slice(i, BLOCK_ROWS)
                number += 1


def score(docs: DataFrame, is_training: Column, key: str = "doc_id", text: str = "text"
          ) -> DataFrame:
    """Token counts and log10 probabilities of all texts.

    The model learns from the texts that ``is_training`` marks. ``score`` is
    the model's; ``base_score`` that of single words with one added to each
    count. ``n_known`` tokens occur in training texts. Null and empty texts
    consist of the end mark. ``docs`` is read twice and has to give its rows
    in the same order, as stored tables do; otherwise the job fails.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                         F.coalesce(is_training, F.lit(False)).alias("training"))
    key_type = source.schema["key"].dataType.simpleString()
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _numbered_blocks(batches):
            yield _distinct_grams(block, number, shards)

    def add_up(group: pa.Table) -> pa.Table:
        return _totals(group, shards)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _numbered_blocks(batches):
            data, offsets = texts.utf8_bytes(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays([0, len(block)], block.column("key")),
                 pa.array([offsets.tobytes()]),
                 pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)])],
                names=["block", "keys", "offsets", "data"])

    answers = source.mapInArrow(
        send, "shard int, block bigint, high binary, low binary, counts binary"
    ).groupBy("shard").applyInArrow(
        add_up, "shard int, block bigint, n bigint, check bigint, totals binary, tokens bigint, "
                "vocabulary bigint, once bigint")
    bodies = source.mapInArrow(
        keep, f"block bigint, keys array<{key_type}>, offsets binary, data binary")
    return bodies.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score_block, f"key {key_type}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                      "base_score double, score double").withColumnRenamed("key", key)


def _lowest(shard: int, shards: int) -> int:
    """The high part of the lowest number in a shard."""
    return -(-(shard << GRAM_BITS) // shards) >> 32


def _distinct_grams(block: pa.RecordBatch, number: int, shards: int) -> pa.RecordBatch:
    """One row for each shard: this block's n-grams there and their counts in training texts."""
    grams, bounds = text_grams(*texts.utf8_bytes(block.column("text")))
    training = np.repeat(block.column("training").to_numpy(zero_copy_only=False), np.diff(bounds))
    triple = np.ones(len(training), bool)
    triple[bounds[:-1]] = False  # stand-ins aren't counted again
    counted = np.concatenate([training, training, training & triple])
    uses = np.sort(grams << np.uint64(1) | counted)
    grams = uses >> np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    grams, counts = grams[first], np.add.reduceat((uses & np.uint64(1)).astype(np.int64), first)
    limits = [-(-(s << GRAM_BITS) // shards) for s in range(shards + 1)]
    cut = np.searchsorted(grams, np.array(limits, np.uint64))
    high, low = zip(*[pack_sorted(grams[cut[s]:cut[s + 1]], _lowest(s, shards))
                      for s in range(shards)], strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(shards, dtype=np.int32)), pa.array(np.full(shards, number)),
         pa.array(high, pa.binary()), pa.array(low, pa.binary()),
         pa.array([pack_counts(counts[cut[s]:cut[s + 1]]) for s in range(shards)], pa.binary())],
        names=["shard", "block", "high", "low", "counts"])


def _totals(group: pa.Table, shards: int) -> pa.Table:
    """For each block, the totals of the n-grams it sent to this shard."""
    base = _lowest(group.column("shard")[0].as_py(), shards)
    sent = [unpack_sorted(high.as_py(), low.as_py(), base)
            for high, low in zip(group.column("high"), group.column("low"), strict=True)]
    counts = [unpack_counts(c.as_py(), len(x))
              for c, x in zip(group.column("counts"), sent, strict=True)]
    grams, place = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts), len(grams)).astype(np.int64)
    of_words = total[(grams & np.uint64(1)) == 1]
    ends = np.cumsum([len(x) for x in sent])
    n = len(sent)
    return pa.table({
        "shard": group.column("shard"), "block": group.column("block"),
        "n": pa.array([len(x) for x in sent], pa.int64()),
        "check": pa.array([int(np.bitwise_xor.reduce(x)) for x in sent], pa.int64()),
        "totals": pa.array([pack_counts(total[place[e - len(x):e]])
                            for e, x in zip(ends, sent, strict=True)], pa.binary()),
        "tokens": np.full(n, of_words.sum()), "vocabulary": np.full(n, np.count_nonzero(of_words)),
        "once": np.full(n, np.count_nonzero(of_words == 1))})


def _score_block(body: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of the texts of one block from the totals of all shards."""
    if len(body) != 1 or not len(answers):
        raise ValueError("the texts came in another order when read again; store them first")
    offsets = np.frombuffer(body.column("offsets")[0].as_py(), np.int64)
    data = np.frombuffer(pa.decompress(body.column("data")[0].as_py(), int(offsets[-1]), "zstd"),
                         np.uint8)
    grams, bounds = text_grams(data, offsets)
    distinct, place = np.unique(grams, return_inverse=True)
    answers = answers.sort_by("shard")
    check = np.bitwise_xor.reduce(answers.column("check").to_numpy())
    sizes = answers.column("n").to_pylist()
    if sum(sizes) != len(distinct) or check != int(np.bitwise_xor.reduce(distinct)):
        raise ValueError("the texts came in another order when read again; store them first")
    total = np.concatenate([unpack_counts(x.as_py(), n) for x, n in zip(
        answers.column("totals"), sizes, strict=True)])
    tokens, vocabulary, once = (int(answers.column(c).to_numpy().sum())
                                for c in ("tokens", "vocabulary", "once"))
    one, two, three = total[place].reshape(3, -1)
    chance = word_chances(one, two, three, bounds[:-1], tokens, once)
    base = np.log10(one + 1) - np.log10(tokens + vocabulary + 1)
    starts, n = bounds[:-1], len(bounds) - 1
    return pa.table({
        "key": body.column("keys").combine_chunks().flatten(), "n_tokens": np.diff(bounds),
        "n_known": np.add.reduceat((one > 0).astype(np.int64), starts),
        "train_tokens": np.full(n, tokens), "base_score": np.add.reduceat(base, starts),
        "score": np.add.reduceat(np.log10(chance), starts)})


def word_chances(one: np.ndarray, two: np.ndarray, three: np.ndarray, starts: np.ndarray,
                 tokens: int, once: int) -> np.ndarray:
    """Probability of each token, given the counts of the n-grams that end there.

    All unseen words together are one possible token. The last token before
    each of ``starts`` is an end mark.
    """
    unseen = (once + 1) / (tokens + 2)
    alone = np.where(one > 0, (1 - unseen) * one / max(tokens, 1), unseen)
    after_one = (two + PRIOR_ONE * alone) / (np.roll(one, 1) + PRIOR_ONE)
    after_two = (three + PRIOR_TWO * after_one) / (np.roll(two, 1) + PRIOR_TWO)
    after_two[starts] = after_one[starts]
    return after_two
