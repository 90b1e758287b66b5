"""Tell how the sources of each language differ in their words.

Terms are runs of letters. Each language keeps those that enough of its
documents hold. Within a language, every source gives each kept term a share
of a billion, and the difference of two such distributions is the sum of
squared differences of shares, relative to the second one's.

The terms that set a source apart from its language are found by a dominance
skyband. A term that is more frequent in the source, rarer in the language and
earlier in order than another ranks before it. So parts of the vocabulary drop
each term that as many others dominate as are wanted, what they retain is
merged part by part, and only the rest is ranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratasnap.llm import texts
from stratasnap.llm.words import byte_table, mix, split_words

LETTERS = byte_table([*range(65, 91), *range(97, 123), *range(128, 256)])
MIN_DOCS = 3
WANTED = 200
#: Terms of a source that one task compares, shares that one task holds, and parts merged at once.
TERMS_AT_ONCE = 100_000
SHARES_AT_ONCE = 2_000_000
MERGED_AT_ONCE = 16
#: Larger blocks of text send fewer counts on, but take more memory.
BLOCK_BYTES = 8 << 20
_BLOCK = 512


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its count and the number of documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts.text_blocks(batch, "text", BLOCK_BYTES):
                data, offsets = texts.utf8_bytes(block.column("text"))
                words = split_words(data, offsets, LETTERS, fold_case=True)
                lang, source = (block.column(c).dictionary_encode() for c in ("lang", "source"))
                owner = (lang.indices.to_numpy().astype(np.uint64) << np.uint64(32)
                         | source.indices.to_numpy().astype(np.uint64))
                key = mix(words.hash + mix(owner + np.uint64(1))[words.doc])
                order = np.argsort(key, kind="stable")  # a term's documents stay in order
                key, doc = key[order], words.doc[order]
                new = np.append(True, key[1:] != key[:-1])[:len(key)]
                first = np.flatnonzero(new)
                if not len(first):
                    continue
                new_doc = new.copy()
                new_doc[1:] |= doc[1:] != doc[:-1]
                terms = pa.array([data[a:b].tobytes().lower() for a, b in zip(
                    words.start[order[first]], words.end[order[first]], strict=True)], pa.binary())
                own = pa.array(doc[first])
                yield pa.RecordBatch.from_arrays(
                    [block.column("lang").take(own), block.column("source").take(own),
                     terms.cast(pa.string()), pa.array(np.diff(np.append(first, len(key)))),
                     pa.array(np.add.reduceat(new_doc.astype(np.int64), first))],
                    names=["lang", "source", "term", "n", "n_docs"])

    partly = docs.mapInArrow(count, "lang string, source string, term string, n bigint, "
                                    "n_docs bigint")
    return partly.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"),
                                                        F.sum("n_docs").alias("n_docs"))


def share(count: Column, whole: Column) -> Column:
    """1 + floor(10**9 * (count + 1) / whole), three digits at a time so that nothing overflows."""
    left, found = count + 1, F.lit(0).cast("bigint")
    for _ in range(3):
        found = found * 1000 + F.call_function("div", left * 1000, whole)
        left = left * 1000 % whole
    return found + 1


def _shares(count: np.ndarray, whole: np.ndarray) -> np.ndarray:
    left, found = count + 1, 0
    for _ in range(3):
        found = found * 1000 + left * 1000 // whole
        left = left * 1000 % whole
    return found + 1


def retained(count: np.ndarray, lang_count: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the terms that fewer than ``wanted`` earlier ones dominate.

    A term dominates later ones whose ``count`` is no higher and whose
    ``lang_count`` is no lower.
    """
    order = np.lexsort((np.arange(len(count)), lang_count, count))
    same = (np.diff(count[order], prepend=-1) == 0) & (np.diff(lang_count[order], prepend=-1) == 0)
    run = np.arange(len(count)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(count))))
    left = np.sort(order[run < wanted])
    kept = np.zeros(0, np.int64)
    for i in range(0, len(left), _BLOCK):
        block = left[i:i + _BLOCK]
        rivals = np.concatenate([kept, block])
        above = ((count[rivals][:, None] >= count[block]) &
                 (lang_count[rivals][:, None] <= lang_count[block]) &
                 (rivals[:, None] < block))
        kept = np.concatenate([kept, block[np.count_nonzero(above, axis=0) < wanted]])
    return kept


def skyband(terms: DataFrame, wanted: int) -> DataFrame:
    """Those ``terms`` of each source that can be among its ``wanted`` most distinctive ones."""
    largest = terms.groupBy("lang", "source").count().agg(F.max("count")).first()[0] or 0
    parts = max(1, math.ceil(largest / TERMS_AT_ONCE))

    def retain(group: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(group.column("term").cast(pa.binary())))
        return group.take(retained(group.column("n").to_numpy(), group.column("lang_n").to_numpy(),
                                   wanted))

    left = terms.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)))
    while True:
        left = left.groupBy("lang", "source", "part").applyInArrow(retain, left.schema)
        if parts == 1:
            return left.drop("part")
        parts = math.ceil(parts / MERGED_AT_ONCE)
        left = left.withColumn("part", F.pmod("part", F.lit(parts)))


def pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value``: how far each source's shares lie from those of each ``item``, another source.

    Terms are dealt out in parts; each part adds its terms for all pairs.
    """
    size = groups.groupBy("lang").agg(F.count("*").alias("s"), F.max("v").alias("v")).agg(
        F.max(F.col("s") * F.col("v"))).first()[0] or 0
    parts = max(1, math.ceil(size / SHARES_AT_ONCE))

    def add(terms: pa.Table, groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        sources = groups.column("source").combine_chunks()
        whole = (groups.column("n").to_numpy() + groups.column("v").to_numpy())[:, None]
        names = terms.column("term").combine_chunks().dictionary_encode()
        count = np.zeros((len(sources), len(names.dictionary)), np.int64)
        count[pc.index_in(terms.column("source").combine_chunks(), sources).to_numpy(),
              names.indices.to_numpy()] = terms.column("n").to_numpy()
        shares = _shares(count, np.maximum(whole, 1))
        own, other, value = [], [], []
        for i, q in enumerate(shares):
            others = np.delete(np.arange(len(sources)), i)
            own.append(others)
            other.append(np.full(len(others), i))
            value.append((np.square(shares - q) // q).sum(axis=1)[others])
        take = [pa.array(np.concatenate(x)) for x in (own, other, value)]
        return pa.table({"lang": groups.column("lang").combine_chunks().take(take[0]),
                         "source": sources.take(take[0]), "item": sources.take(take[1]),
                         "value": take[2]})

    dealt = terms.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)))
    everywhere = groups.withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
    return (dealt.groupBy("lang", "part").cogroup(everywhere.groupBy("lang", "part"))
            .applyInArrow(add, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def compare_sources(docs: DataFrame, min_docs: int = MIN_DOCS, wanted: int = WANTED) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of what sets sources apart.

    Part ``pair`` compares each source with every other one of its language,
    part ``term`` lists the ``wanted`` terms that a source favours most
    against its language. Null texts, languages and sources count as empty
    text, and each row as a document of its own, repeated or not. Equal
    values rank by item. A source without kept terms has pairs, but no terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                         for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    terms = texts.materialise(
        term_counts(docs).withColumns({"lang_n": F.sum("n").over(of_term),
                                       "held": F.sum("n_docs").over(of_term),
                                       "new": F.col("source") == F.min("source").over(of_term)})
        .filter(F.col("held") >= min_docs).select("lang", "source", "term", "n", "lang_n", "new"))
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_size"),
                                      F.count_if("new").alias("v"))
    groups = texts.materialise(
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
        .join(langs, "lang", "left").select("lang", "source", *[
            F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "lang_size", "v")]))

    known = terms.join(groups.withColumnRenamed("n", "size"), ["lang", "source"])
    p = share(F.col("n"), F.col("size") + F.col("v"))
    q = share(F.col("lang_n"), F.col("lang_size") + F.col("v"))
    favoured = known.withColumns({"p": p, "q": q}).filter("p > q").select(
        "lang", "source", "term", "n", "lang_n", "p", "q")
    apart = skyband(favoured, wanted).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(p - q) * (p - q) div q").alias("value"))
    pairs = pair_values(terms.drop("lang_n", "new"), groups.drop("lang_size")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.unionAll(apart).withColumn("rank", F.row_number().over(ranked)).filter(
        (F.col("part") == "pair") | (F.col("rank") <= wanted))
