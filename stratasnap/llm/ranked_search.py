"""Rank all documents for each of many search texts, through a pipeline of term owners.

The terms of the search texts are dealt out by how many documents hold them.
Each share of terms has an owner, which knows where its terms occur. Bundles
of search texts pass the owners one after another, from the rarest terms to
the commonest, and carry the scores that documents have so far. Scores are
whole numbers, so the order of additions never matters. Only after the last
owner, which would fill almost every score, are the best documents selected.

Documents are scored in blocks of bounded size. A block's postings and scores
stay packed as arrays on their way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from stratasnap.llm import texts
from stratasnap.llm.words import LETTERS_DIGITS, split_words

WANTED = 20
#: Up to these shares of all documents hold a term of each owner but the last.
OWNER_BORDERS = (0.0001, 0.001, 0.01)
#: Terms of search texts that one pass over the documents looks for, repeats in other texts included.
TERMS_AT_ONCE = 1_000_000
BUNDLE = 256
BLOCK_ROWS = 4096


def _term_hashes(column: pa.Array) -> list:
    words = split_words(*texts.utf8_bytes(column), LETTERS_DIGITS, fold_case=True)
    return [pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)),
                                     pa.array(words.hash.view(np.int64)))]


def search_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item``, ``term`` (a hash) and how many ``times`` the item's texts hold it."""
    named = items.select(F.col(key).alias("item"), F.col(text).cast("string").alias("text")) \
        .filter("item IS NOT NULL").distinct()
    terms = texts.map_texts(named, "text", "terms array<bigint>", lambda: _term_hashes, ["item"])
    return terms.select("item", F.explode("terms").alias("term")).groupBy("item", "term").agg(
        F.count("*").alias("times"))


def _found(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where sorted ``terms`` occur: places of terms and texts, counts; and all texts' lengths."""
    words = split_words(*texts.utf8_bytes(column), LETTERS_DIGITS, fold_case=True)
    place = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    hit = np.flatnonzero(terms[place] == words.hash)
    pairs, times = np.unique(place[hit] * len(column) + words.doc[hit], return_counts=True)
    return pairs // len(column), pairs % len(column), times, words.counts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in texts.text_blocks(batch, "text"):
            for i in range(0, block.num_rows, BLOCK_ROWS):
                yield block.slice(i, BLOCK_ROWS)


def document_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """How many documents (``n``) hold each of the sorted ``terms``.

    The row whose term is null has the number of documents with any term at
    all, and their total length as ``size``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, size = np.zeros(len(terms), np.int64), 0, 0
        for block in _blocks(batches):
            place, _, _, lengths = _found(block.column("text"), terms)
            held += np.bincount(place, minlength=len(terms))
            n, size = n + int(np.count_nonzero(lengths)), size + int(lengths.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *terms[some].view(np.int64).tolist()], pa.int64()),
             pa.array([n, *held[some].tolist()], pa.int64()),
             pa.array([size] + [0] * len(some), pa.int64())], names=["term", "n", "size"])

    return docs.select("text").mapInArrow(count, "term bigint, n bigint, size bigint") \
        .groupBy("term").agg(F.sum("n").alias("n"), F.sum("size").alias("size"))


def postings(docs: DataFrame, terms: np.ndarray, owner: np.ndarray, owners: int) -> DataFrame:
    """One row for each owner and block of documents, with the owner's terms that occur there."""
    schema = StructType([StructField("ids", ArrayType(docs.schema["id"].dataType)),
                         *StructType.fromDDL("block bigint, owner int, lengths binary, "
                                             "terms binary, docs binary, times binary")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for k, block in enumerate(_blocks(batches)):
            place, doc, times, lengths = _found(block.column("text"), terms)
            parts = [np.flatnonzero(owner[place] == i) for i in range(owners)]
            ids = pa.array([block.column("id")] * owners, pa.list_(block.column("id").type))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([task + k] * owners), pa.array(range(owners), pa.int32()),
                 pa.array([lengths.astype(np.int64).tobytes()] * owners),
                 *[pa.array([x[p].tobytes() for p in parts], pa.binary())
                   for x in (terms[place], doc.astype(np.int32), times.astype(np.int32))]],
                names=schema.names)

    return docs.mapInArrow(pack, schema)


def _scores(state: pa.Table, found: pa.Table, bundle: dict, all_docs: int, all_terms: int
            ) -> np.ndarray:
    """Scores of the bundle's items (rows) and the block's documents (columns) after one owner."""
    def column(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(table.column(name)[0].as_py(), kind)

    lengths = column(found, "lengths", np.int64)
    scores = np.zeros((bundle["n"], len(lengths)), np.int64)
    if state.num_rows:
        scores.ravel()[column(state, "at", np.int64)] = column(state, "scores", np.int64)
    docs, times = column(found, "docs", np.int32), column(found, "times", np.int32).astype(np.int64)
    terms, first = np.unique(column(found, "terms", np.uint64), return_index=True)
    if len(terms):
        long = 75 + 25 * lengths * all_docs // all_terms
        part = 1_000_000_000 * times // (1000 * times + 12 * long[docs])
        last = np.append(first[1:], len(docs))
        place = np.minimum(np.searchsorted(terms, bundle["term"]), len(terms) - 1)
        for i in np.flatnonzero(terms[place] == bundle["term"]):
            own = slice(first[place[i]], last[place[i]])
            scores[bundle["row"][i], docs[own]] += bundle["gain"][i] * part[own]
    return scores


def _best(scores: np.ndarray, order: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's best positive scores; of equal ones, those first in order."""
    rows, columns = [], []
    for i, row in enumerate(scores):
        some = np.flatnonzero(row > 0)
        if len(some) > wanted:
            some = some[row[some] >= np.partition(row[some], -wanted)[-wanted]]
        some = some[np.lexsort((order[some], -row[some]))][:wanted]
        rows.append(np.full(len(some), i))
        columns.append(some)
    return np.concatenate(rows), np.concatenate(columns)


def rank_documents(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id",
                   item_key: str = "item_id", text: str = "text", wanted: int = WANTED
                   ) -> DataFrame:
    """``item_key``, ``rank``, ``doc_key`` and ``score`` of each item's best documents.

    Terms are runs of letters and digits without regard to the case of A to
    Z. Null and empty texts have none, so they find nothing and are not found.
    Equal scores rank by key. Rows without a key can't be named and are left
    out. Each row of documents counts as one, repeated or not; repeated items
    are answered once, and several texts of one item are searched together.
    """
    found = texts.materialise(search_terms(items, item_key, text))
    parts = max(1, math.ceil(found.count() / TERMS_AT_ONCE))
    docs = docs.select(F.col(doc_key).alias("id"), F.col(text).cast("string").alias("text")) \
        .filter("id IS NOT NULL")
    ranked = [_rank(docs, found.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == i), wanted)
              for i in range(parts)]
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.unionAll, ranked).withColumn("rank", F.row_number().over(best)) \
        .filter(F.col("rank") <= wanted) \
        .select(F.col("item").alias(item_key), "rank", F.col("id").alias(doc_key), "score")


def _rank(docs: DataFrame, found: DataFrame, wanted: int) -> DataFrame:
    """Each item's best documents of every block, for a bounded number of search terms."""
    schema = StructType([found.schema["item"], docs.schema["id"],
                         *StructType.fromDDL("score bigint")])
    wanted_terms = np.unique(np.array(texts.gather(found.select("term").distinct(), "term")["term"],
                                      np.int64).view(np.uint64))
    if not len(wanted_terms):
        return docs.sparkSession.createDataFrame([], schema)
    counts = texts.materialise(document_counts(docs, wanted_terms))
    total = counts.filter("term IS NULL").first()
    if not total or not total["size"]:
        return docs.sparkSession.createDataFrame([], schema)
    n, size = total["n"], total["size"]
    held = counts.filter("term IS NOT NULL").select(
        F.col("term").alias("held"), F.col("n"),
        F.floor(1000 * F.ln((2.0 * n + 2) / (2.0 * F.col("n") + 1))).alias("weight"))
    query = texts.gather(found.join(held, F.col("term") == F.col("held")).select(
        "item", "term", "n", (F.col("times") * F.col("weight")).alias("gain")), "item")
    names = pa.array(query["item"], to_arrow_type(found.schema["item"].dataType)) \
        .dictionary_encode()
    row = names.indices.to_numpy()
    term = np.array(query["term"], np.int64).view(np.uint64)
    gain = np.array(query["gain"], np.int64)
    owner = np.searchsorted(np.array(OWNER_BORDERS) * n, np.array(query["n"]))
    terms, one = np.unique(term, return_index=True)
    bundles = max(1, math.ceil(len(names.dictionary) / BUNDLE))
    owners = len(OWNER_BORDERS) + 1
    if not len(terms):
        return docs.sparkSession.createDataFrame([], schema)

    def of_bundle(k: int, i: int) -> dict:
        own = (row // BUNDLE == k) & (owner == i)
        return {"n": min(BUNDLE, len(names.dictionary) - k * BUNDLE), "term": term[own],
                "row": row[own] % BUNDLE, "gain": gain[own]}

    occurring = texts.materialise(postings(docs, terms, owner[one], owners))
    state = docs.sparkSession.createDataFrame(
        [], "bundle bigint, block bigint, at binary, scores binary")

    def after(i: int) -> Callable[[pa.Table, pa.Table], tuple[int, np.ndarray]]:
        queries = [of_bundle(k, i) for k in range(bundles)]

        def run(state: pa.Table, found: pa.Table) -> tuple[int, np.ndarray]:
            bundle = found.column("bundle")[0].as_py()
            return bundle, _scores(state, found, queries[bundle], n, size)
        return run

    def pass_on(score: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(state: pa.Table, found: pa.Table) -> pa.Table:
            _, scores = score(state, found)
            at = np.flatnonzero(scores)
            return pa.table({"bundle": found.column("bundle"), "block": found.column("block"),
                             "at": pa.array([at.tobytes()], pa.binary()),
                             "scores": pa.array([scores.ravel()[at].tobytes()], pa.binary())})
        return run

    def select(score: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def run(state: pa.Table, found: pa.Table) -> pa.Table:
            bundle, scores = score(state, found)
            ids = found.column("ids")[0].values
            order = np.empty(len(ids), np.int64)
            order[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            rows, columns = _best(scores, order, wanted)
            return pa.table({"item": names.dictionary.take(pa.array(rows + bundle * BUNDLE)),
                             "id": ids.take(pa.array(columns)), "score": scores[rows, columns]})
        return run

    for i in range(owners):
        own = occurring.filter(F.col("owner") == i).withColumn(
            "bundle", F.explode(F.expr(f"sequence(0L, {bundles - 1}L)")))
        step, made = (select, schema) if i == owners - 1 else (pass_on, state.schema)
        state = state.groupBy("bundle", "block").cogroup(own.groupBy("bundle", "block")) \
            .applyInArrow(step(after(i)), made)
    return state
