"""Groups of near-duplicate documents by an exact Jaccard join over parity sketches.

A document is its set of distinct word shingles. Its sketch has cells: every
shingle belongs to one cell and is XOR-ed into it, so each shingle that two
documents don't share changes one cell at most. The number of cells that
differ is therefore never above the size of the symmetric difference, which
the wanted similarity limits. So two similar documents must agree in many
cells (pigeonhole), and a document too few of whose cells occur anywhere else
has no partner at all: most documents end there.

1. Cells of equal size bands are counted in shards; only cells that different
   sets share go on.
2. Each set keeps its rarest shared cells, as many as guarantee that similar
   sets still meet in one. Sets that meet form candidate groups.
3. In each group, Jaccard similarities are computed on the full sets until
   all links are known that change the components. Groups above
   ``GROUP_SETS`` sets are dealt out over tasks. If their sets turn out to
   have little but common passages to share, they are first grouped anew by
   their rarest shingles.

Equal sets are one set throughout, so copies never meet each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratasnap.llm import texts
from stratasnap.llm.components import connected_components
from stratasnap.llm.words import BETWEEN_SPACES, mix, ngrams, split_words

WORDS = 5
BAND_RATIO = 4
SHINGLES_PER_CELL = 1.5
GROUP_SETS = 1500
ANCHORS = 16
#: Shingles whose cells one task counts.
SHARD_SHINGLES = 8_000_000
#: Up to so many keys of documents in candidate groups are broadcast; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
BLOCK_ROWS = 1 << 12
HASH_BITS = 52


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, end to end, and where each text's begin.

    A text of fewer than ``WORDS`` words has its whole word sequence as the
    only shingle; one without words has none.
    """
    words = split_words(*texts.utf8_bytes(column), BETWEEN_SPACES, fold_case=True)
    grams, at = ngrams(words, WORDS)
    parts, owners = [grams], [words.doc[at]]
    for size in range(1, WORDS):
        short = np.flatnonzero(words.counts == size)
        whole = np.full(len(short), size, np.uint64)
        for k in range(size):
            whole = mix(whole + words.hash[words.first[short] + k])
        parts.append(whole)
        owners.append(short)
    doc = np.concatenate(owners).astype(np.uint64)
    keys = np.sort(doc << np.uint64(HASH_BITS) | np.concatenate(parts) >> np.uint64(64 - HASH_BITS))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    sizes = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(column))
    return keys & np.uint64((1 << HASH_BITS) - 1), np.concatenate([[0], np.cumsum(sizes)])


def set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set: equal sets, and only they, share it."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
    size = np.diff(first).astype(np.uint64)
    return mix(total[first[1:]] - total[first[:-1]] + size * np.uint64(0x9E3779B97F4A7C15))


def sketch_cells(shingles: np.ndarray, first: np.ndarray, raised: bool, similarity: float
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filled cells of each text's sketch, their texts, and how many a partner must share.

    ``raised``: sketches for the next band, of the texts that may have
    partners there.
    """
    size = np.diff(first)
    band = np.floor(np.log(np.maximum(size, 1)) / np.log(BAND_RATIO) + 1e-9).astype(np.int64)
    limit = BAND_RATIO ** (band + 1)
    used = size > 0
    if raised:
        used &= size >= similarity * limit - 1e-9
        band, limit = band + 1, limit * BAND_RATIO
    # small sets have a cell for each shingle; large ones fill enough cells almost surely
    cells = np.where(limit <= 64, 1 << 31, limit / SHINGLES_PER_CELL).astype(np.uint64)
    doc = np.repeat(np.arange(len(size)), size)
    kept = used[doc]
    doc, shingles = doc[kept], shingles[kept]
    cell = (shingles >> np.uint64(HASH_BITS - 32)) * cells[doc] >> np.uint64(32)
    if not len(doc):
        return shingles, doc, size
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (cell[1:] != cell[:-1])]))
    parity = np.bitwise_xor.reduceat(mix(shingles), new)
    doc = doc[new]
    keys = mix(parity + mix(cell[new] + (band[doc].astype(np.uint64) << np.uint64(40))))
    # partners differ in at most (1 - s) / s of the smaller set's size
    most_changed = np.floor(size * (1 - similarity) / similarity + 1e-9).astype(np.int64)
    return keys, doc, np.bincount(doc, minlength=len(size)) - most_changed


def _sets(column: pa.Array) -> list:
    shingles, first = shingle_sets(column)
    return [np.diff(first), set_ids(shingles, first).view(np.int64)]


def _full_sets(column: pa.Array) -> list:
    shingles, first = shingle_sets(column)
    return [set_ids(shingles, first).view(np.int64),
            pa.array([shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)],
                     pa.binary())]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in texts.text_blocks(batch, "text"):
            for i in range(0, block.num_rows, BLOCK_ROWS):
                yield block.slice(i, BLOCK_ROWS)


def shared_cells(docs: DataFrame, similarity: float, shards: int) -> DataFrame:
    """Cells that at least two different sets have: set, role, ``need``, cell and its sets.

    Cells travel as packed arrays, one for each block of documents and shard.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            shingles, first = shingle_sets(block.column("text"))
            ids = set_ids(shingles, first)
            rows = []
            for role in (0, 1):
                keys, doc, need = sketch_cells(shingles, first, bool(role), similarity)
                shard = (keys % np.uint64(shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                cut = np.searchsorted(shard[order], np.arange(shards + 1))
                for s in np.flatnonzero(np.diff(cut)):
                    own = order[cut[s]:cut[s + 1]]
                    owner, count = np.unique(doc[own], return_counts=True)
                    rows.append((int(s), role, (keys[own] >> np.uint64(32)).astype(np.uint32)
                                 .tobytes(), ids[owner].tobytes(),
                                 need[owner].astype(np.int32).tobytes(),
                                 count.astype(np.int32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (
                        pa.int32(), pa.int32(), *[pa.binary()] * 4), strict=True)],
                    names=["shard", "role", "keys", "ids", "need", "counts"])

    def count(group: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(group.column(name).to_pylist()), kind)

        per_set = joined("counts", np.int32)
        role = np.repeat(group.column("role").to_numpy(),
                         [len(x) // 4 for x in group.column("counts").to_pylist()])
        keys = joined("keys", np.uint32)
        owner = np.repeat(np.arange(len(per_set), dtype=np.int32), per_set)
        order = np.argsort(keys, kind="stable")
        order = order[_in_runs(keys[order])]
        keys, owner = keys[order], owner[order]
        ids = joined("ids", np.int64)
        order = np.lexsort((ids[owner], keys))
        keys, owner = keys[order], owner[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[owner[1:]] != ids[owner[:-1]])
        keys, owner = keys[new], owner[new]
        _, place, sets = np.unique(keys, return_inverse=True, return_counts=True)
        kept = sets[place] > 1
        keys, owner = keys[kept], owner[kept]
        cell = keys.astype(np.int64) << 20 | int(group.column("shard")[0].as_py())
        return pa.table({"set_id": ids[owner], "role": role[owner],
                         "need": joined("need", np.int32)[owner], "cell": cell,
                         "n_sets": sets[place][kept].astype(np.int64)})

    packed = docs.mapInArrow(split, "shard int, role int, keys binary, ids binary, need binary, "
                                    "counts binary")
    return packed.groupBy("shard").applyInArrow(
        count, "set_id bigint, role int, need int, cell bigint, n_sets bigint")


def _in_runs(ordered: np.ndarray) -> np.ndarray:
    """Whether a value equals the one before or after it."""
    same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
    return same[1:] | same[:-1]


def candidate_groups(cells: DataFrame) -> DataFrame:
    """``node`` (a set) and ``component``: similar sets are always in one group."""
    own = Window.partitionBy("set_id", "role")
    rarest = (cells.withColumn("n_shared", F.count("*").over(own))
              .filter("n_shared >= need")
              .withColumn("rank", F.row_number().over(own.orderBy("n_sets", "cell")))
              .filter("rank <= n_shared - greatest(need, 1) + 1").select("set_id", "cell"))
    rarest = texts.materialise(rarest)
    lowest = rarest.groupBy("cell").agg(F.min("set_id").alias("low"), F.count("*").alias("n"))
    met = rarest.join(lowest.filter("n > 1"), "cell")
    return connected_components(met.select(F.col("set_id").alias("a"), F.col("low").alias("b")))


def links_in_group(sets: list[np.ndarray], labels: np.ndarray, similarity: float
                   ) -> list[tuple[int, int]]:
    """Links between similar sets that join differently labelled ones; none that changes nothing.

    Sets of a group are often variants of one text. Only what a set has beyond
    the shingles of the majority, or lacks of them, is compared: two sets differ
    in just what one of these differences holds and the other doesn't.
    """
    percent = round(100 * similarity)
    sizes = np.array([len(s) for s in sets])
    own, first, holders, held = _differences(sets)
    changed = np.diff(first)
    labels, links = labels.copy(), []
    n_labels = len(np.unique(labels))
    for i in range(len(sets)):
        if n_labels == 1:
            break
        codes = own[first[i]:first[i + 1]]
        lengths = held[codes + 1] - held[codes]
        at = np.arange(lengths.sum()) + np.repeat(held[codes] - np.cumsum(lengths) + lengths, lengths)
        both = np.bincount(holders[at], minlength=len(sets))
        common = (sizes + sizes[i] - changed - changed[i] + 2 * both) // 2
        similar = (100 * common >= percent * (sizes + sizes[i] - common)) & (labels != labels[i])
        for j in np.flatnonzero(similar):
            if labels[j] != labels[i]:
                links.append((i, int(j)))
                labels[labels == labels[j]] = labels[i]
                n_labels -= 1
    return links


def _differences(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each set differs from the shingles that most sets hold.

    Returns the shingles' codes set by set, where each set's begin, the sets
    that differ in each code, and where each code's sets begin.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    usual = 2 * n > len(sets)
    lacking = np.ones((len(sets), usual.sum()), bool)
    place = np.cumsum(usual) - 1
    has_usual = usual[codes]
    lacking[owner[has_usual], place[codes[has_usual]]] = False
    lacks, lacked = np.nonzero(lacking)
    owner = np.concatenate([owner[~has_usual], lacks])
    codes = np.concatenate([codes[~has_usual], np.flatnonzero(usual)[lacked]])
    by_set, by_code = np.argsort(owner, kind="stable"), np.argsort(codes, kind="stable")
    return (codes[by_set], np.searchsorted(owner[by_set], np.arange(len(sets) + 1)),
            owner[by_code], np.searchsorted(codes[by_code], np.arange(len(n) + 1)))


def link_groups(rows: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` within each ``part`` of sets (``set_id``, ``label``, ``shingles``)."""
    def link(group: pa.Table) -> pa.Table:
        ids, one_each = np.unique(group.column("set_id").to_numpy(), return_index=True)
        group = group.take(one_each)
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        links = links_in_group(sets, group.column("label").to_numpy(), similarity)
        pairs = ids[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return rows.groupBy("part").applyInArrow(link, "a bigint, b bigint")


def sharing_rare_shingles(rows: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component``: sets that may be similar, by the rarest shingles of each.

    Two similar sets share one of so many of their rarest shingles as either
    may lack in the other, and one more. ``rows`` holds ``component``, ``set_id``
    and ``shingles``.
    """
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shingles = np.frombuffer(batch.column("shingles")[i].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(shingles), batch.column(c)[i].as_py()))
                     for c in ("component", "set_id")]
                    + [pa.array(np.full(len(shingles), len(shingles))), pa.array(shingles)],
                    names=["component", "set_id", "size", "shingle"])

    each = rows.select("component", "set_id", "shingles").mapInArrow(
        single, "component bigint, set_id bigint, size bigint, shingle bigint")
    counts = each.groupBy("component", "shingle").agg(F.count("*").alias("n")).filter("n > 1")
    own = Window.partitionBy("set_id")
    rare = (each.join(counts, ["component", "shingle"])
            .withColumns({"shared": F.count("*").over(own),
                          "rank": F.row_number().over(own.orderBy("n", "shingle"))})
            .filter(F.col("rank") <= F.col("shared") + 1 - F.ceil(similarity * F.col("size") - 1e-9))
            .select("component", "shingle", "set_id"))
    rare = texts.materialise(rare)
    lowest = rare.groupBy("component", "shingle").agg(F.min("set_id").alias("low"))
    return connected_components(rare.join(lowest, ["component", "shingle"])
                                .select(F.col("set_id").alias("a"), F.col("low").alias("b")))


def similar_sets(sets: DataFrame, groups: DataFrame, similarity: float, closest: bool = False
                 ) -> DataFrame:
    """Components of similar sets, from their shingles and candidate groups.

    A large group is dealt out over parts that share a few anchors. Its
    sets that are not in the largest component afterwards are then compared
    with all parts; if they are many, the group is first split by rare
    shingles, unless it is ``closest`` already.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    rows = sets.join(groups.join(sizes, "component"), F.col("set_id") == F.col("node"))
    rows = texts.materialise(rows.select(
        "component", "set_id", "shingles", F.ceil(F.col("n") / GROUP_SETS).alias("parts"),
        F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / GROUP_SETS)).alias("own")))
    large = rows.filter("parts > 1")

    def everywhere(some: DataFrame) -> DataFrame:
        return some.withColumn("own", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                           F.col("parts") - 1)))

    first = Window.partitionBy("component").orderBy("set_id")
    anchors = large.select("component", "set_id").withColumn("rank", F.row_number().over(first)) \
        .filter(F.col("rank") <= ANCHORS).select("set_id")
    dealt = rows.unionAll(everywhere(large.join(anchors, "set_id", "left_semi"))
                          .select(*rows.columns))
    links = texts.materialise(link_groups(dealt.select(
        F.struct("component", "own").alias("part"), "set_id", F.col("set_id").alias("label"),
        "shingles"), similarity))
    found = connected_components(links)
    if large.isEmpty():
        return found
    labelled = large.join(found.withColumnRenamed("component", "label"),
                          F.col("set_id") == F.col("node"), "left").drop("node") \
        .withColumn("label", F.coalesce("label", "set_id"))
    counts = labelled.groupBy("component", "label").agg(F.count("*").alias("n"))
    largest = counts.groupBy("component").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    apart = labelled.join(largest, "component").filter("label <> main").drop("main")
    if not closest and apart.count() > GROUP_SETS:
        distinct = large.dropDuplicates(["set_id"])
        closer = texts.materialise(sharing_rare_shingles(distinct, similarity))
        more = similar_sets(distinct.select("set_id", "shingles"), closer, similarity, closest=True) \
            .select(F.col("node").alias("a"), F.col("component").alias("b"))
    else:
        again = labelled.unionAll(everywhere(apart).select(*labelled.columns))
        more = link_groups(again.select(F.struct("component", "own").alias("part"), "set_id",
                                        "label", "shingles"), similarity)
    return connected_components(links.unionAll(more))


def grouped_sets(docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """``key``, ``n_shingles``, ``set_id`` and ``component_id`` of each row."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    plain = texts.materialise(texts.map_texts(
        docs, "text", "n_shingles bigint, set_id bigint", _block_wise(_sets, 2), ["key"]))
    filled = plain.filter("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("low"))
    total = plain.agg(F.sum("n_shingles")).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 -(-total // SHARD_SHINGLES))
    groups = texts.materialise(candidate_groups(shared_cells(docs, similarity, shards)))
    wanted = texts.materialise(filled.join(groups, F.col("set_id") == F.col("node"))
                               .select("low").distinct())
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    members = docs.join(wanted, F.col("key").eqNullSafe(F.col("low")), "left_semi")
    full = texts.map_texts(members, "text", "set_id bigint, shingles binary",
                           _block_wise(_full_sets, 2), [])
    linked = similar_sets(full, groups, similarity)
    named = filled.join(linked, F.col("set_id") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = named.join(lowest, "component").select(F.col("set_id").alias("named"), "component_id")
    return plain.join(ids, (F.col("set_id") == F.col("named")) & (F.col("n_shingles") > 0), "left") \
        .select("key", "n_shingles", "set_id", F.coalesce("component_id", "key").alias("component_id"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = 0.75) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each document.

    The component id is the smallest key among all documents that can be
    reached by links of at least the given similarity. Null, empty and
    wordless texts have no shingles and no links. Repeated rows are returned
    as often as they come; they are copies of each other.
    """
    return grouped_sets(docs, key, text, similarity).select(
        F.col("key").alias(key), "n_shingles", "component_id")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = 0.75) -> DataFrame:
    """``docs`` without near duplicates: of each group, one document with the smallest key stays.

    Rows are judged by key and text, so a repeated key keeps each of its texts
    that resembles no other. Rows without a key and texts without words stay,
    but of equal rows with a key one stays.
    """
    found = grouped_sets(docs, key, text, similarity).filter("key IS NOT NULL")
    sets = found.groupBy("component_id", "key", "set_id", (F.col("n_shingles") > 0).alias("filled")) \
        .agg(F.count("*").alias("n"))
    first = sets.filter("filled").groupBy("component_id").agg(
        F.min(F.struct("key", "set_id")).alias("first"))
    judged = texts.materialise(
        sets.join(first, "component_id", "left").select(
            F.col("key").alias("__key"), F.col("set_id").alias("__own"), "n",
            (~F.col("filled") | (F.struct("key", "set_id") == F.col("first"))).alias("stays"))
        .filter("n > 1 OR NOT stays"))
    if judged.isEmpty():
        return docs
    small = judged.count() <= BROADCAST_IDS

    def judge(rows: DataFrame, body: str) -> DataFrame:
        own = rows.columns[docs.columns.index(key)]
        rows = texts.map_texts(rows, body, "__n bigint, __set bigint", _block_wise(_sets, 2))

        def those(condition: str) -> list:
            some = judged.filter(condition)
            return [F.broadcast(some) if small else some,
                    (rows[own] == F.col("__key")) & (rows["__set"] == F.col("__own"))]

        left = rows.join(*those("NOT stays"), "left_anti")
        if judged.filter("stays").isEmpty():
            return left
        return left.join(*those("stays"), "left_anti").unionAll(
            left.join(*those("stays"), "left_semi").dropDuplicates([own, "__set"]))

    return texts.select_rows(docs, text, judge)


def _block_wise(compute: Callable, columns: int) -> Callable:
    """Limit the rows of a block, since shingle keys hold the row in a few bits."""
    def make() -> Callable:
        def run(column: pa.Array) -> list:
            parts = [compute(column.slice(i, BLOCK_ROWS))
                     for i in range(0, len(column), BLOCK_ROWS)]
            return [pa.concat_arrays([pa.array(p[k]) for p in parts]) for k in range(columns)]
        return run
    return make
