"""Ranked documents equal those of a plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from stratasnap.llm import ranked_search


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(docs, items, wanted):
    bags = [(key, Counter(terms_of(text))) for key, text in docs if key is not None]
    n = sum(bool(bag) for _, bag in bags)
    size = sum(sum(bag.values()) for _, bag in bags)
    held = Counter(t for _, bag in bags for t in bag)
    for item in sorted({k for k, _ in items if k is not None}):
        asked = [t for _, text in sorted({i for i in items if i[0] == item}, key=str)
                 for t in terms_of(text)]
        scores = []
        for key, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n // size
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in asked if bag[t])
            scores += [(-score, key)] if score else []
        yield from ((item, i + 1, key, -s) for i, (s, key) in enumerate(sorted(scores)[:wanted]))


@pytest.mark.parametrize("small", [False, True])
def test_ranks(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 90)
        monkeypatch.setattr(ranked_search, "BUNDLE", 3)
        monkeypatch.setattr(ranked_search, "BLOCK_ROWS", 16)
        monkeypatch.setattr(ranked_search, "OWNER_BORDERS", (0.05, 0.2))
    draw = random.Random(small)
    words = [f"{a}{b}" for a in "abcdeÉ7" for b in "xyzVW𝔘"]

    def prose(size):
        return " ".join(words[min(int(draw.expovariate(.1)), 41)] for _ in range(size)) + "\x1c%"

    docs = [(i, prose(draw.choice([1, 20, 90]))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "?!"), (None, docs[0][1]), (203, docs[1][1]), docs[2]]
    items = [(f"i{i}", prose(12)) for i in range(8)]
    items += [("none", None), ("new", "unheard of"), (None, "ax"), items[0], ("i1", "ax ax ay")]
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
        spark.createDataFrame(items, "item_id string, text string"), wanted=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, items, 7))


def test_odd_and_missing_documents(spark, odd_docs):
    items = spark.createDataFrame([(1, "ALLES word3 same"), (2, None)], "item_id int, text string")
    found = ranked_search.rank_documents(odd_docs, items)
    assert {r.doc_id for r in found.collect()} == {4, 5, 8}
    assert ranked_search.rank_documents(odd_docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(odd_docs, items.limit(0)).count() == 0
