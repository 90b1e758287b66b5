"""Removed bytes equal those of a search for every string of the given length."""

import random
from collections import Counter

import numpy as np
import pytest

from stratasnap.llm import verbatim_repeats
from stratasnap.llm.suffix_order import collection_order, repeated_windows


def brute_force(bodies, length):
    seen = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    for body in bodies:
        gone = set()
        for i in range(len(body) - length + 1):
            if seen[body[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        yield len(body), len(gone), spans, bytes(c for i, c in enumerate(body) if i not in gone)


@pytest.mark.parametrize("at_once", [2000, 3])
def test_removed_bytes(spark, monkeypatch, at_once):
    monkeypatch.setattr(verbatim_repeats, "PIECES_AT_ONCE", at_once)
    draw = random.Random(at_once)

    def prose(size):
        return "".join(draw.choice("abcdé ") for _ in range(size))

    notice, passage = prose(45), prose(160)
    rows = [None, "", "short", "x" * 70, "ab" * 60, prose(39), passage]
    for i in range(40):
        text = prose(draw.choice([0, 30, 200])) + notice[:draw.choice([38, 45])] + prose(50)
        rows.append(text + passage[draw.randrange(60):] + prose(20) if i % 3 else text)
    rows += [rows[-1], rows[-2][:-1] + "!"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)],
                                 "doc_id bigint, text string, kept string").repartition(4)
    found = verbatim_repeats.remove_repeats(docs, length=40, anchor_bytes=12).collect()
    bodies = [(t or "").encode() for t in rows]
    assert [(r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept))
            for r in sorted(found, key=lambda r: r.doc_id)] == list(brute_force(bodies, 40))


def test_odd_rows(spark, odd_docs):
    found = verbatim_repeats.remove_repeats(odd_docs)
    assert found.columns == ["doc_id", "text", "score", "n_bytes", "n_removed", "spans", "kept"]
    left = {str(r.doc_id): (r.n_bytes, r.n_removed) for r in found.collect()}
    assert left["1"] == left["2"] == (0, 0)
    assert left["5"] == (269, 269) and left["None"] == (273, 269)
    assert left["7"] == (300_000, 300_000) and left["8"] == (300_000, 300_000)
    assert verbatim_repeats.remove_repeats(odd_docs.limit(0)).count() == 0


def test_suffix_order_of_made_up_strings():
    draw = random.Random(1)
    for _ in range(60):
        strings = ["".join(draw.choice("ab") for _ in range(draw.randrange(9))).encode()
                   for _ in range(draw.randrange(1, 9))]
        data = np.frombuffer(b"".join(strings), np.uint8)
        end = np.cumsum([len(s) for s in strings])
        start = end - [len(s) for s in strings]
        bwt, lcp = collection_order(data, start, end, 200)
        suffixes = sorted((s[i:], k, s[i - 1] + 1 if i else 0)
                          for k, s in enumerate(strings) for i in range(len(s) + 1))
        assert bwt.tolist() == [before for _, _, before in suffixes]
        shared = [0] + [next((i for i, (a, b) in enumerate(zip(x[0], y[0], strict=False)) if a != b),
                             min(len(x[0]), len(y[0])))
                        for x, y in zip(suffixes, suffixes[1:], strict=False)]
        assert lcp.tolist() == shared
        seen = Counter(s[i:i + 3] for s in strings for i in range(len(s) - 2))
        found = repeated_windows(data, start, end, 3)
        for row, s in zip(found, strings, strict=True):
            assert row[:max(0, len(s) - 2)].tolist() == [seen[s[i:i + 3]] > 1
                                                         for i in range(len(s) - 2)]
