"""Groups of near duplicates equal those of a comparison of all pairs."""

import random

import numpy as np
import pytest

from stratasnap.llm import near_duplicates
from stratasnap.llm.components import connected_components


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words
                    else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), lowest[g]) for i, g in enumerate(group))


@pytest.mark.parametrize("group_sets", [1500, 6])
def test_groups(spark, monkeypatch, group_sets):
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", group_sets)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 2)
    draw = random.Random(group_sets)
    common = [f"c{i}" for i in range(60)]
    rows = [(0, None), (1, ""), (2, "A b"), (3, "a B"), (4, "a b c"), (5, "one two three four five")]
    for base in range(12):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(draw.choice([7, 40, 300]))]
        words = words + common if base % 3 == 0 else words
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(draw.choice([0, 1, len(words) // 40, len(words) // 15])):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(copy)))
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = near_duplicates.near_duplicates(docs)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_one_of_each_group_stays(spark, odd_docs):
    left = near_duplicates.keep_one_of_each_group(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted("1 2 3 4 5 7 8 9 None".split())
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0


def test_a_repeated_key_keeps_its_unrelated_text(spark):
    words = [" ".join(f"{x}{i}" for i in range(30)) for x in "ab"]
    rows = [(3, words[0], "x"), (5, words[0] + " end", "x"), (5, words[1], "x"), (6, "", "x"),
            (5, words[1], "y"), (7, words[1], "x"), (6, "", "x"), (6, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, set_id string")
    left = near_duplicates.keep_one_of_each_group(docs)
    assert sorted((r.doc_id, r.text) for r in left.collect()) == \
        [(3, words[0]), (5, words[1]), (6, ""), (6, "c")]


@pytest.mark.parametrize("rows", [4095, 4096, 5000])
def test_many_short_texts_in_one_block(spark, rows):
    docs = spark.range(rows).selectExpr("id AS doc_id", "concat('text ', id div 2) AS text")
    found = near_duplicates.near_duplicates(docs.coalesce(1)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == \
        {(i, 1, i - i % 2) for i in range(rows)}


def test_texts_that_only_share_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", 50)
    common = " ".join(f"c{i}" for i in range(120))
    rows = [(i, common + "".join(f" w{i // 2 if i < 20 else i}x{k}" for k in range(50)) + f" {i}")
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    compared = []
    link = near_duplicates.link_groups
    monkeypatch.setattr(near_duplicates, "link_groups",
                        lambda rows, s: compared.append(rows.count()) or link(rows, s))
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == \
        {i: i - i % 2 if i < 20 else i for i in range(600)}
    assert sum(compared) < 2 * len(rows)


def test_variants_of_one_text_are_compared_by_their_differences():
    draw = random.Random(3)
    sets, changed = [], 0
    for i in range(120):
        new = {draw.randrange(400): 1000 * i + 1000 + k for k in range(draw.choice([5, 40, 70]))}
        changed += 2 * len(new)
        sets.append(np.array(sorted(new.get(k, k) for k in range(400)), np.uint64))
    assert len(near_duplicates._differences(sets)[0]) == changed
    group = list(range(120))
    for a, b in near_duplicates.links_in_group(sets, np.arange(120), 0.75):
        group = [group[a] if g == group[b] else g for g in group]
    expected = list(range(120))
    for i in range(120):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                expected = [expected[j] if g == expected[i] else g for g in expected]
    assert [group.index(g) for g in group] == [expected.index(g) for g in expected]


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b").unionAll(
        spark.sql("SELECT 900L AS a, 901L AS b"))
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900}
