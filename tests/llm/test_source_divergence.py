"""Differences between sources equal those of a plain count over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stratasnap.llm import source_divergence


def brute_force(rows, min_docs, wanted):
    rows = [tuple(x or "" for x in r) for r in rows]
    count, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
                 re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        count[lang, source].update(found)
        held[lang].update(set(found))
    out = set()
    for lang in held:
        kept = [t for t in held[lang] if held[lang][t] >= min_docs]
        sources = [s for x, s in count if x == lang]

        def shares(some, kept=kept, lang=lang):
            total = {t: sum(count[lang, s][t] for s in some) for t in kept}
            whole = sum(total.values()) + len(kept)
            return {t: 1 + 10 ** 9 * (n + 1) // whole for t, n in total.items()}

        q = shares(sources)
        for s in sources:
            p = shares([s])
            far = [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o.encode())
                   for o in sources if o != s for r in [shares([o])]]
            apart = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept
                     if count[lang, s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(far)), ("term", sorted(apart)[:wanted])):
                out |= {(lang, s, part, item.decode(), -v, i + 1)
                        for i, (v, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("at_once", [100_000, 7])
def test_differences(spark, monkeypatch, at_once):
    monkeypatch.setattr(source_divergence, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(source_divergence, "SHARES_AT_ONCE", at_once)
    monkeypatch.setattr(source_divergence, "MERGED_AT_ONCE", 2)
    draw = random.Random(at_once)
    words = [f"{a}{b}" for a in "abcdeéÀ" for b in "xyzVW𝔘"]
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["a", "b", "B", "é", None]),
             " ".join(words[min(int(draw.expovariate(.08)), 41)] for _ in range(30)) + "! 7")
            for _ in range(60)]
    rows += [("en", "only digits", "12 34"), ("de", "x", None), ("de", "y", "alone"), rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    found = source_divergence.compare_sources(docs, wanted=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 3, 5)


def test_retained_terms():
    draw = np.random.default_rng(3)
    for wanted in (1, 4, 40):
        n, lang_n = draw.integers(1, 30, 1500), draw.integers(30, 60, 1500)
        above = [np.count_nonzero((n[:i] >= n[i]) & (lang_n[:i] <= lang_n[i])) for i in range(1500)]
        assert source_divergence.retained(n, lang_n, wanted).tolist() == \
            np.flatnonzero(np.array(above) < wanted).tolist()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string, n int")
    assert source_divergence.compare_sources(docs).count() == 0
