"""Models learn from small made-up corpora and judge texts they haven't seen."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratasnap.llm import language_id, language_model, quality_classifier, toxicity
from stratasnap.llm.number_sets import pack_counts, pack_sorted, unpack_counts, unpack_sorted


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose of two languages; some texts hold an insult or are full of marks."""
    draw = random.Random(3)
    stems = {"xa": ["tion", "the", "ing", "and", "ou"], "yb": ["ñar", "ció", "que", "los", "ez"]}
    rows = []
    for i in range(600):
        lang = "xa" if i % 2 else "yb"
        words = ["".join(draw.choices(stems[lang], k=draw.randint(1, 3))) for _ in range(60)]
        toxic, good = int(i % 5 == 0), int(i % 7 != 0)
        if toxic:
            words[draw.randrange(60)] = "blockhead"
        if not good:
            words = [w + "###" for w in words]
        rows.append((i, ". ".join(" ".join(words[k:k + 10]) for k in range(0, 60, 10)), lang, toxic,
                     good))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int, "
                                       "quality int").cache()


def test_language(corpus, odd_docs):
    network = language_id.train(corpus.filter("doc_id < 450"))
    new = language_id.predict(corpus.filter("doc_id >= 450"), network)
    assert new.filter("lang_pred = lang AND score > 0.5").count() >= 148
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(odd_docs, network).collect()}
    assert odd[1] == odd[2] == odd[3] == ("und", 0.0) and odd[4][0] in ("xa", "yb")
    nothing = language_id.predict(odd_docs, language_id.train(corpus.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    left = language_id.remove_undetermined(odd_docs, network)
    assert left.columns == odd_docs.columns and left.filter("doc_id < 4").isEmpty()
    assert language_id.remove_undetermined(odd_docs, None).count() == 7


def test_quality(corpus, odd_docs):
    weights = quality_classifier.train(corpus.filter("doc_id < 450"), corpus)
    new = quality_classifier.score(corpus.filter("doc_id >= 450"), weights)
    assert new.filter((F.col("score") > 0.5) == (F.col("quality") == 1)).count() == 150
    assert quality_classifier.score(odd_docs, weights).filter("score BETWEEN 0 AND 1").count() == 10
    assert set(quality_classifier.train(corpus, corpus.limit(0))) == {0.0}


def test_toxic_sentences_are_found(corpus, odd_docs):
    weights = toxicity.train(corpus.filter("doc_id < 450"), corpus)
    new = toxicity.score(corpus.filter("doc_id >= 450"), weights, spans="sentences")
    assert new.filter((F.col("score") > 0.7) == (F.col("toxic") == 1)).count() == 150
    for row in new.filter("toxic = 1").collect():
        assert ["blockhead" in row.text.encode()[s.start:s.end].decode() for s in row.sentences] \
            == [True]
    odd = toxicity.score(odd_docs, weights, name="rating").collect()
    assert len(odd) == 10 and all(0 <= r.rating < 0.7 for r in odd)
    silent = toxicity.train(corpus, corpus.limit(0))
    assert toxicity.remove_toxic(corpus, silent).count() == 600


def test_sets_of_numbers_survive_packing():
    draw = np.random.default_rng(1)
    values = np.unique(draw.integers(5 << 32, 1 << 48, 3000, dtype=np.uint64))
    assert (unpack_sorted(*pack_sorted(values, 5), 5) == values).all()
    assert len(unpack_sorted(*pack_sorted(values[:0], 5), 5)) == 0
    counts = draw.integers(0, 1 << 40, 3000)
    assert (unpack_counts(pack_counts(counts), 3000) == counts).all()


def test_rare_words_are_scored_by_the_words_before_them(spark):
    # made-up texts: 300 pairs of rare words, all with the same ending
    pairs = [f"left{i}ab right{i}ab" for i in range(300)]
    rows = [(i, " ".join(pairs[(i * 7 + k) % 300] for k in range(20))) for i in range(3000)]
    new = [(9001, "left5ab right5ab"), (9002, "left5ab right6ab")]
    docs = spark.createDataFrame(rows + new, "doc_id bigint, text string")
    found = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") < 9000).collect()}
    assert found[9001].n_known == found[9002].n_known == 3
    assert found[9001].score > found[9002].score + 1


def test_chances_of_all_words_sum_to_one():
    # after "a b": the training text is "a b a b c", its end mark "."
    words, text = ["a", "b", "c", ".", "new"], [".", *"ababc", "."]
    pairs, triples = Counter(zip(text, text[1:])), Counter(zip(text, text[1:], text[2:]))
    ones = Counter(text[1:])
    chances = [language_model.word_chances(
        np.array([ones["a"], ones["b"], ones[w]]),
        np.array([pairs[".", "a"], pairs["a", "b"], pairs["b", w]]),
        np.array([0, triples[".", "a", "b"], triples["a", "b", w]]), np.array([0]),
        sum(ones.values()), sum(n == 1 for n in ones.values()))[2] for w in words]
    assert math.isclose(sum(chances), 1)


def test_language_model(spark, corpus, odd_docs):
    docs = corpus.select("doc_id", "text").unionByName(
        odd_docs.select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    training = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))
    found = language_model.score(docs, training).toPandas()

    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]

    rows = docs.collect()
    counts = Counter(t for key, text in rows if key is not None and key % 4 for t in tokens(text))
    total = sum(counts.values())
    expected = sorted((len(t := tokens(text)), sum(counts[w] > 0 for w in t), round(sum(
        math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 3))
        for _, text in rows)
    assert set(found.train_tokens) == {total}
    assert np.allclose(sorted(zip(found.n_tokens, found.n_known, found.base_score, strict=True)),
                       expected, atol=2e-3)
    new = found[(found.doc_id % 4 == 0) & (found.doc_id < 1000)]
    assert new.score.sum() > new.base_score.sum()
    assert language_model.score(docs, F.lit(False)).filter("n_known = 0").count() == 610
