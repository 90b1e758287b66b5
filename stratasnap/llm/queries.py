"""Ready-made jobs over the corpus tables: each takes a session and a folder of Parquet tables.

Models are always learned on one part of the documents and applied to all,
with a column that tells which documents were held out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratasnap.llm import (
    decontamination, host_reputation, language_id, language_model, main_text, near_duplicates,
    packing, quality_classifier, quality_rules, ranked_search, source_divergence, texts, toxicity,
    verbatim_repeats,
)
from stratasnap.llm.host_reputation import UrlRule
from stratasnap.sources.tables import read_table

URL_RULES = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"),
             UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/"),
             UrlRule("block", "net", "/fr/")]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, root, "documents"), tokenizer_path())


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by URL rules and, where none fits, by its host's reputation.

    Reputations rest on the quality labels of the documents behind the pages.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    labelled = host_reputation.labelled_hosts(pages, read_table(spark, root, "labels"))
    return host_reputation.judge_urls(pages, URL_RULES, labelled).select(
        "page_id", "host", "path", "rule", "verdict", "good_rate", "n_labels")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; a quarter of them is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = texts.in_fold("doc_id", 4, 2)
    network = language_id.train(docs.filter(~held_out))
    return language_id.predict(docs, network, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, root, "pages")
    return main_text.extract(pages, keep=["page_id", "url"])


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document, and whether fixed and certified rules keep it."""
    docs = read_table(spark, root, "documents")
    measured = texts.materialise(
        quality_rules.text_measures(docs, keep=["doc_id", "lang"]))
    labels = (read_table(spark, root, "labels").filter("doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    rules = quality_rules.default_rules()
    cutoffs = quality_rules.certified_cutoffs(measured.join(labels, "doc_id"), "lang", "quality",
                                              rules)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & quality_rules.passes(cutoffs, "lang", rules)).alias("kept"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of each document; a seventh of them is held out of training."""
    docs, held_out = read_table(spark, root, "documents"), texts.in_fold("doc_id", 7, 2)
    return language_model.score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document; a fifth of them is held out of training."""
    docs, held_out = read_table(spark, root, "documents"), texts.in_fold("doc_id", 5, 0)
    weights = quality_classifier.train(
        docs, read_table(spark, root, "labels").filter(~held_out))
    return quality_classifier.score(docs, weights, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of each document; a third of them is held out of training."""
    docs, held_out = read_table(spark, root, "documents"), texts.in_fold("doc_id", 3, 1)
    weights = toxicity.train(docs, read_table(spark, root, "labels").filter(~held_out))
    return toxicity.score(docs, weights, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of three quarters of their word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in passages of ten words shared with the benchmark."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, root, "benchmark"))
    items = F.array_compact(F.array_distinct(F.transform("passages", lambda p: p["item_id"])))
    n_hit = decontamination.covered_words(F.col("passages"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere too."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return verbatim_repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def search_results(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, root, "documents"),
                                        read_table(spark, root, "benchmark"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that each of them favours."""
    return source_divergence.compare_sources(read_table(spark, root, "documents"))
