"""URL verdicts, main text, quality rules and benchmark passages."""

import math

import numpy as np
from pyspark.sql import functions as F

from stratasnap.llm import decontamination, host_reputation, quality_rules
from stratasnap.llm.host_reputation import UrlRule
from stratasnap.llm.main_text import extract, main_text
from stratasnap.llm.queries import url_verdicts

RULES = [UrlRule("allow", "com"), UrlRule("block", "ex.com", "/en/"),
         UrlRule("allow", "www.ex.com", "/en/")]


def test_longest_rule_wins_and_hosts_judge_the_rest(spark):
    urls = ["http://WWW.Ex.com/en/1", "x://a.ex.com/en/?q", "https://ex.com/de#/en/", "notex.com/en/",
            None, "http://ex.org?x://y/z", "http://www.ex.com", "http://nex.com/en/"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)],
                                  "page_id int, url string, host string")
    found = {r.page_id: r for r in host_reputation.judge_urls(pages, RULES).collect()}
    assert [found[i].rule for i in range(8)] == [
        "www.ex.com/en/", "ex.com/en/", "com/", None, None, None, None, "com/"]
    assert [found[i].host for i in (0, 4, 5, 6)] == ["www.ex.com", "", "ex.org", "www.ex.com"]
    assert found[0].verdict == "allow" and found[1].verdict == "block"
    assert host_reputation.judge_urls(pages.limit(0), RULES).count() == 0


def test_bad_hosts_are_blocked_and_new_ones_inherit(spark):
    labelled = spark.createDataFrame(
        [("a.bad.org", False)] * 60 + [("b.good.org", True)] * 60 + [("c.good.org", True)] * 5,
        "host string, is_good boolean")
    pages = spark.createDataFrame([(h, f"http://{h}/") for h in (
        "a.bad.org", "new.bad.org", "b.good.org", "new.good.org", "other.net")],
        "name string, url string")
    found = {r.name: r.verdict for r in host_reputation.judge_urls(pages, [], labelled).collect()}
    assert found == {"a.bad.org": "block", "new.bad.org": "block", "b.good.org": "allow",
                     "new.good.org": "allow", "other.net": "allow"}


def test_pages_are_labelled_by_their_documents(spark, scratch):
    # made-up pages: all documents of one host have the label 0, one of them has two labels
    urls = [f"http://{host}/en/{i}{end}" for i, (host, end) in enumerate(
        [("bad.ex.net", ".html"), ("ok.ex.org", "/?q=7")] * 40)]
    urls += [None, "", "http://bad.ex.net", "http://ok.ex.org/a/99999999999999999999", urls[0]]
    spark.createDataFrame(list(enumerate(urls)), "page_id int, url string") \
        .write.parquet(f"{scratch}/pages.parquet")
    labels = [(i, i % 2) for i in range(80)] + [(1, 0), (None, 0), (3, None), (5000, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.page_id: r for r in url_verdicts(spark, scratch).collect()}
    assert len(found) == len(urls)
    assert {i for i, r in found.items() if r.verdict == "block"} == {*range(0, 80, 2), 82, 84}
    assert (found[82].n_labels, found[83].n_labels, found[80].n_labels) == (41, 40, 0)


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    # a made-up page
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <div class="menu"><a>Home</a></div><aside>Aside, long and full of text, really.</aside>
      <div class="content"><h2>Head &amp; more</h2><p>One, two <b>th</b>ree.<p>Ok
      <ul><li>item a<li>item b</ul><div class="share">Share</div>
      <p>Last&nbsp;one, with some longer text.</div>
      <section id="comments"><p>Great post, thanks. I like it, a lot.</p></section>
      <form>Mail <input></form><footer>(c)</footer></body></html>"""
    assert main_text(page) == ("Head & more One, two three. Ok item a item b "
                               "Last one, with some longer text.")
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x<"), (4, "<div>" * 5000 + "deep")],
                                 "text int, html string")
    assert sorted(extract(rows).select("text", "n_chars").collect()) == [
        ("", 0), ("", 0), ("deep", 4), ("x<", 2)]


def test_main_text_keeps_paragraphs_with_names_like_noise():
    text = "A first sentence, long enough to stand out. "
    names = ("notice-period", "social-history", "share-price", "comment_free")
    page = "<article>" + "".join(f'<p class="{n}">{text}</p>' for n in names)
    noise = ("site-footer", "ad-box-2", "x comment-list", "cookie_banner")
    page += '<svg class="i"/><textarea/>' + "".join(f'<p class="{n}">Gone.</p>' for n in noise)
    assert main_text(page + f"<svg><path d='x'/></svg>{text}") == (text * 5).strip()


def test_deeply_nested_pages_take_no_longer():
    assert main_text("<div>" * 20_000 + "One, two." + "<div>three" * 2_000) == "One, two." + " three" * 2_000


def test_main_text_keeps_short_sections_and_all_articles():
    # made-up pages
    long, short = "A long sentence, with marks. " * 40, "A short section, also with text."
    for tag in ("div", "section", "article"):
        page = f"<body><div><{tag}><p>{long}</p></{tag}><{tag}><p>{short}</p></{tag}></div></body>"
        assert main_text(page) == long + short


def test_noise_names_around_the_article_mean_nothing():
    # made-up pages
    text, reply = "A sentence, with marks. " * 9, "I like it, thanks. " * 30
    menu, replies = "<nav>Home</nav>", f'<div id="comments"><p>{reply}</p></div>'
    for page in (f'<div class="content has-sidebar"><article><p>{text}</p></article></div>',
                 f"<form>{menu}<div><p>{text}</p></div></form>",
                 f'<div class="has-sidebar"><article><p>{text}</p></article>{replies}</div>',
                 f"<div><p>{text}</p></div>{replies}"):
        assert main_text(f"<body>{menu}{page}</body>") == text.strip()


def test_measures_of_text(spark, odd_docs):
    text = " ".join(f"w{i % 9}" for i in range(20)) + "\nline #1\n\nline #1\n  \n  \nÜ%"
    docs = spark.createDataFrame([(1, text, 5)], "doc_id int, text string, n_words int")
    row = quality_rules.text_measures(docs).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (25, 54, 3, 1)
    assert row.n_repeat_words == 20
    odd = quality_rules.text_measures(odd_docs).orderBy("doc_id").collect()
    assert len(odd) == 10 and odd[1].n_words == 0


def test_cutoffs_reject_few_good_documents():
    assert math.isclose(quality_rules.binomial_tail(2, 10, 0.3), 0.3827827864)
    good, bad = np.zeros(101, np.int64), np.zeros(101, np.int64)
    good[:50], good[80], bad[60:] = 100, 3, 10
    cut = quality_rules.certified_cutoff(good, bad, 0.01, 0.01)
    assert 49 <= cut < 60
    assert quality_rules.certified_cutoff(good // 100, bad, 0.01, 0.01) == 100


def test_rows_of_small_and_missing_strata_meet_common_cutoffs(spark):
    # made-up labels: one large language, two small ones and rows without any
    rows = [(lang, value, label) for lang, n in (("xa", 3000), ("yb", 600), ("zc", 500), (None, 500))
            for value, label, times in ((0.1, 1, n), (0.9, 0, n // 10)) for _ in range(times)]
    measured = spark.createDataFrame(rows, "lang string, value double, label int")
    rules = [quality_rules.Rule("value", F.col("value"), 0, 1)]
    cutoffs = quality_rules.certified_cutoffs(measured, "lang", "label", rules, 0.004)
    assert {s for s, _ in cutoffs} == {"xa", None}
    new = measured.unionByName(spark.createDataFrame([("new", 0.9, 0)], measured.schema))
    kept = new.filter(quality_rules.passes(cutoffs, "lang", rules))
    assert kept.filter("label = 0").isEmpty() and kept.count() == 4600


def test_passages_of_the_benchmark(spark, odd_docs):
    item = "one two three four five six seven eight nine ten eleven twelve"
    tests = spark.createDataFrame([(1, item), (2, "Short, item!"), (None, None), (3, ""), (2, "same")],
                                  "item_id int, text string")
    docs = spark.createDataFrame([
        (1, f"before {item.upper()} after"), (2, "a SHORT item b"), (3, "short x item"), (4, None),
        (5, item.replace("one ", "").replace(" twelve", "")),
        (6, item.replace("five", "5"))], "doc_id int, text string")
    found = decontamination.find_passages(docs, tests)
    got = {r.doc_id: (r.n_words, r.hit, [(p.item_id, p.start, p.length) for p in r.passages])
           for r in found.withColumn("hit", decontamination.covered_words(F.col("passages")))
           .collect()}
    assert got == {1: (14, 12, [("1", 1, 12)]), 2: (4, 2, [("2", 1, 2)]), 3: (3, 0, []),
                   4: (0, 0, []), 5: (10, 10, [("1", 0, 10)]), 6: (12, 0, [])}
    long = spark.createDataFrame([(7, " ".join(f"w{i}" for i in range(40)))], "item_id int, text string")
    apart = spark.createDataFrame([(" ".join(f"w{i}" for i in [*range(25, 37), *range(3, 14)]),)],
                                  "text string")
    assert [(p.start, p.length) for p in
            decontamination.find_passages(apart, long).first().passages] == [(0, 12), (12, 11)]
    parts = decontamination.find_passages(docs, tests, part_bytes=20)
    assert parts.filter("size(passages) > 0").count() == 3
    left = decontamination.remove_contaminated(odd_docs, tests)
    assert left.columns == odd_docs.columns and left.count() == 9
    assert decontamination.remove_contaminated(docs, tests.limit(0)).count() == 6
