"""Quality rules whose cutoffs are certified on labelled documents.

``text_measures`` counts what the rules need over whole texts.
``certified_cutoffs`` then picks, for each stratum (a language, say) and
rule, a cutoff that rejects few good documents: the number of good labelled
documents above a cutoff is tested with the exact binomial tail against the
allowed share. Cutoffs are tested from loose to strict until one fails, which
needs no correction; strata and rules share the error level between them
(Bonferroni). So with probability ``1 - error``, no stratum loses more than
``max_rejected`` of its good documents. Of the certified cutoffs, the one
that separates bad from good best is used. Strata with too few labels to
certify anything, and rows without a stratum, form one stratum together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratasnap.llm import texts
from stratasnap.llm.words import (
    BETWEEN_SPACES, LINES, byte_table, mix, ngrams, split_words, sums_by_text,
)

SYMBOLS = byte_table(b"#*$%&|<>").astype(bool)
WINDOW = 8
MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, "
            "n_dup_lines bigint, n_repeat_words bigint")


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose value lies above a cutoff on a grid from ``low`` to ``high``."""

    name: str
    value: Column
    low: float
    high: float
    steps: int = 200

    def step(self) -> Column:
        """The value's place on the grid; a missing value never exceeds a cutoff."""
        place = F.floor((self.value - self.low) / (self.high - self.low) * self.steps)
        return F.coalesce(F.least(F.greatest(place, F.lit(0)), F.lit(self.steps)),
                          F.lit(0)).cast("int")


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.when(F.col(whole) > 0, F.col(whole))


def default_rules() -> list[Rule]:
    return [Rule("symbols_per_word", share("n_symbols", "n_words"), 0, 2),
            Rule("duplicate_lines", share("n_dup_lines", "n_lines"), 0, 1),
            Rule("repeated_words", share("n_repeat_words", "n_words"), 0, 1),
            Rule("long_words", share("word_chars", "n_words"), 4, 24),
            Rule("short_words", -share("word_chars", "n_words"), -8, 0)]


def text_measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append counts over each whole text; null and empty texts count 0 everywhere.

    ``word_chars``: code points in words. ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier line. ``n_repeat_words``:
    words inside runs of eight words that stand in the text twice or more.
    """
    return texts.map_texts(docs, text, MEASURES, lambda: _measure, keep)


def _measure(column: pa.Array) -> list:
    data, offsets = texts.utf8_bytes(column)
    words = split_words(data, offsets, BETWEEN_SPACES)
    first_bytes = (BETWEEN_SPACES[data] == 1) & ((data & 0xC0) != 0x80)
    lines = split_words(data, offsets, LINES)
    with_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_doc, line_hash = lines.doc[with_word], lines.hash[with_word]
    n_lines = np.bincount(line_doc, minlength=len(words.counts))
    distinct = np.unique(np.stack([line_doc.astype(np.uint64), line_hash]), axis=1)[0] \
        if len(line_doc) else line_doc
    n_distinct = np.bincount(distinct.astype(np.int64), minlength=len(words.counts))
    return [words.counts.astype(np.int64), sums_by_text(first_bytes, offsets),
            sums_by_text(SYMBOLS[data], offsets), n_lines, n_lines - n_distinct,
            sums_by_text(_repeated(words), words.first)]


def _repeated(words) -> np.ndarray:
    """Whether each word lies in a window of words that its text has twice or more."""
    windows, at = ngrams(words, WINDOW)
    keys = mix(windows + words.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    depth = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(depth, at[twice], 1)
    np.add.at(depth, at[twice] + WINDOW, -1)
    return np.cumsum(depth)[:-1] > 0


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exact."""
    if k >= n:
        return 1.0
    i = np.arange(k + 1)
    log_choose = np.concatenate([[0.0], np.cumsum(np.log((n - i[:-1]) / (i[:-1] + 1)))])
    terms = log_choose + i * math.log(p) + (n - i) * math.log1p(-p)
    return float(min(1.0, np.exp(terms - terms.max()).sum() * math.exp(terms.max())))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, allowed: float, error: float) -> int:
    """The grid step above which to reject, given counts of documents at each step."""
    n, n_bad = int(good.sum()), max(1, int(bad.sum()))
    best, best_gain = len(good) - 1, 0.0
    for step in range(len(good) - 1, -1, -1):
        k = int(good[step + 1:].sum())
        if not n or binomial_tail(k, n, allowed) > error:
            break
        gain = bad[step + 1:].sum() / n_bad - k / n
        if gain > best_gain:
            best, best_gain = step, gain
    return best


def strata_of_their_own(good: list[tuple[str, int]], total: int, n_rules: int, allowed: float,
                        error: float) -> list[str]:
    """The most strata that can be certified apart while all others together still can.

    ``good`` has the good labels of each stratum, most first; ``total``
    counts those of all rows.
    """
    for k in range(len(good), 0, -1):
        fewest = min(good[k - 1][1], total - sum(n for _, n in good[:k]))
        if binomial_tail(0, fewest, allowed) <= error / ((k + 1) * n_rules):
            return [name for name, _ in good[:k]]
    return []


def certified_cutoffs(measured: DataFrame, stratum: str, label: str, rules: list[Rule],
                      max_rejected: float = 0.02, error: float = 0.05,
                      max_strata: int = 64) -> dict[tuple[str | None, str], int]:
    """Cutoffs by (stratum, rule) from rows with measures and a 0/1 label (1: good).

    The driver gets counts only. At most ``max_strata`` strata get cutoffs of
    their own; those under ``None`` hold for all other rows.
    """
    labelled = measured.filter(F.col(label).isNotNull())
    is_good, allowed = labelled.filter(F.col(label) == 1), max_rejected / len(rules)
    good = (is_good.filter(F.col(stratum).isNotNull()).groupBy(stratum).count()
            .orderBy(F.desc("count"), stratum).limit(max_strata).collect())
    own = strata_of_their_own([(r[0], r[1]) for r in good], is_good.count(), len(rules), allowed,
                              error)
    steps = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), r.step().alias("step"))
                                for r in rules])).alias("at")
    name = F.when(F.col(stratum).isin(own), F.col(stratum)).alias("stratum")
    counts = (labelled.select(name, F.col(label).alias("label"), steps)
              .groupBy("stratum", "at.rule", "at.step", "label").count().collect())
    tables = {(s, r.name): np.zeros((2, r.steps + 1), np.int64) for s in [*own, None] for r in rules}
    for s, rule, step, label_value, n in counts:
        tables[s, rule][int(label_value == 1), step] += n
    return {key: certified_cutoff(t[1], t[0], allowed, error / len(tables))
            for key, t in tables.items()}


def passes(cutoffs: dict[tuple[str | None, str], int], stratum: str, rules: list[Rule]) -> Column:
    """True if no rule rejects the row; rows without cutoffs of their stratum meet the common ones."""
    passed = F.lit(True)
    for rule in rules:
        limit = F.lit(cutoffs.get((None, rule.name), rule.steps))
        for (value, name), cut in cutoffs.items():
            if name == rule.name and value is not None:
                limit = F.when(F.col(stratum) == value, cut).otherwise(limit)
        passed = passed & (rule.step() <= limit)
    return passed
