"""Quoting, file names, N-literals and LIKE patterns on small built rows."""

import re

from pyspark.sql import functions as F

from stratasnap.functions import text


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v"))).first()[0]


def test_quoting_doubles_closing_brackets(spark):
    assert _one(spark, text.q, "a]b") == "[a]]b]"
    assert _one(spark, text.q, None) is None


def test_clean_file_name_replaces_nine_characters(spark):
    assert _one(spark, text.clean_file_name, 'a\\b/c:d*e?f"g<h>i|j') == "a_b_c_d_e_f_g_h_i_j"


def test_single_line_splices_every_line_break(spark):
    got = _one(spark, text.single_line_literal, "it's\r\na\rb\nc")
    assert got == ("N'it''s' + NCHAR(13) + NCHAR(10) + N'a' + NCHAR(13) + N'b'"
                   " + NCHAR(10) + N'c'")
    assert "\r" not in got and "\n" not in got
    assert _one(spark, text.single_line_literal, None) == "NULL"
    assert _one(spark, text.single_line_literal, "") == "N''"


def test_batch_safe_splices_only_around_go_lines(spark):
    assert _one(spark, text.batch_safe_literal, "a\r\nb") == "N'a\r\nb'"
    assert _one(spark, text.batch_safe_literal, "a\r\n  \tgo\r\nb") == \
        "N'a' + NCHAR(13) + NCHAR(10) + N'  \tgo' + NCHAR(13) + NCHAR(10) + N'b'"
    # GOTO is a word of its own, not the separator.
    assert _one(spark, text.batch_safe_literal, "x\nGOTO y") == "N'x\nGOTO y'"
    assert _one(spark, text.batch_safe_literal, "GO") == "N'GO'"
    assert _one(spark, text.batch_safe_literal, None) == "NULL"


def test_plain_keeps_null_and_breaks(spark):
    assert _one(spark, text.n_literal, None) is None
    assert _one(spark, text.n_literal, "a\nb'") == "N'a\nb'''"


def test_trim_module_strips_tabs_and_line_breaks(spark):
    assert _one(spark, text.trim_module, " \t\r\nCREATE VIEW v\r\n\t ") == "CREATE VIEW v"


def _like_brute(pattern, name):
    """Brute-force matcher: walk the pattern, trying every split for %."""
    name, pattern = name.lower(), pattern.lower()
    tokens = []
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "[" and "]" in pattern[i + 1:]:
            j = pattern.index("]", i + 1)
            tokens.append(("set", pattern[i + 1:j]))
            i = j + 1
            continue
        tokens.append(("any",) if c == "_" else ("run",) if c == "%" else ("lit", c))
        i += 1

    def match(ti, si):
        if ti == len(tokens):
            return si == len(name)
        tok = tokens[ti]
        if tok[0] == "run":
            return any(match(ti + 1, k) for k in range(si, len(name) + 1))
        if si == len(name):
            return False
        ch = name[si]
        ok = (tok[0] == "any" or (tok[0] == "lit" and tok[1] == ch)
              or (tok[0] == "set" and ch in tok[1]))
        return ok and match(ti + 1, si + 1)
    return match(0, 0)


def test_like_patterns_match_a_brute_force_matcher():
    patterns = ["ETL - %", "Nightly[_]%", "Archive 100[%]%", "ops.%", "a_c", "%x%"]
    names = ["ETL - load", "etl - x", "ETL -", "Nightly_run", "NightlyXrun", "Archive 100%a",
             "Archive 1000", "ops.a", "opsXa", "abc", "ac", "xx", "", "a.c", "Sync [x"]
    for p in patterns:
        rx = re.compile(text.like_to_regex(p).replace("(?is)", ""), re.I | re.S)
        for n in names:
            assert bool(rx.match(n)) == _like_brute(p, n), (p, n)
