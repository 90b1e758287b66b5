"""Column expressions for quoting, file names and N-quoted literals.

Every function here returns a Spark ``Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRLF = "\r\n"

# The nine characters a file name may not hold on common file systems:
# backslash, slash, colon, star, question mark, double quote, less-than,
# greater-than and vertical bar. Each becomes an underscore.
FILE_UNSAFE_CHARS = '\\/:*?"<>|'

# A line that, after spaces and tabs, is the batch separator word GO.
GO_LINE_PATTERN = r"(^|[\r\n])[ \t]*[Gg][Oo]([ \t\r\n]|$)"

# Whitespace removed around module definitions: space, tab, CR, LF.
MODULE_TRIM_CHARS = " \t\r\n"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit(v) -> Column:
    return F.lit(v)


def q(c: str | Column) -> Column:
    """Bracket-quote an identifier, doubling any closing bracket."""
    return F.concat(F.lit("["), F.replace(col(c), F.lit("]"), F.lit("]]")), F.lit("]"))


def qq(schema: str | Column, name: str | Column) -> Column:
    """``[schema].[name]``, or ``[name]`` when the schema is NULL."""
    s, n = col(schema), col(name)
    return F.when(s.isNull(), q(n)).otherwise(F.concat(q(s), F.lit("."), q(n)))


def clean_file_name(c: str | Column) -> Column:
    """Replace the nine file-system characters by underscores."""
    return F.translate(col(c), FILE_UNSAFE_CHARS, "_" * len(FILE_UNSAFE_CHARS))


def quote_doubled(c: str | Column) -> Column:
    return F.replace(col(c), F.lit("'"), F.lit("''"))


def n_literal(c: str | Column) -> Column:
    """``N'...'`` with quotes doubled; NULL stays NULL; line breaks stay raw."""
    return F.concat(F.lit("N'"), quote_doubled(c), F.lit("'"))


def _splice_line_breaks(c: Column) -> Column:
    c = F.replace(c, F.lit("\r\n"), F.lit("' + NCHAR(13) + NCHAR(10) + N'"))
    c = F.replace(c, F.lit("\r"), F.lit("' + NCHAR(13) + N'"))
    return F.replace(c, F.lit("\n"), F.lit("' + NCHAR(10) + N'"))


def single_line_literal(c: str | Column) -> Column:
    """N-quoted literal without raw line breaks; NULL becomes the word NULL."""
    body = _splice_line_breaks(quote_doubled(c))
    return F.coalesce(F.concat(F.lit("N'"), body, F.lit("'")), F.lit("NULL"))


def has_go_line(c: str | Column) -> Column:
    return col(c).rlike(GO_LINE_PATTERN)


def batch_safe_literal(c: str | Column) -> Column:
    """Raw multi-line literal unless a line would read as the GO separator."""
    c = col(c)
    return (
        F.when(c.isNull(), F.lit("NULL"))
        .when(has_go_line(c), single_line_literal(c))
        .otherwise(n_literal(c))
    )


def encode_text(c: str | Column, mode: str) -> Column:
    if mode == "single_line":
        return single_line_literal(c)
    if mode == "batch_safe":
        return batch_safe_literal(c)
    if mode == "plain":
        return n_literal(c)
    raise ValueError(f"unknown text mode {mode!r}")


def trim_module(c: str | Column) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(col(c), F.lit(MODULE_TRIM_CHARS))


def normalise_line_ends(c: str | Column) -> Column:
    """CRLF, then lone CR, become LF."""
    return F.replace(F.replace(col(c), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def to_crlf(c: str | Column) -> Column:
    """Every line end (CRLF, CR or LF) becomes CRLF."""
    return F.replace(normalise_line_ends(c), F.lit("\n"), F.lit(CRLF))


def header(kind: str | Column, name: str | Column) -> Column:
    """Comment lines naming a file's kind and object, with no time stamp."""
    k = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(
        F.lit("-- "), k, F.lit(": "), col(name), F.lit(CRLF),
        F.lit("-- Scripted deterministically; no time stamp."), F.lit(CRLF),
        F.lit(CRLF),
    )


def ordered_join(value: Column, order: list[Column], sep: str) -> Column:
    """Aggregate: join ``value`` over the group in ``order``; NULL values skipped.

    Sorts a collected array of structs, so ties are broken by the value
    itself and the result is the same under any partitioning.
    """
    fields = [o.alias(f"k{i}") for i, o in enumerate(order)] + [value.alias("v")]
    arr = F.sort_array(F.collect_list(F.struct(*fields)))
    return F.array_join(F.transform(arr, lambda s: s["v"]), sep)


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern (%, _, [set]) into an anchored Java regex.

    Matching ignores case and covers the whole text.
    """
    out = []
    i = 0
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1:j]
                neg = body.startswith("^")
                if neg:
                    body = body[1:]
                parts = []
                for k, b in enumerate(body):
                    if b == "-" and 0 < k < len(body) - 1:
                        parts.append("-")
                    elif b.isalnum():
                        parts.append(b)
                    else:
                        parts.append("\\" + b)
                out.append("[" + ("^" if neg else "") + "".join(parts) + "]")
                i = j
        elif ch.isalnum() or ch == " ":
            out.append(ch)
        else:
            out.append("\\" + ch)
        i += 1
    return "(?is)^" + "".join(out) + "$"
