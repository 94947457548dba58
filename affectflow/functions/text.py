"""Text cleaning as Spark Column expressions.

Everything here runs JVM-side inside whole-stage code generation, except the
Unicode compatibility normalisation (NFKC), which Spark SQL lacks and which runs
as an Arrow-batched pandas UDF that only touches non-ASCII strings.

Whitespace follows Python's ``str.isspace`` set so that cleaned text agrees
with what Python-based tools produce; Java's ``\\s`` covers only six characters.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python's 29 whitespace characters (str.isspace): tab, LF, VT, FF, CR,
# U+001C-U+001F, space, U+0085, and the Unicode space separators.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character-class body.
WS_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# A web address: 'http' or 'www.' followed by non-whitespace, no word boundary.
URL_PATTERN = r"(?:http|www\.)[^" + WS_CLASS + r"]+"
# An HTML-like tag: '<', anything but '>' or LF, then '>'.
TAG_PATTERN = r"<[^>\n]*>"
# Emojis in four Unicode blocks: emoticons, symbols and pictographs,
# transport and map symbols, regional indicators.
EMOJI_PATTERN = (
    r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+"
)
# Lexicon token: a maximal run of Unicode letters, case kept.
LETTER_RUN = r"\p{L}+"
# TF-IDF term: a maximal run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Word-or-punctuation tokens: runs of word characters, or any other single
# non-whitespace code point.
WORD_OR_MARK = r"[\p{L}\p{N}\p{M}_]+|[^\p{L}\p{N}\p{M}_" + WS_CLASS + r"]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove Python whitespace from both ends."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def prepare_text(c) -> Column:
    """Text as a non-NULL string without surrounding whitespace."""
    return py_strip(F.coalesce(_col(c), F.lit("")))


def is_blank(c) -> Column:
    """True when the text is NULL-free but empty or only whitespace."""
    return F.length(py_strip(_col(c))) == 0


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode compatibility composition (NFKC); ASCII strings pass unchanged."""
    return s.map(
        lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFKC", t)
    )


def normalize_text(c) -> Column:
    """NFKC(strip(lower(text))), NULL read as empty."""
    return nfkc(py_strip(F.lower(F.coalesce(_col(c), F.lit("")))))


def strip_urls(c) -> Column:
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_html_tags(c) -> Column:
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_emojis(c) -> Column:
    return F.regexp_replace(_col(c), EMOJI_PATTERN, "")


def keep_letters(c) -> Column:
    """Each run of non-ASCII-letters becomes one space; ends trimmed."""
    return F.btrim(F.regexp_replace(_col(c), r"[^a-zA-Z]+", " "), F.lit(" "))


def remove_noise(c, remove_emojis: bool = False) -> Column:
    """URLs, then tags, then optionally emojis, then letters only."""
    out = strip_html_tags(strip_urls(c))
    if remove_emojis:
        out = strip_emojis(out)
    return keep_letters(out)


def split_spaces(c) -> Column:
    """Split cleaned text on single spaces; the empty string gives no tokens."""
    c = _col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def word_tokens(c) -> Column:
    """Word and punctuation tokens of a text, in order (whitespace separates)."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_OR_MARK), 0)


def letter_runs(c) -> Column:
    """Case-kept runs of Unicode letters: the lexicon's tokens."""
    return F.regexp_extract_all(_col(c), F.lit(LETTER_RUN), 0)


def whitespace_pieces(c) -> Column:
    """Pieces between runs of Python whitespace, empty pieces dropped."""
    parts = F.split(_col(c), "[" + WS_CLASS + "]+")
    return F.filter(parts, lambda x: x != "")


def code_points(c) -> Column:
    """Length in Unicode code points (Spark's length counts code points)."""
    return F.length(_col(c))
