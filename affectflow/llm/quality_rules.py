"""Line-first quality rules in Spark SQL expressions: drop bad lines, then documents that lose too much."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: The ends of sentences in many scripts.
STOPS = ".!?…。！？．｡؟۔।॥։።፧፨།༎။។៕"
#: A paragraph needs one of these somewhere: the end of a sentence or clause, or a letter of Thai or Lao, which write none.
SENTENCE_MARKS = rf"[{STOPS}:;؛\p{{IsThai}}\p{{IsLao}}]"
#: A paragraph goes on over line breaks until a blank line or a line that ends a sentence.
PARAGRAPH_ENDS = rf"\n(?:[\x20\x09-\x0D]*\n|(?<=[{STOPS}][\"'”’»)\]]{{0,3}}[\x20\x09\x0D]{{0,3}}\n))"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (r"(?i)all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|"
               r"enable javascript|javascript is (disabled|required)|skip to (main )?content|sign up for our newsletter|"
               r"subscribe to our newsletter|share (this )?on (facebook|twitter)|click here to|back to top|lorem ipsum")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in windows of three that occur twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _bound(ordered, lambda s: F.filter(
            s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])))
        places = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            F.size(F.array_distinct(places)))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_bound(windows, covered))


def _line_fails(line: Column) -> Column:
    """Navigation separators between the words, symbol noise, or page furniture."""
    n = F.regexp_count(line, F.lit(WORD))
    # The cheap test of each pair comes first, so clean lines never reach the counts.
    separated = line.rlike(r"[|»›•]") & (5 * F.regexp_count(line, F.lit(r"[|»›•]")) > n)
    noisy = line.rlike(SYMBOLS) & (5 * F.regexp_count(line, F.lit(SYMBOLS + "+")) > n)
    return separated | noisy | ((n < 40) & line.rlike(BOILERPLATE))


def quality_verdicts(docs: DataFrame, text_col: str = "text", least_words: int = 50, most_repeated: int = 50,
                     most_lost: int = 50) -> DataFrame:
    """``docs`` with counts, ``base_failed``, ``cleaned_text``, ``lost_chars`` and ``kept``.

    ``cleaned_text`` holds the lines that pass the line rules and belong to a paragraph with a
    sentence mark, as a sentence may run over several lines.  ``kept`` is false for documents
    with fewer than ``least_words`` words, with more than ``most_repeated`` percent of them in
    repeated three-word windows, or that lose more than ``most_lost`` percent of their characters
    to the line rules.  A null text counts as empty.  Columns of ``docs`` with the new names are
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = docs.withColumns({
        "_words": F.filter(F.split(text, BLANKS), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))})
    paragraphs = F.filter(F.split(text, PARAGRAPH_ENDS), lambda p: p.rlike("[.!?:;]") | p.rlike(SENTENCE_MARKS))
    good = F.flatten(F.transform(paragraphs, lambda p: F.filter(
        F.split(p, "\n"), lambda line: line.rlike(WORD) & ~_line_fails(line))))
    facts = facts.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _bound(F.col("_words"), _repeated_words).cast("long"),
        "cleaned_text": F.array_join(good, "\n"),
        "_chars": F.length(F.array_join("_lines", "\n"))})
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    lost = F.col("_chars") - F.length("cleaned_text")
    return (facts.withColumns({"base_failed": failed, "lost_chars": lost.cast("long")})
            .withColumn("kept", ~F.col("base_failed") & (100 * F.col("lost_chars") <= most_lost * F.col("_chars")))
            .drop("_words", "_lines", "_chars"))
