"""Text preparation as native Spark expressions.

Each step is a regular expression in Java's dialect that reproduces the
behaviour of the cleaning rules on Unicode text:

1. lowercase;
2. delete the literal ``{html}`` and every ``<...>`` span that contains no
   ``>`` and no newline;
3. delete ``http`` and the run of non-white-space characters after it;
4. delete ASCII digits;
5. split into maximal runs of Unicode letters, digits and underscore;
6. drop tokens shorter than three characters and stop words.

Deletions insert nothing, so neighbouring words may fuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag: '<', then anything but '>' or a newline, then '>'.
TAG_PATTERN = r"<[^>\n]*>"
# 'http' and the following non-white-space run.  White space is the set that
# Unicode-aware regex engines call \s: ASCII controls \t..\r, the separators
# \x1c..\x1f, NEL and every Unicode space, line or paragraph separator (\p{Z}).
URL_PATTERN = r"http[^\t-\r\x1c-\x1f\x85\p{Z}]+"
DIGIT_PATTERN = r"[0-9]+"
# Maximal runs of Unicode letters, digits and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Maximal runs of characters of the Latin script.
LATIN_WORD_PATTERN = r"\p{IsLatin}+"


def lower_text(c: Column) -> Column:
    return F.lower(c)


def strip_markup(c: Column) -> Column:
    return F.regexp_replace(F.replace(c, F.lit("{html}"), F.lit("")), TAG_PATTERN, "")


def strip_urls(c: Column) -> Column:
    return F.regexp_replace(c, URL_PATTERN, "")


def strip_digits(c: Column) -> Column:
    return F.regexp_replace(c, DIGIT_PATTERN, "")


def tokenize(c: Column, latin_only: bool = False) -> Column:
    pattern = LATIN_WORD_PATTERN if latin_only else WORD_PATTERN
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def filter_tokens(tokens: Column, stop_words: Sequence[str] = (), min_len: int = 3) -> Column:
    """Keep tokens of at least ``min_len`` characters that are not stop words.

    The stop words become one ``IN`` list, which the optimizer turns into a
    hash-set lookup evaluated in the JVM: no shuffle, no Python worker, and
    no linear scan of the list per token.  Callers bound the list's size
    (see ``operators.text.word_list``).
    """
    stops = sorted(set(stop_words))

    def keep(t: Column) -> Column:
        ok = F.length(t) >= min_len
        if stops:
            ok = ok & ~t.isin(stops)
        return ok

    return F.filter(tokens, keep)


def prepared_tokens(
    c: Column,
    stop_words: Sequence[str] = (),
    latin_only: bool = False,
    null_as: str | None = None,
    min_len: int = 3,
) -> Column:
    """Steps 1 to 6: the filtered token list of a text column."""
    if null_as is not None:
        c = F.coalesce(c, F.lit(null_as))
    text = strip_digits(strip_urls(strip_markup(lower_text(c))))
    return filter_tokens(tokenize(text, latin_only), stop_words, min_len)


def clean_text_column(
    c: Column,
    stop_words: Sequence[str] = (),
    latin_only: bool = False,
    null_as: str | None = None,
    min_len: int = 3,
) -> Column:
    """The cleaned text: the filtered tokens joined by single spaces.

    Null text stays null unless ``null_as`` names a replacement; text without
    surviving tokens becomes the empty string.
    """
    return F.array_join(prepared_tokens(c, stop_words, latin_only, null_as, min_len), " ")
