"""Column expressions for cleaning lines and splitting them into words.

Two tokenizers are used on purpose and must not be merged:

* Tokenizer A (word-length statistics) splits first and lowercases each
  piece; backslash is a delimiter, carriage return and vertical tab are not,
  and only words starting with a-z are kept.
* Tokenizer B (term frequency) lowercases the whole line first and splits on a
  set that includes CR and VT but not backslash; every non-empty piece is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of tokenizer A, as a Java regex class: space, tab, line feed,
# form feed and  * $ & # / " ' \ , . : ; ? ! [ ] ( ) { } < > ~ _ -
WORD_DELIMITERS_A = r"""[ \t\n\f*$&#/"'\\,.:;?!\[\](){}<>~_-]+"""

# Delimiters of tokenizer B: space, tab, line feed, vertical tab, form feed,
# carriage return and  * $ & # / " ' , . : ; ? ! [ ] ( ) { } < > ~ _ -
# (backslash is not a delimiter).
TERM_DELIMITERS_B = r"""[ \t\n\x0B\f\r*$&#/"',.:;?!\[\](){}<>~_-]+"""

# Line endings used to split a multi-line text into lines.
LINE_BREAKS = r"\r\n|\r|\n"

# Field separators of the edge, link and set feeds: runs of space, tab, VT,
# FF, CR or LF.
FIELD_SEPARATORS = r"[ \t\x0B\f\r\n]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_residue(line) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(col_of(line), r"\A\uFEFF", "")
    return F.regexp_replace(no_bom, r"\r\z", "")


def split_lines(text) -> Column:
    """Array of the lines of a multi-line text (CR LF, CR or LF); keeps empty lines."""
    return F.split(col_of(text), LINE_BREAKS, -1)


def pieces_a(line) -> Column:
    """Raw pieces of a line under tokenizer A (not yet lowercased or filtered)."""
    return F.split(col_of(line), WORD_DELIMITERS_A, -1)


def is_kept_word(word) -> Column:
    """True when a lowercased piece starts with a-z.

    Strings compare by UTF-8 bytes, so ``'a' <= w < '{'`` tests the first
    character without a regex.
    """
    w = col_of(word)
    return (w >= F.lit("a")) & (w < F.lit("{"))


def kept_words_a(line) -> Column:
    """Array of the kept, lowercased words of a line under tokenizer A, in order."""
    lowered = F.transform(pieces_a(line), lambda p: F.lower(p))
    return F.filter(lowered, lambda w: is_kept_word(w))


def terms_b(line) -> Column:
    """Array of the distinct terms of a line under tokenizer B."""
    pieces = F.split(F.lower(col_of(line)), TERM_DELIMITERS_B, -1)
    return F.array_distinct(F.array_remove(pieces, ""))


def pieces_b(text) -> Column:
    """All non-empty pieces of a text under tokenizer B, in order (repeats kept)."""
    return F.array_remove(F.split(F.lower(col_of(text)), TERM_DELIMITERS_B, -1), "")


def first_letter(word) -> Column:
    return F.substring(col_of(word), 1, 1)


def word_length(word) -> Column:
    """Length in code points."""
    return F.length(col_of(word))


def is_blank_text(line) -> Column:
    """True for an empty line or one made only of feed separators."""
    return F.regexp_replace(col_of(line), FIELD_SEPARATORS, "") == F.lit("")
