"""Tokenizers and token cleaners for prose lines.

Three tokenizers exist because three counting jobs split text differently:

* ``tokenize_split``: runs of ASCII whitespace; a line starting with whitespace
  gives a leading empty token, trailing empty tokens are dropped, so an empty
  line gives one empty token and an all-whitespace line gives none.
* ``tokenize_words``: maximal runs of characters other than space, tab, LF, CR
  and form feed; never an empty token (vertical tab is not a separator).
* ``tokenize_punct``: maximal runs of characters other than space, double
  quote, comma, parentheses and star.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, LF, vertical tab, form feed, CR.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Word characters for tokenize_words: anything but space, tab, LF, CR, form feed.
WORD_RUN = r"[^ \t\n\r\f]+"
# Token characters after clean_whitespace: anything but space, double quote,
# comma, parentheses and star.
PUNCT_TOKEN_RUN = r'[^ ",()*]+'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_split(line) -> Column:
    """Split at runs of ASCII whitespace with the leading/trailing empty-token rules."""
    line = _col(line)
    stripped = F.rtrim(line, F.lit(ASCII_WHITESPACE))
    return (F.when(line == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, ASCII_WHITESPACE_RUN)))


def tokenize_words(line) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_RUN), F.lit(0))


def letter_runs(line) -> Column:
    """Maximal runs of Unicode letters and combining marks."""
    return F.regexp_extract_all(_col(line), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def clean_whitespace(line) -> Column:
    """Delete every CR and turn every tab into a space."""
    # translate maps tab to space and deletes CR, which has no replacement.
    return F.translate(_col(line), "\t\r", " ")


def tokenize_punct(line) -> Column:
    """Maximal non-empty runs of characters other than space, '"', ',', '(', ')' and '*'."""
    return F.regexp_extract_all(_col(line), F.lit(PUNCT_TOKEN_RUN), F.lit(0))


def strip_non_letters(token) -> Column:
    """Delete every character that is not an ASCII letter."""
    return F.regexp_replace(_col(token), "[^A-Za-z]+", "")


def fold_case(text) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(_col(text))


def letters_only_line(line) -> Column:
    """A line with every non-letter deleted except the whitespace that separates tokens.

    Splitting the result at whitespace gives each ``tokenize_split`` token with
    ``strip_non_letters`` applied, minus tokens that become empty. Matching
    keywords this way cleans a line once instead of once per token.
    """
    return F.regexp_replace(_col(line), r"[^A-Za-z \t\n\x0B\f\r]+", "")


def is_blank(line) -> Column:
    """True for an empty line or one of ASCII whitespace only."""
    return F.rtrim(_col(line), F.lit(ASCII_WHITESPACE)) == ""
