"""Tokenizers and text measures for review text.

Two word measures exist, and they differ on purpose:

* ``whitespace_tokens`` cuts text at every maximal run of ASCII white space
  (space, tab, newline, carriage return, form feed, vertical tab). Every piece
  is a token: a leading or trailing run yields an empty token, and an empty
  text is one empty token. Case and punctuation are kept. This is the tf-idf
  tokenizer.
* ``single_space_length`` counts the pieces between single space characters
  only; tabs and newlines do not split, doubled spaces add empty pieces and a
  null text counts as one space (length 2). This is the correlation job's
  review length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression: one maximal run of the six ASCII white-space characters.
WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"


def whitespace_tokens(text: Column) -> Column:
    """Array of the white-space separated pieces of ``text``; null stays null."""
    return F.split(text, WHITESPACE_RUN, -1)


def token_count(text: Column) -> Column:
    """Number of whitespace tokens; 0 for a null text."""
    return F.coalesce(F.size(whitespace_tokens(text)), F.lit(0))


def single_space_length(text: Column) -> Column:
    """Pieces between single spaces, a null text counted as one space."""
    return F.size(F.split(F.coalesce(text, F.lit(" ")), " ", -1))


def word_set(text: Column) -> Column:
    """Distinct lower-cased whitespace tokens of ``text`` without the empty token.

    Lower-casing the text before splitting gives the same tokens (no white
    space appears or disappears) without a per-token function.
    """
    return F.array_distinct(F.array_remove(whitespace_tokens(F.lower(text)), ""))


def normalize_spaces(value: Column) -> Column:
    """Trim outer white space, collapse inner runs to one space and lower-case.

    Null and empty results become null.
    """
    collapsed = F.trim(F.regexp_replace(value, WHITESPACE_RUN, " "))
    return F.nullif(F.lower(collapsed), F.lit(""))
