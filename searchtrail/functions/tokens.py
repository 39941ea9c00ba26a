"""Tokenize log lines and extract fields by token pattern.

Tokens are delimited by ASCII whitespace, except that a bracketed or quoted span is a single token
regardless of its contents. Field extractors operate on the output of :func:`mask_spans`, where every
remaining token is whitespace-delimited, so each field needs only one regex search.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    trim,
    when,
)

# Free-text spans are enclosed in {}, [], <>, (), double quotes or single quotes. Nesting and escapes are unsupported.
_OPENING_DELIMITER = r"""[{\[<("']"""
_BRACED = r"\{[^}]*+\}"
_SPAN = _BRACED + r"""|\[[^\]]*+\]|<[^>]*+>|\([^)]*+\)|"[^"]*+"|'[^']*+'"""
_TOKEN = _SPAN + r"|\S++"
# A span can only start at a token boundary: after whitespace, after another span or at the start of the line.
_SPAN_TOKEN = rf"(?={_OPENING_DELIMITER})(?:\G|(?<=\s))(?:{_SPAN})"


@dataclass(frozen=True)
class TokenShapes:
    """Java regex patterns for search IDs and document IDs. Each must match a whole token."""

    search_id: str = r"[-\d]\d{3,}+"
    document: str = r"[A-Za-z]\w*_\d++"


STANDARD_SHAPES = TokenShapes()
# The legacy reports only recognise document IDs that have a digit before the underscore.
LEGACY_SHAPES = TokenShapes(document=r"\w+\d_++\d++")


def tokenize(line: Column) -> Column:
    """Split a line into tokens, in order. Spans keep their delimiters."""
    return regexp_extract_all(line, lit(_TOKEN), 0)


def first_token(line: Column) -> Column:
    """Return the first token of a line, or null if the line is blank."""
    return regexp_substr(line, lit(_TOKEN))


def mask_spans(line: Column) -> Column:
    """Replace every bracketed or quoted token with a space."""
    return when(
        line.rlike(_OPENING_DELIMITER), regexp_replace(line, _SPAN_TOKEN, " ")
    ).otherwise(line)


def first_match(masked_line: Column, pattern: str) -> Column:
    """Return the first token of a masked line that fully matches ``pattern``, or null."""
    return regexp_substr(masked_line, lit(_whole_token_pattern(pattern)))


def first_match_or_empty(masked_line: Column, pattern: str) -> Column:
    """Like :func:`first_match`, but return an empty string if nothing matches.

    Inside a lambda, Spark would evaluate the regex twice to produce the null.
    """
    return regexp_extract(masked_line, _whole_token_pattern(pattern), 0)


def all_matches(masked_line: Column, pattern: str) -> Column:
    """Return all tokens of a masked line that fully match ``pattern``, preserving order and duplicates."""
    return regexp_extract_all(masked_line, lit(_whole_token_pattern(pattern)), 0)


def any_word_pattern(words: Sequence[str]) -> str:
    """Build a pattern that matches any of the given words. The words are not regex-escaped."""
    return "|".join(words)


def first_braced_token(line: Column) -> Column:
    """Return the first complete ``{...}`` token of a line, or null."""
    braced_or_empty = regexp_extract_all(line, lit(f"({_BRACED})|{_TOKEN}"), 1)
    return get(array_remove(braced_or_empty, ""), 0)


def normalize_query(braced: Column) -> Column:
    """Strip the braces from a ``{...}`` token, lowercase it and normalize whitespace. Return null if empty."""
    collapsed = regexp_replace(braced, r"\A\{\s*+|\s*+\}\z|\s++", " ")
    return nullif(lower(trim(collapsed)), lit(""))


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace. Non-breaking spaces are preserved."""
    return btrim(text, lit(" \t\n\x0b\f\r"))


def document_base(doc_id: Column) -> Column:
    """Return a document's collection: its ID without the final underscores and numeric suffix."""
    return regexp_replace(doc_id, r"_++\d++\z", "")


def pack(tokens: Column | str) -> Column:
    """Join one or more tokens with newlines. The string is much smaller to shuffle than an array or separate rows."""
    return array_join(tokens, "\n")


def unpack_tokens(packed: Column | str) -> Column:
    """Split the output of :func:`pack` back into an array of tokens."""
    return split(packed, "\n")


def _whole_token_pattern(pattern: str) -> str:
    return rf"(?<!\S)(?:{pattern})(?!\S)"
