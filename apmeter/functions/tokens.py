"""Parsing of composite user ids: ``<prefix>_<name>_<number>``.

The id is split on a delimiter (a regular expression, ``_`` by default)
after trailing delimiters are removed, so ``a_b_`` has two tokens while inner
empty tokens such as the middle one of ``a__1`` are kept as empty strings.
Token positions are 0-based; a missing token is NULL.  Later tokens are
ignored, so a prefix that itself contains the delimiter shifts the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_id_tokens(user_id: Column | str, delimiter: str = DELIMITER) -> Column:
    """Array of tokens of ``user_id`` (NULL for a NULL id)."""
    stripped = F.regexp_replace(_col(user_id), f"(?:{delimiter})+$", "")
    return F.split(stripped, delimiter, -1)


def token(user_id: Column | str, position: int, delimiter: str = DELIMITER) -> Column:
    """Token at a 0-based position, NULL when the id is NULL or too short."""
    return F.get(user_id_tokens(user_id, delimiter), position)


def _resolved(user_id: Column | str, value: Column, delimiter: str) -> Column:
    # An id resolves only when it has at least three tokens.
    return F.when(F.size(user_id_tokens(user_id, delimiter)) >= 3, value)


def prefix_token(user_id: Column | str, delimiter: str = DELIMITER) -> Column:
    return token(user_id, 0, delimiter)


def name_token(user_id: Column | str, delimiter: str = DELIMITER) -> Column:
    return token(user_id, 1, delimiter)


def number_token(user_id: Column | str, delimiter: str = DELIMITER) -> Column:
    """The stable user number: token 2, kept as text (``007`` is not ``7``)."""
    return token(user_id, 2, delimiter)


def normalized_number(user_id: Column | str, delimiter: str = DELIMITER) -> Column:
    """User number trimmed of white space; leading zeros stay."""
    return F.trim(number_token(user_id, delimiter))


def group_key(user_id: Column | str, delimiter: str = DELIMITER) -> Column:
    """``<token 0>_<token 2>``; NULL unless the id has three tokens.

    ``concat`` (not ``concat_ws``) so that a NULL token cannot be hidden.
    """
    tokens = user_id_tokens(user_id, delimiter)
    return _resolved(user_id, F.concat(F.get(tokens, 0), F.lit("_"), F.get(tokens, 2)), delimiter)
