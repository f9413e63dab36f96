"""Text helpers with explicit case and whitespace handling."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WORD_DELIMITER_PATTERN = r"[^\p{L}\p{N}]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character. Null input returns false."""
    return F.coalesce(F.rlike(text, F.lit(r"\P{IsWhite_Space}")), F.lit(False))


def is_ascii(text: Column | str) -> Column:
    return F.length(text) == F.octet_length(text)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` would also convert the Kelvin sign to ``k``, so it is used only for pure ASCII text,
    where it is much faster than ``translate``.
    """
    return F.when(is_ascii(text), F.lower(text)).otherwise(translate_to_lower(text))


def translate_to_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters without the ``ascii_lower`` fast path, for text known not to be pure ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower_str(text: str) -> str:
    """Lowercase the ASCII letters in a Python string, such as a pattern, matching ``ascii_lower``."""
    return text.encode().lower().decode()


def build_alternation_regex(literals: Sequence[str]) -> str:
    """Build a regex that matches any of the literal strings. If there are none, the regex never matches."""
    return f"(?:{'|'.join(map(re.escape, literals))})" if literals else "(?!)"


def words(text: Column | str) -> Column:
    """Split text into distinct lowercase alphanumeric tokens, preserving order. Null input returns an empty array."""
    return F.array_except(
        F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_DELIMITER_PATTERN),
        F.array(F.lit("")),
    )


def repo_owner(repo_name: Column | str) -> Column:
    """Return the part of ``owner/repo`` before the first slash, or the whole string if there is no slash."""
    return F.substring_index(repo_name, "/", 1)


def is_repo_name(repo_name: Column | str) -> Column:
    """Return whether the name is a well-formed ``owner/repo``. Null input returns false."""
    return F.coalesce(
        F.rlike(repo_name, F.lit(r"^[A-Za-z0-9._-]+/[A-Za-z0-9._-]+\z")), F.lit(False)
    )


def is_bot(author: Column | str) -> Column:
    """Return whether the login belongs to a bot account."""
    return F.endswith(author, F.lit("[bot]"))
