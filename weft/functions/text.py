"""Tokens of a text line and decoding of raw message bytes.

Lines are split on every single space (U+0020). Nothing is trimmed or folded:
tabs, carriage returns, ideographic spaces, punctuation and case stay inside
tokens. Leading and doubled spaces give the empty token ''. Trailing empty
tokens are dropped, so a space-only line has no tokens, while an empty line
has exactly one token, ''. This is how the JVM's ``String.split`` behaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Array of the line's tokens (see module docstring)."""
    stripped = F.rtrim(line)  # Spark trims U+0020 only
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def escape_line(text: Column) -> Column:
    """Text on one line: a line feed becomes ``\\n`` and a backslash is doubled."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_line(line: Column) -> Column:
    """The text that ``escape_line`` was given."""
    pieces = F.split(line, r"\\\\", -1)
    return F.array_join(F.transform(pieces, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")
