"""Column expressions for cleaning source text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    isnotnull,
    lit,
    ltrim,
    nullif,
    replace,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The 25 code points that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    "\N{EN QUAD}\N{EM QUAD}\N{EN SPACE}\N{EM SPACE}\N{THREE-PER-EM SPACE}\N{FOUR-PER-EM SPACE}"
    "\N{SIX-PER-EM SPACE}\N{FIGURE SPACE}\N{PUNCTUATION SPACE}\N{THIN SPACE}\N{HAIR SPACE}"
    "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def clean(text: Column) -> Column:
    """Return the first non-empty line, trimmed, or null if there is none."""
    line = first_line_or_empty(text)
    return when(_is_clean(text), text).when(
        _strip_leading_newlines(text) != "", trim(line)
    )


def clean_paragraph(text: Column) -> Column:
    """Join all lines with spaces and trim the result."""
    return when(_is_clean(text), text).otherwise(
        trim(replace(text, lit("\n"), lit(" ")))
    )


def first_line(text: Column | str) -> Column:
    """Return the first non-empty line, or null if there is none. Only LF terminates a line."""
    return when(_strip_leading_newlines(text) != "", first_line_or_empty(text))


def first_line_or_empty(text: Column | str) -> Column:
    """Like `first_line`, but return an empty string if there is no non-empty line."""
    return substring_index(_strip_leading_newlines(text), "\n", 1)


def has_line(text: Column | str) -> Column:
    """Check whether the text contains anything other than line feeds. Never returns null."""
    return isnotnull(text) & (_strip_leading_newlines(text) != "")


def trim(text: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends; Spark's `trim` only strips spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, for comparing long texts without shuffling them."""
    return unhex(sha2(text, 256))


def _strip_leading_newlines(text: Column | str) -> Column:
    return ltrim(text, lit("\n"))


def _is_clean(text: Column) -> Column:
    """Check for the common fast path: a single line with visible ASCII at both ends."""
    last_byte = substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(b"!", b"~") & ~text.contains("\n")
