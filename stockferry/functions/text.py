"""Expressions for cleaning text and normalizing it for comparison."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive ranges of whitespace code points. Spark's `trim` only removes U+0020.
_WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(
    chr(code_point)
    for first, last in _WHITESPACE_RANGES
    for code_point in range(first, last + 1)
)

# The same characters as a regex class. Matching the Unicode property is several times faster than an explicit list.
_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(value) if isinstance(value, str) else value


def strip(column: str) -> Column:
    """Trim leading and trailing whitespace from the named column.

    Trimming by a character set is slow, and nearly all values start and end with a visible ASCII character, so a fast
    path checks the first and last bytes and returns those values unchanged.
    """
    quoted = f"`{column}`"
    is_trimmed = f"{quoted} BETWEEN '!' AND '~' AND substring(binary({quoted}), -1) BETWEEN X'21' AND X'7E'"
    return F.expr(f"if({is_trimmed}, {quoted}, btrim({quoted}, '{WHITESPACE}'))")


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_case(text: Column | str) -> Column:
    """Lowercase text using locale-independent Unicode rules.

    Plain `lower` uses the executor's locale, in which 'I' may not map to 'i'.
    """
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def slugify(column: str) -> Column:
    """Trim, lowercase and replace each space with a hyphen. Punctuation is kept and repeats are not collapsed."""
    return lower_case(F.replace(strip(column), F.lit(" "), F.lit("-")))


def lower_without_whitespace(text: Column | str) -> Column:
    """Lowercase text and remove all whitespace."""
    return F.regexp_replace(lower_case(text), f"[{_WHITESPACE_CLASS}]+", "")


def words(text: Column | str) -> Column:
    """Split text on whitespace into lowercase tokens."""
    return F.regexp_extract_all(lower_case(text), F.lit(f"[^{_WHITESPACE_CLASS}]+"), 0)


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in for this, so a pandas UDF is used. Only values that could change are sent to Python.
    """

    @F.pandas_udf("string")
    def normalize(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    text = as_column(text)
    return F.coalesce(normalize(F.when(text.rlike(r"[^\x00-\x{2ff}]"), text)), text)


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for matching: apply NFC, lowercase it and remove whitespace."""
    return lower_without_whitespace(normalize_nfc(name))
