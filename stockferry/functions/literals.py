"""Convert values to and from single-line MySQL literals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from stockferry.functions.text import as_column

# Possessive quantifiers keep matching iterative, so very long strings cannot overflow the stack.
SQL_LITERAL_PATTERN = r"(?:'(?:[^'\\]++|''|\\[\\nr])*+'|[-+.\w]++)"

_ESCAPES = (("\\", "\\\\"), ("'", "''"), ("\n", "\\n"), ("\r", "\\r"))

# Replace escaped backslashes with the placeholder `\/` first, so the next character is not parsed as an escape.
_UNESCAPES = (("\\\\", "\\/"), ("\\n", "\n"), ("\\r", "\r"), ("''", "'"), ("\\/", "\\"))


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def to_sql_literal(value: Column | str, data_type: DataType) -> Column:
    """Format a value as a SQL literal: numbers and booleans unquoted, null as NULL, the rest escaped and quoted."""
    text = as_column(value).cast("string")
    if not isinstance(data_type, (NumericType, BooleanType)):
        text = F.concat(F.lit("'"), _apply_replacements(text, _ESCAPES), F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def is_null_literal(literal: Column) -> Column:
    """Check whether the literal is the unquoted keyword NULL, ignoring case."""
    return literal.rlike(r"\A(?i:null)\z")


def parse_sql_literal(literal: Column, data_type: DataType) -> Column:
    """Parse a SQL literal as `data_type`, returning null if it is NULL or cannot be cast."""
    unescaped_text = _apply_replacements(
        literal.substr(F.lit(2), F.length(literal) - 2), _UNESCAPES
    )
    is_number_or_boolean = literal.rlike(
        r"(?i)\A(?:[-+]?[0-9.]+(?:e[-+]?[0-9]+)?|true|false)\z"
    )
    return (
        F.when(literal.startswith("'"), unescaped_text)
        .when(is_number_or_boolean, literal)
        .try_cast(data_type)
    )
