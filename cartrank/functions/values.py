"""Column expressions for validating and converting scalar values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_replace,
    substring,
    try_divide,
    when,
)

_PADDING_PATTERN = r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    # The regex costs several times as much as reading the text, so skip it when both ends are visible ASCII.
    has_ascii_ends = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(has_ascii_ends, text).otherwise(
        regexp_replace(text, _PADDING_PATTERN, "")
    )


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and positive or negative infinity. Spark orders NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def to_integer_string(number: Column) -> Column:
    """Format the integer part of a finite double as a decimal string, without scientific notation."""
    return coalesce(
        number.try_cast("bigint").cast("string"), format_string("%.0f", number)
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))
