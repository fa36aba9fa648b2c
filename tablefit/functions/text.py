"""Strict parsing of delimited text fields.

Spark's built-in casts accept padding, `NaN`, `1d` and similar input, so values are validated
against a regex before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragments for padding, integers and numbers in input files.
TRIM_CHARS = r"\x00-\x20"
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def trim_text(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters, including tabs."""
    return F.regexp_extract(text, f"(?s)[^{TRIM_CHARS}](?:.*[^{TRIM_CHARS}])?", 0)


def strip_quotes(text: Column) -> Column:
    """Remove all double quotes from `text`, including embedded ones."""
    return F.replace(text, F.lit('"'))


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def as_integer(text: Column) -> Column:
    """Parse `text` as a bigint, returning null if it is not an integer."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def as_number(text: Column) -> Column:
    """Parse `text` as a double. Invalid or overflowing input gives a non-finite result."""
    return F.when(matches(text, NUMBER_PATTERN), text.try_cast("double")).otherwise(
        math.nan
    )


def is_finite(value: Column) -> Column:
    """Check that `value` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def parent_path(path: Column) -> Column:
    """Return the part of `path` before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)
