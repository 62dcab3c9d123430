"""Column expressions for ragged distribution lines and region codes.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A region code is three to six ASCII letters once trimmed and lower-cased
# (``\z`` is the very end of the text, not the end of a line).
CODE_PATTERN = "^[a-z]{3,6}\\z"


def strip_one_cr(value: Column) -> Column:
    """The text without one trailing carriage return, if it has one."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def split_fields(value: Column, sep: str = ",") -> Column:
    """Every field between separators, empty and trailing ones kept."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(value, pattern, -1)


def first_field(fields: Column) -> Column:
    return F.get(fields, 0)


def rest_fields(fields: Column) -> Column:
    """All fields after the first, in order; empty when there is only one."""
    return F.slice(fields, 2, F.size(fields))


def clean_items(items: Column) -> Column:
    """Items trimmed and lower-cased, empty ones dropped, first occurrence kept."""
    return F.array_distinct(
        F.filter(F.transform(items, lambda x: F.lower(F.trim(x))), lambda x: x != "")
    )
