"""Column expressions for parsing and formatting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearshelf.functions.numeric import is_finite, round9

# Regex patterns for valid ids and scores in a feedback line.
ID_PATTERN = r"[+-]?[0-9]+"
SCORE_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_id(field: Column) -> Column:
    """Parse a field as a signed 64-bit id, returning null if it is invalid."""
    return F.when(field.rlike(rf"\A{ID_PATTERN}\z"), field.try_cast("bigint"))


def parse_score(field: Column) -> Column:
    """Parse a decimal field as the nearest 32-bit float; return null if invalid or non-finite."""
    score = field.try_cast("float")
    return F.when(field.rlike(rf"\A{SCORE_PATTERN}\z") & is_finite(score), score)


def clean_label(label: Column | str) -> Column:
    """Trim and lowercase a tag or market name, returning null if the result is empty."""
    trimmed = F.trim(label)
    return F.when(trimmed != "", F.lower(trimmed))


def format_weight(weight: Column) -> Column:
    """Format a weight with exactly six decimal places, no exponent and no negative zero."""
    return F.regexp_replace(
        F.format_string("%.6f", round9(weight)), r"^-(0\.0+)$", "$1"
    )


def format_listing(key: Column, entries: Column) -> Column:
    """Format a list as one line of text: ``key<TAB>[(id,weight), (id,weight)]``."""
    formatted_entries = F.transform(
        entries,
        lambda e: F.format_string("(%d,%s)", e["item_id"], format_weight(e["weight"])),
    )
    return F.format_string("%d\t[%s]", key, F.array_join(formatted_entries, ", "))
