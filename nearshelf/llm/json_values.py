"""Strict JSON parsing and canonical serialization using only SQL functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokenizes JSON into strings, numbers and the text between them.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-0-9][-+.0-9eE]*+|[^-"0-9]++'
_SCIENTIFIC_NOTATION_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?[eE][-+]?[0-9]+$"
# Decimal types for integers, numbers with both integer and fractional parts, and pure fractions.
_DECIMAL_TYPES = ("decimal(38, 0)", "decimal(38, 19)", "decimal(38, 38)")


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` into a variant, returning null unless it is exactly one JSON value.

    Numbers are normalized, so 100, 100.0 and 1e2 are equal. A number outside the range of a
    double makes the input invalid.
    """
    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), _expand_exponent
    )
    normalized_text = F.when(
        text.rlike("[0-9][eE]"), F.array_join(tokens, "")
    ).otherwise(text)
    # Spark's parser ignores anything after the first value. Wrap the text in an array with its
    # hash as a sentinel, which is the second element only if the text is exactly one value.
    sentinel = F.xxhash64(text).cast("string")
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), normalized_text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap_single_value(values: Column) -> Column:
        is_single_value = F.try_variant_get(values, "$[1]", "string") == sentinel
        return F.when(is_single_value, F.try_variant_get(values, "$[0]", "variant"))

    return F.transform(F.array(parsed_array), unwrap_single_value)[0]


def canonical_object(**fields: Column) -> Column:
    """Serialize ``fields`` as a JSON object with sorted keys, no whitespace and no null fields.

    Variant values already keep their keys sorted at every depth.
    """
    sorted_struct = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return F.to_json(sorted_struct, {"ignoreNullFields": "true"})


def _expand_exponent(token: Column) -> Column:
    """Expand scientific notation to plain digits if the number fits a decimal type.

    A number that overflows a double becomes an unquoted ``Infinity``, which is invalid JSON.
    """
    number = token.try_cast("double")
    decimals = map(token.try_cast, _DECIMAL_TYPES)
    decimal_strings = (
        F.when(d.cast("double") == number, F.to_json(d.cast("variant")))
        for d in decimals
    )
    infinity_token = F.when(F.abs(number) == math.inf, "Infinity")
    return F.when(
        token.rlike(_SCIENTIFIC_NOTATION_PATTERN),
        F.coalesce(infinity_token, *decimal_strings, token),
    ).otherwise(token)
